"""Tests that results stay correct when executor failures cause shuffle output to be lost."""

from __future__ import annotations

import random
import threading
from contextlib import contextmanager

import pytest

from tallystar.queries import facts, patterns
from tests.comparison import assert_tables_equal, run_reference_sql


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly report the only host as lost to the DAG scheduler, invalidating its shuffle files."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    rng = random.Random(5)
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        while not stop_event.wait(rng.expovariate(2.0)):
            sc.dagScheduler().workerRemoved("worker", host, "lost for a test")

    injector_thread = threading.Thread(target=inject_worker_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize("job", [facts.fact_deadliest_by_group, patterns.hotspot_areas])
def test_ids_are_stable_across_stage_retries(spark, small_dir, as_if_large, job):
    with losing_shuffle_output(spark):
        result = job(spark, small_dir).toArrow()
    assert_tables_equal(result, run_reference_sql(job.__name__, small_dir))
