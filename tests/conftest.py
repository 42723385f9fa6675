"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest

from tallystar.session import create_session, temporary_defaults
from tallystar.sources import sizes
from tallystar.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs don't benefit from the C2 JIT compiler or a large young generation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn300m"
        ),
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with ties, nulls, conflicting labels and extreme values."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Input tables that are empty except for two slicer selections."""
    selections = [
        {"selection_id": 1},
        {"selection_id": 2, "countries": ["Aland"], "years": [2001]},
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), selections=selections)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: no partition coalescing or broadcast joins."""
    monkeypatch.setattr(sizes, "TINY_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_defaults(spark, settings):
        yield
