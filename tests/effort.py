"""Helpers for measuring the shuffle size and task counts of Spark jobs."""

from __future__ import annotations

import random
import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import make_report, table

N_LARGE_TEXT_REPORTS = 400
TEXT_BYTES = N_LARGE_TEXT_REPORTS * 8000


def write_large_text_reports(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Write reports with ``TEXT_BYTES`` of random summary text that a shuffle cannot compress."""
    rng = random.Random(1)
    texts = (
        rng.randbytes(TEXT_BYTES // N_LARGE_TEXT_REPORTS // 2).hex()
        for _ in range(N_LARGE_TEXT_REPORTS)
    )
    rows = [
        make_report(i, summary=text, city=f"Town {i % 50}")
        for i, text in enumerate(texts)
    ]
    return write_splittable_reports(spark, output_dir, rows)


def write_splittable_reports(
    spark: SparkSession, output_dir: Path, rows: list[dict]
) -> DataFrame:
    """Write reports to one file with many row groups, so Spark can read it in one task or many."""
    pq.write_table(table(rows), output_dir / "reports.parquet", row_group_size=20)
    return spark.read.parquet(str(output_dir / "reports.parquet"))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that ``action`` writes in a local session."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(file.stat().st_size for file in list_shuffle_files() - existing_files)


def count_tasks_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of tasks in each of its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return count_job_group_tasks(spark, group_id)


def count_job_group_tasks(spark: SparkSession, group_id: str) -> list[int]:
    """Return the number of tasks in each stage of a job group."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return [stage.numTasks for stage in stages if stage]
