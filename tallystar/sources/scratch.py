"""Intermediate results, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.folders import Folder

# Made by this process inside the checkpoint folder, and removed again when it ends.
_SCRATCH_DIR_NAME = f"tallystar-{uuid.uuid4().hex}"

# The scratch paths handed out within the innermost ``scratch_scope``.
_SCOPE: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and return them as a scan of Parquet files in scratch space.

    The result outlives any executor and has no lineage. Later steps read only the columns they
    need, and joins are planned from its true size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """``rows``, saved in the checkpoint folder when first computed. Their order is kept."""
    context = rows.sparkSession.sparkContext
    folder = _get_checkpoint_dir(rows.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return rows.checkpoint(eager=False)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove, on leaving the block, the scratch results that this thread made within it."""
    made: list[Folder] = []
    try:
        with _track_scratch_folders(made):
            yield
    finally:
        for folder in made:
            folder.remove()


def stores_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a job of many steps write out its result, and then free what its steps stored."""

    @functools.wraps(job)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        callers = _SCOPE.get()
        with scratch_scope():
            result = job(*args, **kwargs)
            with _track_scratch_folders(callers):
                return materialize(result, job.__name__.strip("_"))

    return run


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in shared storage that lasts as long as the application."""
    own_folder = posixpath.join(_get_checkpoint_dir(spark), _SCRATCH_DIR_NAME)
    Folder(spark, own_folder).create_temporary()
    path = posixpath.join(own_folder, f"{purpose}-{uuid.uuid4().hex}")
    if (made := _SCOPE.get()) is not None:
        made.append(Folder(spark, path))
    return path


@contextmanager
def _track_scratch_folders(made: list[Folder] | None) -> Iterator[None]:
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if named:
        return named
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return context.getCheckpointDir()
