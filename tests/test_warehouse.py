"""Test atomic table updates and scratch storage in the cluster's checkpoint directory."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tallystar.sources.scratch import materialize, stores_only_result
from tallystar.sources.warehouse import (
    ConcurrentWriteError,
    TableExistsError,
    Warehouse,
)
from tests.comparison import rows


def test_replace_can_read_from_target_table(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(4))
    warehouse.replace(
        "numbers", original_df.filter("id > 1").selectExpr("id * 10 AS tens")
    )
    assert rows(Warehouse(spark, warehouse.root).read("numbers")) == [(20,), (30,)]
    assert original_df.count() == 4
    assert len(warehouse.unused_folders()) == 1


def test_create_raises_if_table_exists(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    with pytest.raises(TableExistsError), warehouse.transaction() as transaction:
        transaction.create("numbers", spark.range(1))


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('lost')) id"
    )
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        transaction.replace("b", failing_df)
    assert [warehouse.read(name).count() for name in "ab"] == [1, 2]


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.declare("log", {"a": "bigint", "b": "string"})
        assert transaction.read("log").count() == 0
        transaction.append("log", spark.sql("SELECT 'x' AS b, 1 AS a"))
        transaction.append("log", spark.sql("SELECT 2 AS a"))
        with pytest.raises(ValueError, match="no column c"):
            transaction.append("log", spark.sql("SELECT 3 AS c"))
    assert rows(warehouse.read("log")) == [(1, "x"), (2, None)]
    assert warehouse.read("log").dtypes == [("a", "bigint"), ("b", "string")]


def test_distribute_routes_rows_to_multiple_tables(spark, warehouse):
    numbers_df = spark.range(3).withColumn("text", lit("x"))
    columns_by_table = {"small": ["id"], "large": ["id", "text"], "none": ["text"]}
    with warehouse.transaction() as transaction:
        transaction.distribute(
            numbers_df, expr("if(id < 2, 'small', 'large')"), columns_by_table
        )
    assert [rows(warehouse.read(name)) for name in columns_by_table] == [
        [(0,), (1,)],
        [(2, "x")],
        [],
    ]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.transaction() as transaction:
        transaction.append("a", spark.range(1))
        other_writer.replace("b", spark.range(2))
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as transaction:
        transaction.append("a", spark.range(1))
        other_writer.replace("a", spark.range(3))
    warehouse.create_views()
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in "ab"] == [3, 2]


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        os.path.normpath(checkpoint_dir.removeprefix("file:")) in f
        for f in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_job_deletes_intermediate_results_but_keeps_input_and_output(spark):
    materialized_dfs = [materialize(spark.range(3), "input")]

    @stores_only_result
    def job():
        materialized_dfs.append(materialize(materialized_dfs[0], "step"))
        return materialized_dfs[-1]

    materialized_dfs.append(job())
    files_exist = [
        os.path.exists(df.inputFiles()[0].removeprefix("file:"))
        for df in materialized_dfs
    ]
    assert files_exist == [True, False, True]
