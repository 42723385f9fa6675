"""Helpers for reading, deduplicating and joining the documents used by the corpus operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, struct, to_json

from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import (
    hot_keys,
    salted_join,
    split_by_bloom_filter,
    sparse_lookup,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import is_storage_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with all columns.

    Among rows with the same id, the one whose text sorts first (nulls last) is kept. Only the ids
    are shuffled to detect duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs_with_id
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    rows = docs_with_id.select("doc_id", struct("*").alias("row"))
    order_by = [asc_nulls_last("row.text"), to_json("row")]
    deduplicated = top_n_per_group(
        sparse_lookup(rows, duplicate_ids, ["doc_id"], "inner"), ["doc_id"], order_by
    )
    return (
        sparse_lookup(rows, duplicate_ids, ["doc_id"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select a unique bigint ``doc_id`` and a non-null ``text`` for each document."""
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"), text_or_empty()
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string, keeping its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to sparse ``findings``, using a Bloom filter to avoid shuffling non-matches.

    Findings grow with the corpus, so they are never broadcast and the plan is the same at any
    scale. ``how`` is ``left``, ``inner`` or ``left_anti``.
    """
    findings = (
        findings if is_storage_scan(findings) else materialize(findings, "findings")
    )
    candidates, unmatched = split_by_bloom_filter(docs, findings, ["doc_id"])
    joined = candidates.join(findings.hint("merge"), "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def join_repeated_occurrences(
    repeated_keys: DataFrame, occurrences: DataFrame, key: str
) -> DataFrame:
    """Inner-join ``occurrences`` to ``repeated_keys`` on ``key``.

    ``repeated_keys`` has one row per key, with its occurrence count in ``n``. A Bloom filter drops
    most non-matching occurrences before the shuffle, and hot keys are salted to avoid skew.
    """
    candidates, _ = split_by_bloom_filter(occurrences, repeated_keys, [key])
    key_attributes = repeated_keys.drop("n").hint("merge")
    return salted_join(
        candidates, key_attributes, [key], "inner", hot_keys(repeated_keys, [key], "n")
    )


def pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its columns in a ``row`` struct, to avoid name collisions."""
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, with all their columns."""
    return join_findings(
        pack_rows_as_struct(docs), rejected.select("doc_id"), "left_anti"
    ).select("row.*")
