"""Merge text spans and remove them from documents.

A span is a half-open range ``[start, end)`` of zero-based UTF-8 byte offsets into the original
text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    explode,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    reverse,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallystar.llm.documents import join_findings, pack_rows_as_struct
from tallystar.llm.expressions import let

# Maximum number of bytes a span boundary may move to reach whitespace.
_MAX_WORD_BYTES = 32

# Matched inwards from a span boundary: the bytes up to whitespace, else UTF-8 continuation bytes.
_LEADING_FRAGMENT_PATTERN = r"(?s)^\S*(?=\s)|(?<=^.)[\x80-\xBF]*"
_TRAILING_FRAGMENT_PATTERN = r"^\S*(?=\s)|^[\x80-\xBF]*"


def merge_spans(spans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same ``doc_id`` and ``keys``."""
    window = Window.partitionBy("doc_id", *keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = coalesce(col("start") > previous_max_end, lit(True))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.repartition("doc_id")
        .withColumn("opening", when(starts_new_span, col("start")))
        .withColumn("opening", F.max("opening").over(running_window))
        .groupBy("doc_id", *keys, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect all other columns into one ``spans`` array per ``doc_id``, sorted by position."""
    extra_columns = [
        name for name in spans.columns if name not in ("doc_id", "start", "end")
    ]
    sorted_spans = sort_array(collect_list(struct("start", "end", *extra_columns)))
    return spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))


def cut_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each text.

    ``spans`` holds disjoint spans per document, in the format of ``collect_spans_by_document``.
    """
    removed = coalesce("spans", array())
    return join_findings(texts, spans).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        _bytes_outside_spans(col("text"), removed).cast("binary").alias("kept"),
    )


def remove_spans_from_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each document's ``text``, preserving all columns.

    Words or characters that a span only partly covers are kept intact. A document is dropped if the
    removal leaves only whitespace. ``n_chars``, if present, is updated to match the new text.
    """
    text = col("row.text")
    has_spans = col("spans").isNotNull()
    new_text = when(
        has_spans,
        _bytes_outside_spans(text, _snap_to_word_boundaries(text, col("spans"))),
    ).otherwise(text)
    updated_docs = join_findings(pack_rows_as_struct(docs), spans).select(
        "row", has_spans.alias("touched"), explode(array(new_text)).alias("shorter")
    )
    row = col("row").withField("text", col("shorter"))
    if "n_chars" in docs.columns:
        n_chars = when(col("touched"), length("shorter")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    retained_docs = updated_docs.filter(~col("touched") | col("shorter").rlike(r"\S"))
    return retained_docs.select(row.alias("row")).select("row.*")


def _bytes_outside_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(bindings: Column) -> Column:
        text_bytes = bindings["data"]
        gaps = zip_with(
            array_prepend(bindings["spans"]["end"], 0),
            array_append(bindings["spans"]["start"], length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    return let(
        struct(text.cast("binary").alias("data"), spans.alias("spans")), concat_gaps
    )


def _snap_to_word_boundaries(text: Column, spans: Column) -> Column:
    """Shrink spans to nearby whitespace, falling back to UTF-8 character boundaries."""

    def shrink_span(padded: Column, span: Column) -> Column:
        # Latin-1 decodes each byte as one character. Both scans start one byte outside the span.
        max_shift = least(span["end"] - span["start"], lit(_MAX_WORD_BYTES))
        head = decode(substring(padded, span["start"] + 1, max_shift + 1), "ISO-8859-1")
        tail = decode(
            substring(padded, span["end"] + 2 - max_shift, max_shift + 1), "ISO-8859-1"
        )
        leading_fragment = regexp_extract(head, _LEADING_FRAGMENT_PATTERN, 0)
        trailing_fragment = regexp_extract(reverse(tail), _TRAILING_FRAGMENT_PATTERN, 0)
        return struct(
            (span["start"] + length(leading_fragment)).alias("start"),
            (span["end"] - length(trailing_fragment)).alias("end"),
        )

    padded = concat(lit(" "), text, lit(" ")).cast("binary")
    snapped_spans = let(
        padded, lambda data: transform(spans, lambda span: shrink_span(data, span))
    )
    return F.filter(snapped_spans, lambda span: span["start"] < span["end"])
