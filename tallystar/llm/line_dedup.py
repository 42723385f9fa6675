"""Hash-based deduplication of lines and paragraphs.

A passage is often pasted into the middle of a line, which whole-line matching would miss. The
sentences within each line are therefore hashed too, with short ones merged with preceding ones.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, struct

from tallystar.llm.batches import ColumnBatch, map_text_chunks
from tallystar.llm.documents import (
    deduplicate_by_doc_id,
    join_repeated_occurrences,
    text_or_empty,
    select_texts,
)
from tallystar.llm.spans import cut_spans, collect_spans_by_document
from tallystar.sources.scratch import materialize, stores_only_result

# Delimiters for each unit type. A delimiter is part of the unit it ends and is removed with it.
LINE_END = re.compile(rb"\n")
PARAGRAPH_END = re.compile(rb"\n\s*\n")
_SENTENCE_END = re.compile(rb"[.!?] +")


class UnitSplitConfig(NamedTuple):
    """How to split texts: into units at each ``ending``, and optionally into ``sentences``.

    Every non-blank unit is hashed. A sentence with fewer than ``min_chars`` characters after
    normalisation is only hashed together with the preceding sentences in its unit.
    """

    ending: re.Pattern = LINE_END
    sentences: bool = True
    min_chars: int = 40


def remove_repeated_units(
    docs: DataFrame,
    units: UnitSplitConfig = UnitSplitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove the duplicate spans found by ``repeated_units``.

    Returns one row per document with ``doc_id``, the remaining ``text`` (empty if it was null) and
    the ``removed`` spans, whose offsets refer to the original text.
    """
    cleaned = cut_spans(select_texts(docs), repeated_units(docs, units, rank))
    return cleaned.select("doc_id", col("kept").cast("string").alias("text"), "removed")


@stores_only_result
def repeated_units(
    docs: DataFrame,
    units: UnitSplitConfig = UnitSplitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the disjoint ``spans`` of units that occur earlier in the corpus.

    Units are compared after applying ``normalise``. The first occurrence is the one with the lowest
    ``rank``, a numeric expression over ``docs`` with nulls last; ties are broken by ``doc_id`` and
    position. Each span references that occurrence through ``kept_doc_id`` and ``kept_start``.
    """
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    ranked = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"), text_or_empty(), rank.alias("rank")
    )
    unit_hashes = map_text_chunks(
        ranked,
        lambda chunk: _hash_units(chunk, units),
        "rank double, doc_id bigint, start int, end int, digest binary",
    )
    unit_hashes = materialize(unit_hashes, "units")

    first_occurrence = F.min(struct("rank", "doc_id", "start")).alias("first")
    duplicate_digests = (
        unit_hashes.groupBy("digest")
        .agg(first_occurrence, count("*").alias("n"))
        .filter("n > 1")
    )
    originals = duplicate_digests.selectExpr(
        "digest", "n", "first.doc_id kept_doc_id", "first.start kept_start"
    )
    occurrences = join_repeated_occurrences(
        materialize(originals, "kept-units"), unit_hashes.drop("rank"), "digest"
    )

    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"))
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return collect_spans_by_document(
        occurrences.filter("doc_id != kept_doc_id OR start != kept_start")
        .drop("digest")
        .withColumn("start", greatest("start", max_previous_end))
        .filter("start < end")
    )


def normalise(unit: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _hash_units(chunk: pa.RecordBatch, config: UnitSplitConfig) -> ColumnBatch:
    row_indices = []
    starts = []
    ends = []
    digests = []
    for row_index, data in enumerate(chunk["text"].cast(pa.large_binary()).to_pylist()):
        for start, end, normalised in _iter_units(data, config):
            row_indices.append(row_index)
            starts.append(start)
            ends.append(end)
            digests.append(xxhash.xxh3_128_digest(normalised.encode()))
    doc_columns = {
        name: chunk[name].take(pa.array(row_indices, pa.int32()))
        for name in ("rank", "doc_id")
    }
    return doc_columns | {"start": starts, "end": ends, "digest": digests}


def _iter_units(data: bytes, config: UnitSplitConfig) -> Iterator[tuple[int, int, str]]:
    """Yield the byte span and normalised text of each non-blank unit and of its sentences."""
    min_chars = max(config.min_chars, 1)
    for start, end in itertools.pairwise(
        _split_offsets(config.ending, data, 0, len(data))
    ):
        offsets = (
            _split_offsets(_SENTENCE_END, data, start, end)
            if config.sentences
            else [start, end]
        )
        sentences = [
            normalise(data[a:b].decode(errors="replace"))
            for a, b in itertools.pairwise(offsets)
        ]
        if not (unit_text := " ".join(sentences).rstrip()):
            continue
        yield start, end, unit_text

        # Exclude the line break from sentence spans, so it is only removed with the whole line.
        offsets[-1] = start + len(data[start:end].rstrip(b"\r\n"))
        for last, span_text in enumerate(sentences):
            first = last
            while first and 0 < len(span_text) < min_chars:
                first -= 1
                span_text = f"{sentences[first]} {span_text}"
            if min_chars <= len(span_text) < len(unit_text):
                yield offsets[first], offsets[last + 1], span_text


def _split_offsets(
    delimiter: re.Pattern, data: bytes, start: int, end: int
) -> list[int]:
    return [
        start,
        *(match.end() for match in delimiter.finditer(data, start, end)),
        end,
    ]
