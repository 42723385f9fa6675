"""Exact substring deduplication using suffix arrays over size-bounded shards.

A *window* is ``min_bytes`` consecutive bytes of one text. Identical windows must land in the same
shard regardless of their position in the corpus, so the data is partitioned by content:

1. Each window selects an *anchor* (a minimizer): its rarest substring of one third the window
   length. Identical windows select the same anchor and adjacent windows usually share one, so a
   whole text is represented by a few rows.
2. A window whose anchor occurs only once cannot be a duplicate. The rest are extracted as pieces
   and grouped so that pieces with the same anchor are co-located. Identical pieces are counted and
   deduplicated before suffix sorting.
3. Groups are packed into shards. In a shard's suffix array, identical windows are adjacent and
   have a longest common prefix (LCP) of at least ``min_bytes``.

Hashes are used only for partitioning; every duplicate is verified against the actual bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    explode,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tallystar.llm.arrays import (
    flatten_to_bytes,
    odd_multipliers,
    offsets_to_segment_ids,
    sorted_unique,
)
from tallystar.llm.batches import ColumnBatch, map_groups, map_text_chunks
from tallystar.llm.documents import (
    join_findings,
    join_repeated_occurrences,
    select_texts,
)
from tallystar.llm.expressions import let
from tallystar.llm.sketch import count_hashes, counter_index, frequency_levels
from tallystar.llm.spans import (
    cut_spans,
    merge_spans,
    remove_spans_from_documents,
    collect_spans_by_document,
)
from tallystar.llm.suffix_array import permuted_lcp_array, suffix_array
from tallystar.llm.tiles import assign_tiles
from tallystar.sources.scratch import materialize, stores_only_result

SHARD_BYTES = 1 << 19

# Number of windows hashed per slice, and the maximum number of windows in a piece.
_WINDOWS_PER_SLICE = 1 << 15

# Anchors above this frequency get their own group. Rarer ones are grouped by a text zone in which
# they occur, so that a passage shared by a few texts is shuffled as a single piece.
_FREQUENT_ANCHOR_THRESHOLD = 48
_ZONE_BITS = 13

# The anchor is the candidate with the minimum packed key: frequency level, then hash, then position.
_LEVEL_SHIFT = 59
_POSITION_MASK = np.uint64((1 << 24) - 1)

_SPAN_SCHEMA = "doc_id bigint, start int, end int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = False
) -> DataFrame:
    """Remove the exact byte ranges found by ``repeated_spans``.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the
    ``kept`` bytes, which may end mid-character. A null text is treated as empty.
    """
    return cut_spans(select_texts(docs), repeated_spans(docs, min_bytes, keep_first))


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, min_words: int = 51
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each and preserving all columns.

    A passage is a contiguous span of repeated text with at least ``min_bytes`` bytes (about 35
    words by default) or at least ``min_words`` words. Removal respects word boundaries, and
    documents left empty are dropped; see ``remove_spans_from_documents``. Null and empty texts pass
    through unchanged.
    """
    spans = repeated_spans(docs, min(min_bytes, 2 * min_words - 1), keep_first=True)
    return remove_spans_from_documents(
        docs, _filter_passage_spans(select_texts(docs), spans, min_bytes, min_words)
    )


@stores_only_result
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``spans`` covered by windows that also occur elsewhere.

    Occurrences may be in the same text and may overlap, but a window never crosses a document
    boundary. With ``keep_first``, the occurrence with the lowest ``doc_id`` and position is
    excluded. Texts shorter than ``min_bytes`` never match, and documents without duplicates are
    omitted.
    """
    if not 0 < min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be between 1 and 2^20")
    texts = select_texts(docs)
    regions = _candidate_regions(texts, min_bytes)
    pieces = materialize(_deduplicate_pieces(texts, regions), "pieces")

    tiled = assign_tiles(
        pieces, col("end") - col("start"), shard_bytes, struct("doc_id", "start")
    )
    search_fn = functools.partial(_search_shards, min_bytes, keep_first, shard_bytes)
    matches = map_groups(
        tiled.select("tile", "doc_id", "start", "content"),
        "tile",
        search_fn,
        _SPAN_SCHEMA,
    )

    # Only the first of each set of identical pieces was searched; the rest are full duplicates.
    retained = pieces if keep_first else pieces.filter("copies = 1")
    duplicates = regions.join(
        retained, ["doc_id", "start", "group"], "left_anti"
    ).select(matches.columns)
    return collect_spans_by_document(merge_spans(matches.union(duplicates)))


def _filter_passage_spans(
    texts: DataFrame, spans: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Keep ``spans`` with at least ``min_bytes`` bytes or ``min_words`` complete words."""

    def is_passage(padded: Column, span: Column) -> Column:
        # Include one extra byte on each side to check whether the boundary words are complete.
        size = span["end"] - span["start"]
        context = decode(substring(padded, span["start"] + 1, size + 2), "ISO-8859-1")
        return (size >= min_bytes) | (
            regexp_count(context, lit(r"\s\S++(?=\s)")) >= min_words
        )

    padded = concat(lit(" "), "text", lit(" ")).cast("binary")
    passage_spans = let(
        padded, lambda data: F.filter("spans", lambda span: is_passage(data, span))
    )
    passages = join_findings(texts, spans, "inner").select(
        "doc_id", passage_spans.alias("spans")
    )
    return passages.filter("size(spans) > 0")


@stores_only_result
def _candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return spans covering all windows with a repeated anchor, and the ``group`` to search each in."""

    def hash_anchor_candidates(chunk: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (0, hashes)
            for _, hashes in _hash_slices(flatten_to_bytes(chunk)[0], length)
        )

    [counters] = count_hashes(texts, hash_anchor_candidates)
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        frequency_levels(counters)
    )
    runs = map_text_chunks(
        texts,
        lambda chunk: _find_anchor_runs(chunk, length, broadcast_levels.value),
        f"{_SPAN_SCHEMA}, anchor bigint, occurrences int",
    )
    runs = materialize(runs, "anchors")

    zone = xxhash64("doc_id", shiftright("start", _ZONE_BITS))
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("n"), F.min(zone).alias("zone")
    )
    group = (
        when(col("n") > _FREQUENT_ANCHOR_THRESHOLD, col("anchor"))
        .otherwise(col("zone"))
        .alias("group")
    )
    repeated_anchors = materialize(
        anchor_counts.filter("n > 1").select("anchor", "n", group), "shared-anchors"
    )
    matched_runs = join_repeated_occurrences(repeated_anchors, runs, "anchor")

    starts = sequence("start", col("end") - length, lit(_WINDOWS_PER_SLICE))
    return (
        merge_spans(matched_runs, ["group"])
        .withColumn("start", explode(starts))
        .withColumn(
            "end", least("end", col("start") + (_WINDOWS_PER_SLICE + length - 1))
        )
    )


def _deduplicate_pieces(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Deduplicate ``content`` per group, keeping the first occurrence and a count of ``copies``."""
    binary_texts = texts.select("doc_id", col("text").cast("binary").alias("data"))
    exploded = join_findings(
        binary_texts, collect_spans_by_document(regions), "inner"
    ).select("*", inline("spans"))
    content = substring("data", col("start") + 1, col("end") - col("start"))
    return (
        exploded.groupBy("group", content.alias("content"))
        .agg(
            F.min(struct("doc_id", "start", "end")).alias("first"),
            count("*").alias("copies"),
        )
        .select("group", "first.*", "copies", "content")
    )


def _anchor_bytes(length: int) -> int:
    return max(1, length // 3)


def _hash_slices(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset of each slice and the polynomial hashes of its candidate anchors."""
    anchor_size, [base] = _anchor_bytes(length), odd_multipliers(1)
    slice_size = min(len(data), _WINDOWS_PER_SLICE + length - 1)
    powers = np.cumprod(np.full(slice_size, base))
    inverses = (
        np.cumprod(np.full(slice_size, pow(int(base), -1, 1 << 64), np.uint64)) * base
    )
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_SLICE):
        data_slice = data[start : start + slice_size]
        sums = np.zeros(len(data_slice) + 1, np.uint64)
        np.cumsum(data_slice * powers[: len(data_slice)], out=sums[1:])
        yield start, (sums[anchor_size:] - sums[:-anchor_size]) * inverses[
            : len(data_slice) - anchor_size + 1
        ]


def _find_anchor_runs(
    chunk: pa.RecordBatch, length: int, levels: np.ndarray
) -> ColumnBatch:
    """Return the span and anchor occurrence count of each run of windows that share an anchor."""
    data, offsets = flatten_to_bytes(chunk["text"])
    slice_runs = [np.zeros((3, 0), np.int64)]
    for start, hashes in _hash_slices(data, length):
        keys = levels[counter_index(hashes)].astype(np.uint64) << _LEVEL_SHIFT
        keys |= (hashes >> (64 - _LEVEL_SHIFT)) & ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, length - _anchor_bytes(length) + 1)
        key_starts = _run_starts(min_keys)
        anchors = hashes[min_keys[key_starts] & _POSITION_MASK].view(np.int64)
        changes = _run_starts(anchors)
        slice_runs.append(
            np.stack(
                [
                    start + key_starts[changes],
                    anchors[changes],
                    np.diff(changes, append=len(key_starts)),
                ]
            )
        )
    run_starts, anchors, occurrences = np.concatenate(slice_runs, axis=1)

    # The texts were hashed as one buffer, so drop windows that cross a document boundary.
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    split_points = sorted_unique(np.concatenate([run_starts, offsets, start_limits]))
    doc_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
    valid = np.flatnonzero(split_points[:-1] < start_limits[doc_indices])
    doc_indices = doc_indices[valid]
    run_indices = np.searchsorted(run_starts, split_points[valid], "right") - 1
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": split_points[valid] - offsets[doc_indices],
        "end": split_points[valid + 1] - offsets[doc_indices] + length - 1,
        "anchor": anchors[run_indices],
        "occurrences": occurrences[run_indices],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def _search_shards(
    length: int, keep_first: bool, shard_bytes: int, tiles: Iterator[pa.Table]
) -> Iterator[ColumnBatch]:
    """Batch whole tiles into shards and search each. Small shards fit the CPU cache and run faster."""
    shard, size = [], 0
    for tile in tiles:
        shard.append(tile)
        size += tile["content"].nbytes
        if size >= shard_bytes // 4:
            yield _search_shard(pa.concat_tables(shard), length, keep_first)
            shard, size = [], 0
    if shard:
        yield _search_shard(pa.concat_tables(shard), length, keep_first)


def _search_shard(pieces: pa.Table, length: int, keep_first: bool) -> ColumnBatch:
    """Return the spans of windows that occur at more than one location in ``pieces``."""
    data, offsets = flatten_to_bytes(pieces["content"].combine_chunks())
    suffixes = suffix_array(data)
    class_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < length)
    piece_indices = offsets_to_segment_ids(offsets)[suffixes]
    is_window = suffixes + length <= offsets[piece_indices + 1]

    # Locations sort by document, then position. Pieces may overlap, so a location can appear twice.
    doc_ids, doc_ranks = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)
    base_locations = (doc_ranks << 32) + pieces["start"].to_numpy() - offsets[:-1]
    locations = (suffixes + base_locations[piece_indices])[is_window]
    class_starts = _run_starts(class_ids[is_window])
    class_sizes = np.diff(class_starts, append=len(locations))
    first = np.repeat(np.minimum.reduceat(locations, class_starts), class_sizes)
    other = (
        locations
        if keep_first
        else np.repeat(np.maximum.reduceat(locations, class_starts), class_sizes)
    )

    repeated = np.sort(locations[first != other])
    is_span_start = np.diff(repeated, prepend=-length - 1) > length
    starts = repeated[is_span_start]
    ends = repeated[np.roll(is_span_start, -1)] + length
    return {
        "doc_id": doc_ids[starts >> 32],
        "start": starts % 2**32,
        "end": ends % 2**32,
    }
