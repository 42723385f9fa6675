"""Detect benchmark contamination in training documents, tolerating some word substitutions.

An *overlap* is a window of ``WINDOW_WORDS`` words, aligned between a benchmark item and a document,
in which at least ``MIN_MATCHING_WORDS`` match. A *spaced seed* hashes only the words at the 1
positions of a mask, so a substitution at a 0 position does not change it (Ma, Tromp and Li,
"PatternHunter", 2002). Document and item seeds are joined, and each candidate alignment is then
verified word by word.

Items shorter than the window require the same fraction of matches and use length-specific masks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
)

from tallystar.llm.arrays import odd_multipliers
from tallystar.llm.batches import ColumnBatch, map_text_chunks
from tallystar.llm.documents import (
    join_findings,
    text_or_empty,
    select_texts,
    exclude_documents,
)
from tallystar.llm.words import TokenizedTexts
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize, stores_only_result

WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 13

# For any three substitutions in a 16-word window, at least one of these masks still matches.
SEED_MASKS = ("1111111", "1110010111", "110010100111", "11100010001011")

# The Bloom filter of benchmark seeds has 2^20 64-bit blocks, regardless of the number of seeds.
_BLOOM_INDEX_BITS = 20

# Maps each mask in use to the item lengths it applies to. Lengths are capped at WINDOW_WORDS.
_LengthsByMask = dict[str, list[int]]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap a benchmark item. Keeps all columns, and null or empty texts."""
    return exclude_documents(
        docs, benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per contaminated ``doc_id``, with sorted ``item_ids`` and ``overlaps``."""
    overlaps = benchmark_overlaps(docs, benchmark)
    return overlaps.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_list(struct(*overlaps.drop("doc_id").columns))).alias(
            "overlaps"
        ),
    )


@stores_only_result
def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find all overlaps between documents and a ``benchmark`` with ``item_id`` and ``text``.

    Words are compared on their lowercased letters and digits only. Returns one row per ``doc_id``,
    item and alignment, with ``first_word`` (the start position in the document), ``n_words`` (the
    span through the last overlapping word), ``n_matching`` within that span, ``item_id`` and
    ``item_first_word``. Null and empty texts never match. Items are deduplicated, and a null
    ``item_id`` is preserved. There is no minimum item length, so an item that is a common word or
    phrase matches many documents.
    """
    valid_text = make_valid_utf8(text_or_empty()).alias("text")
    texts = select_texts(docs).select("doc_id", valid_text)
    items = benchmark.select("item_id", valid_text).distinct()
    items = materialize(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )

    masks = _collect_seed_masks(items)
    item_seeds = materialize(_extract_seeds(items, "item", masks), "item-seeds")
    hits = materialize(
        _extract_seeds(texts, "doc_id", masks, _build_bloom_filter(item_seeds)), "hits"
    )
    alignments = (
        lookup(
            hits,
            item_seeds.withColumnRenamed("position", "item_position"),
            ["seed"],
            "inner",
        )
        .groupBy("doc_id", "item")
        .agg(collect_set(col("position") - col("item_position")).alias("shifts"))
    )
    alignments = materialize(alignments, "alignments")
    candidates = lookup(
        alignments, items.withColumnRenamed("text", "item_text"), ["item"], "inner"
    )
    return map_text_chunks(
        join_findings(texts, candidates, "inner"),
        _verify_candidates,
        "doc_id bigint, first_word int, n_words int, n_matching int, "
        f"item_id {dict(items.dtypes)['item_id']}, item_first_word int",
    )


def seed_masks_for_length(length: int) -> tuple[str, ...]:
    """Return masks such that at least one matches any overlap with an item of this length."""
    min_matches = _required_matches(length)
    if min_matches == MIN_MATCHING_WORDS:
        return SEED_MASKS
    weight = min(min_matches, SEED_MASKS[0].count("1"))
    masks = set()
    for match_positions in itertools.combinations(range(length), min_matches):
        candidates = (
            match_positions[i : i + weight] for i in range(min_matches - weight + 1)
        )
        ones = min(candidates, key=lambda positions: positions[-1] - positions[0])
        masks.add(
            "".join("1" if i in ones else "0" for i in range(ones[0], ones[-1] + 1))
        )
    return tuple(sorted(masks))


def _required_matches(length: int) -> int:
    return math.ceil(min(length, WINDOW_WORDS) * MIN_MATCHING_WORDS / WINDOW_WORDS)


def _collect_seed_masks(items: DataFrame) -> _LengthsByMask:
    def get_lengths(chunk: pa.RecordBatch) -> ColumnBatch:
        return {
            "length": np.unique(
                np.minimum(TokenizedTexts.folded(chunk["text"]).counts, WINDOW_WORDS)
            )
        }

    lengths = map_text_chunks(
        items.select("text"), get_lengths, "length bigint"
    ).filter("length > 0")
    masks: _LengthsByMask = {}
    for [length] in sorted(lengths.distinct().collect()):
        for mask in seed_masks_for_length(length):
            masks.setdefault(mask, []).append(length)
    return masks or {mask: [WINDOW_WORDS] for mask in SEED_MASKS}


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    masks: _LengthsByMask,
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return the ``seed`` of each mask at each word ``position``, if it passes ``bloom_filter``.

    Without a filter, the texts are treated as items and each uses only the masks for its length.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_from_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        per_mask = _iter_chunk_seeds(
            TokenizedTexts.folded(chunk["text"]), masks, broadcast_filter.value
        )
        rows, positions, seeds = map(np.concatenate, zip(*per_mask))
        return {
            id_col: chunk[id_col].take(rows),
            "position": positions,
            "seed": seeds.view(np.int64),
        }

    schema = f"{id_col} bigint, position int, seed bigint"
    return map_text_chunks(texts.select(id_col, "text"), extract_from_chunk, schema)


def _iter_chunk_seeds(
    words: TokenizedTexts, masks: _LengthsByMask, bloom_filter: np.ndarray | None
) -> Iterator[tuple[np.ndarray, ...]]:
    max_span = max(map(len, masks))
    n_words = len(words.codes)
    hashes = np.append(words.hashes(), np.zeros(max_span, np.uint64))
    for mask, weights in zip(
        masks, odd_multipliers(len(masks) * max_span).reshape(-1, max_span)
    ):
        seeds = np.zeros(n_words, np.uint64)
        for offset in (i for i, bit in enumerate(mask) if bit == "1"):
            seeds += hashes[offset : offset + n_words] * weights[offset]
        starts = (
            np.arange(n_words)
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        is_valid = starts + len(mask) <= words.bounds[rows + 1]
        if bloom_filter is None:
            is_valid &= np.isin(np.minimum(words.counts, WINDOW_WORDS), masks[mask])[
                rows
            ]
        yield rows[is_valid], (starts - words.bounds[rows])[is_valid], seeds[
            starts[is_valid]
        ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's top bits pick a block, the next pick 3 bits in it."""
    block_index = shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS).alias("word")
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _bloom_bit_shifts()
    )
    blocks = seeds.groupBy(block_index).agg(bit_or(expr(bits)).alias("bits")).toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_INDEX_BITS, np.uint64)
    bloom_filter[blocks["word"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[(seeds >> (64 - _BLOOM_INDEX_BITS)).view(np.int64)]
    hits = np.flatnonzero(blocks)
    for shift in _bloom_bit_shifts():
        hits = hits[blocks[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
    return hits


def _bloom_bit_shifts() -> list[int]:
    return [64 - _BLOOM_INDEX_BITS - 6 * i for i in (1, 2, 3)]


def _verify_candidates(chunk: pa.RecordBatch) -> ColumnBatch:
    words = TokenizedTexts.folded(pa.concat_arrays([chunk["text"], chunk["item_text"]]))
    sequences = np.split(words.codes, words.bounds[1:-1])
    overlaps = []
    for row, shifts in enumerate(chunk["shifts"].to_pylist()):
        for shift in shifts:
            if len(
                positions := _find_overlapping_words(
                    sequences[row], sequences[len(chunk) + row], shift
                )
            ):
                first, last = positions[0], positions[-1]
                overlaps.append(
                    (row, first + shift, last - first + 1, len(positions), first)
                )
    rows, *columns = np.array(overlaps, np.int32).reshape(-1, 5).T
    return dict(
        zip(("first_word", "n_words", "n_matching", "item_first_word"), columns)
    ) | {name: chunk[name].take(rows) for name in ("doc_id", "item_id")}


def _find_overlapping_words(
    document: np.ndarray, item: np.ndarray, shift: int
) -> np.ndarray:
    """Return the item positions that match within an overlap when aligned at word ``shift``."""
    positions = np.arange(len(item)) + shift
    is_match = (
        (positions >= 0)
        & (positions < len(document))
        & (document.take(positions, mode="clip") == item)
    )
    window = np.ones(WINDOW_WORDS, np.int32)
    meets_threshold = np.convolve(is_match, window) >= _required_matches(len(item))
    return np.flatnonzero(
        is_match & (np.convolve(meets_threshold, window, "valid") > 0)
    )
