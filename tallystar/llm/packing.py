"""Pack document pieces into training sequences using minimum bin slack bin packing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
which has at most ``capacity`` entries regardless of corpus size. Each bin starts with the longest
remaining piece, and a subset-sum search over the available lengths minimizes the unused space
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). The resulting pattern is repeated while enough pieces
remain. Spark then numbers the pieces within each length and joins them to the planned slots.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from tallystar.llm.arrays import flatten_to_bytes
from tallystar.llm.batches import ColumnBatch, map_groups
from tallystar.operators.ordering import with_global_row_number
from tallystar.sources.scratch import materialize, stores_only_result
from tallystar.sources.sizes import is_storage_scan

_PIECE_KEY = ["doc_id", "piece"]
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "per_bin",
    "bins",
    "first_sequence",
    "first_offset",
)
_SEQUENCES_PER_BATCH = 256


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` is the output of ``tokens.tokenize_into_pieces``: unique on ``doc_id`` and ``piece``,
    with a ``length`` from 1 to ``capacity``. Other columns are preserved. Pieces of equal length are
    assigned in key order, so the result does not depend on partitioning. Empty input produces no
    sequences.
    """
    pieces = pieces if is_storage_scan(pieces) else materialize(pieces, "pieces")
    placements = _places(pieces.select(*_PIECE_KEY, "length"), capacity)
    rows = pieces.drop("sequence_id", "offset").select(
        *_PIECE_KEY, struct("*").alias("row")
    )
    # There is one placement per piece, so use a sort-merge join rather than a broadcast.
    return rows.join(placements.hint("merge"), _PIECE_KEY).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame, id_type: str = "<u4") -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``lengths`` of its pieces."""

    def assemble_batches(sequences: Iterator[pa.Table]) -> Iterator[ColumnBatch]:
        for batch in itertools.batched(sequences, _SEQUENCES_PER_BATCH):
            ordered = [
                sequence.sort_by("offset").combine_chunks() for sequence in batch
            ]
            token_ids = [
                flatten_to_bytes(seq["ids"].chunk(0))[0].view(id_type)
                for seq in ordered
            ]
            yield {
                "sequence_id": [seq["sequence_id"][0].as_py() for seq in ordered],
                "n_tokens": [len(ids) for ids in token_ids],
                "doc_ids": [seq["doc_id"].to_numpy() for seq in ordered],
                "lengths": [seq["length"].to_numpy() for seq in ordered],
                "token_ids": [ids.astype(np.int32) for ids in token_ids],
            }

    return map_groups(
        packed_pieces.select("sequence_id", "offset", "doc_id", "length", "ids"),
        "sequence_id",
        assemble_batches,
        "sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
        "token_ids array<int>",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern of lengths, number of bins) pairs that cover every piece in the histogram.

    Each pattern at least halves the remaining count of one length, so there are at most
    ``capacity * log2(number of pieces)`` patterns, and in practice about ``capacity``.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = _solve_subset_sum(available, lengths, capacity - longest) + Counter(
            [longest]
        )
        available[longest] += 1
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= n_bins * count
            if not available[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _solve_subset_sum(
    available: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter:
    """Return the piece counts, by length, that fill as much of ``capacity`` as possible.

    ``reachable`` is a bitset in which bit s is set if the sum s is reachable. Long pieces are tried
    first, which saves short ones to fill later gaps. Pieces of the same length are grouped by binary
    splitting (1, 2, 4 and so on).
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    items = []
    for length in reversed(lengths[: bisect.bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining:
            count = min(group_size, remaining)
            items.append((length, count, reachable))
            reachable |= (reachable << (length * count)) & capacity_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    target_sum = reachable.bit_length() - 1
    for length, count, reachable_before in reversed(items):
        if not reachable_before >> target_sum & 1:
            selected[length] += count
            target_sum -= length * count
    return selected


@stores_only_result
def _places(pieces: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    numbered = with_global_row_number(
        pieces, ["length", *_PIECE_KEY], "number", start=0
    )
    return (
        numbered.join(broadcast(slots), "length")
        .withColumn("index", col("number") - col("first_number"))
        .filter("index >= 0 AND index < per_bin * bins")
        .selectExpr(
            *_PIECE_KEY,
            "first_sequence + index div per_bin AS sequence_id",
            "first_offset + index % per_bin * length AS offset",
        )
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build one row per pattern and length, with the range of piece numbers assigned to it."""
    plan = list(plan_bins(histogram, capacity))
    lengths = sorted(histogram)
    next_number = dict(
        zip(lengths, itertools.accumulate(map(histogram.get, lengths), initial=0))
    )
    slots, sequence_id = [], 0
    for pattern, n_bins in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (length, next_number[length], count, n_bins, sequence_id, offset)
            )
            next_number[length] += count * n_bins
            offset += count * length
        sequence_id += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
