"""Exact Jaccard similarity self-join on word shingles, returning connected components or pairs.

The join uses prefix filtering: the prefixes of two sufficiently similar sets overlap under *any*
global ordering. Several orderings are used (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013). The first sorts rare shingles first, and its prefixes are shuffled
to form candidate groups. Within a group, the prefix filters of all orderings are intersected and
the remaining candidates are verified. To avoid shuffling two full texts because of one shared line,
set sizes and parity bitmaps (Sandes, Teodoro and Melo, 2020) are compared first. None of the
filters produces false negatives.

Identical sets are deduplicated before the join, and each task processes a bounded tile of
documents. Components are computed without enumerating pairs: a task returns one edge per document,
and near-duplicates that are already connected are not compared again.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.arrays import (
    sizes_to_offsets,
    mix64,
    odd_multipliers,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_unique,
)
from tallystar.llm.batches import ColumnBatch, map_groups, map_text_chunks
from tallystar.llm.documents import (
    join_findings,
    join_repeated_occurrences,
    select_texts,
    exclude_documents,
)
from tallystar.llm.sketch import count_hashes, counter_index, frequency_levels
from tallystar.llm.tiles import assign_tiles
from tallystar.llm.words import TokenizedTexts
from tallystar.operators.graph import connected_components
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize, stores_only_result

BLOCK_SHINGLES = 500_000

# Fixed cost added to each document's shingle count, to bound the number of documents per tile.
_DOCUMENT_OVERHEAD = 128

# Candidate groups up to this size are refined by the bitmap filter. Larger ones skip it.
_SCREENED_MEMBERS = 2048

# Number of members of a large candidate group replicated to all of its blocks in the first pass.
_NUM_PIVOTS = 8

# Token layout: 5 bits of shingle frequency level, 8 bits of word frequency and 51 bits of hash.
_LEVEL_SHIFT = 59
_HASH_BITS = 51


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns."""
    return exclude_documents(
        docs, similar_documents(docs, words, threshold).filter("doc_id != component_id")
    )


@stores_only_result
def similar_documents(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of ``words`` words; a shorter text is a single shingle. Two documents are
    connected if the Jaccard similarity of their sets is at least ``threshold`` (inclusive). A null
    or blank text has no shingles and matches nothing. Shingles are compared by hashes of more than
    50 bits.
    """
    join = _prepare_join(docs, words, threshold, orders)

    def find_edges(assignments: DataFrame) -> DataFrame:
        labels = join.in_tiles(
            assignments,
            _label_tile_components,
            "group bigint, doc_id bigint, label bigint",
        )
        return materialize(labels, "links")

    edges = _link_candidate_groups(join.members, find_edges, block_shingles).select(
        "doc_id", "label"
    )
    nodes = connected_components(edges.union(join.copies).toDF("a", "b"))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    doc_components = lookup(nodes, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "component_id"
    )
    return join.profiles.join(doc_components, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


@stores_only_result
def similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """List the edges of ``similar_documents``: ``doc_id``, a smaller ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by the smallest id, and the rest are paired only
    with that representative. Every similar pair of distinct sets is listed, so the cost is
    quadratic in the size of a near-duplicate cluster.
    """
    join = _prepare_join(docs, words, threshold, orders)
    assignments = assign_tiles(
        join.members, _document_weight(), block_shingles, col("doc_id")
    )
    pairs = join.in_tiles(
        assignments, _find_tile_pairs, "doc_id bigint, other_id bigint, jaccard double"
    )
    return pairs.distinct().union(join.copies.withColumn("jaccard", lit(1.0)))


class _JoinSettings(NamedTuple):
    """Settings a task needs to self-join one tile."""

    shingler: _Shingler
    least: Fraction
    orders: int


class _PreparedJoin(NamedTuple):
    """Join state after candidate generation; ``members`` lists each group's documents."""

    settings: _JoinSettings
    texts: DataFrame
    profiles: DataFrame
    copies: DataFrame
    members: DataFrame

    def in_tiles(
        self,
        assignments: DataFrame,
        func: Callable[[_JoinSettings, pa.Table], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle each document's text to its assigned tiles and apply ``func`` to each tile."""
        tiles_by_doc = assignments.groupBy("doc_id").agg(
            collect_set(struct("group", "tile")).alias("to")
        )
        rows = join_findings(self.texts, tiles_by_doc, "inner").select(
            "doc_id", "text", inline("to")
        )
        process_tile = functools.partial(func, self.settings)
        return map_groups(rows, "tile", functools.partial(map, process_tile), schema)


def _prepare_join(
    docs: DataFrame, words: int, threshold: float, orders: int
) -> _PreparedJoin:
    if not 0 < threshold <= 1 or words < 1 or orders < 1:
        raise ValueError("threshold must be in (0, 1], and words and orders positive")
    min_jaccard = Fraction(threshold).limit_denominator()
    texts = select_texts(docs)
    shingler = _fit_shingler(texts, words)
    profiles = map_text_chunks(
        texts,
        lambda chunk: _compute_profiles(chunk, shingler, min_jaccard),
        "doc_id bigint, n_shingles bigint, digest binary, bitmap binary, prefix array<bigint>",
    )
    profiles = materialize(profiles, "prefixes")
    duplicates = materialize(_find_exact_duplicates(profiles), "copies")
    members = _neighbourhoods(
        join_findings(profiles, duplicates.select("doc_id"), "left_anti"), min_jaccard
    )
    settings = _JoinSettings(shingler, min_jaccard, orders)
    return _PreparedJoin(
        settings, texts, profiles, duplicates, _screen(members, profiles, min_jaccard)
    )


class _Shingler(NamedTuple):
    """Converts texts to token sets whose numeric order is the first global ordering.

    Frequent shingles sort last. The rest are ordered by the frequency of their words, which
    separates rare from very rare shingles where a fixed-size count sketch cannot.
    """

    words: int
    commonness: np.ndarray
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        sums, offsets = _shingle_sums(word_hashes, words, odd_multipliers(self.words))
        log_counts = self.commonness[counter_index(word_hashes)]
        log_counts, _ = _shingle_sums(log_counts, words, np.ones(self.words, np.uint64))
        shingle_hashes = mix64(sums)
        tokens = (
            self.levels[counter_index(shingle_hashes)].astype(np.uint64) << _LEVEL_SHIFT
        )
        tokens |= (np.minimum(log_counts, 255) << _HASH_BITS) | (
            shingle_hashes % (1 << _HASH_BITS)
        )
        return [
            sorted_unique(tokens[start:end])
            for start, end in itertools.pairwise(offsets.tolist())
        ]


def _fit_shingler(texts: DataFrame, shingle_size: int) -> _Shingler:
    def iter_hashes(chunk: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        words = TokenizedTexts.split(pc.ascii_lower(chunk))
        yield 0, (word_hashes := words.hashes())
        yield 1, mix64(
            _shingle_sums(word_hashes, words, odd_multipliers(shingle_size))[0]
        )

    word_counts, shingle_counts = count_hashes(texts, iter_hashes, tables=2)
    return _Shingler(
        shingle_size,
        np.log2(1 + word_counts).astype(np.uint8),
        frequency_levels(shingle_counts),
    )


def _shingle_sums(
    values: np.ndarray, words: TokenizedTexts, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's weighted sum of word values, and the shingle offsets of each text."""
    shingle_size = len(weights)
    word_counts = words.counts
    padded = np.zeros(len(values) + shingle_size * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(values)) + shingle_size * offsets_to_segment_ids(words.bounds)
    ] = values
    sums = sum(
        padded[i : i - shingle_size] * weight for i, weight in enumerate(weights)
    )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(word_counts))
    return sums[concat_ranges(starts, shingle_counts)], sizes_to_offsets(shingle_counts)


def _prefix_size(size: int, min_overlap_ratio: Fraction) -> int:
    """Return the prefix length that must contain a shared token at the given overlap ratio."""
    return size - math.ceil(size * min_overlap_ratio) + 1


def _compute_profiles(
    chunk: pa.RecordBatch, shingler: _Shingler, min_jaccard: Fraction
) -> ColumnBatch:
    sets = shingler.sets(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(tokens) for tokens in sets],
        "digest": [
            xxhash.xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
        ],
        "bitmap": [_parity_bitmap(tokens) for tokens in sets],
        "prefix": [
            tokens[: _prefix_size(len(tokens), min_jaccard)].view(np.int64)
            for tokens in sets
        ],
    }


def _parity_bitmap(tokens: np.ndarray) -> bytes:
    """Build a 2^k-bit bitmap in which each token flips one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference.
    """
    num_bits = 1 << max(len(tokens).bit_length(), 6)
    return np.packbits(
        np.bincount((tokens % num_bits).view(np.int64), minlength=num_bits) & 1
    ).tobytes()


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to its ``original``, the smallest id with the same set."""
    digests = profiles.filter("digest IS NOT NULL").select("doc_id", "digest")
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicates = lookup(
        digests, digest_counts.filter("n > 1").drop("n"), ["digest"], "inner"
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


@stores_only_result
def _neighbourhoods(profiles: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build groups such that every similar pair shares one: ``group``, ``doc_id``, ``n_shingles``.

    Documents that share a prefix token are grouped under their smallest ``doc_id``, so
    near-duplicates fall into few groups despite sharing many tokens. A positional filter is also
    applied: the number of tokens from the first shared one onward bounds the overlap of two sets,
    and therefore the size of each one's partner.
    """
    size = col("n_shingles")
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    max_partner_size = expr(
        f"(n_shingles - position) * {numerator + denominator} div {numerator} - n_shingles"
    )
    postings = profiles.select(
        "doc_id", size, posexplode("prefix").alias("position", "token")
    )
    postings = postings.select("token", "doc_id", size, max_partner_size.alias("reach"))

    # The smaller set of a similar pair must allow a partner of at least its own size.
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("group"),
        F.min(when(col("reach") >= size, size)).alias("smallest"),
        F.max("reach").alias("largest"),
    )
    shared_tokens = materialize(
        token_stats.filter("n > 1 AND smallest IS NOT NULL"), "shared-tokens"
    )
    return (
        join_repeated_occurrences(shared_tokens, postings, "token")
        .filter("reach >= smallest AND n_shingles <= largest")
        .select("group", "doc_id", size)
        .distinct()
    )


@stores_only_result
def _screen(
    members: DataFrame, profiles: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Split groups into subgroups that may contain a match, keyed by their smallest ``doc_id``."""
    group_sizes = members.groupBy("group").count().filter("count > 1")
    members = lookup(members, group_sizes, ["group"], "inner")
    is_small = col("count") <= _SCREENED_MEMBERS
    small_groups = members.filter(is_small).join(
        profiles.select("doc_id", "bitmap"), "doc_id"
    )

    def refine_partition(groups: Iterator[pa.Table]) -> Iterator[ColumnBatch]:
        rows = (row for group in groups for row in _refine_group(group, min_jaccard))
        for batch in itertools.batched(rows, _SCREENED_MEMBERS):
            yield dict(zip(("group", "doc_id", "n_shingles"), zip(*batch)))

    subgroups = map_groups(
        small_groups,
        "group",
        refine_partition,
        "group bigint, doc_id bigint, n_shingles bigint",
    )
    return subgroups.union(
        members.filter(~is_small).select(subgroups.columns)
    ).distinct()


def _refine_group(
    group: pa.Table, min_jaccard: Fraction
) -> Iterator[tuple[int, int, int]]:
    members = sorted(
        zip(*(group[name].to_pylist() for name in ("n_shingles", "doc_id", "bitmap")))
    )
    subgroups = [[i] for i in range(len(members))]
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    @functools.cache
    def fold_bitmap(member: int, width: int) -> int:
        rows = np.frombuffer(members[member][2], np.uint8).reshape(-1, width)
        return int.from_bytes(np.bitwise_xor.reduce(rows))

    for i, (size, _, bitmap) in enumerate(members):
        for j in range(i + 1, len(members)):
            if members[j][0] * numerator > size * denominator:
                break
            if subgroups[i] is not subgroups[j]:
                hamming_distance = (
                    fold_bitmap(i, len(bitmap)) ^ fold_bitmap(j, len(bitmap))
                ).bit_count()
                if hamming_distance * (denominator + numerator) <= (
                    size + members[j][0]
                ) * (denominator - numerator):
                    smaller, larger = sorted((subgroups[i], subgroups[j]), key=len)
                    larger += smaller
                    for member in smaller:
                        subgroups[member] = larger
    for subgroup in {
        subgroup[0]: subgroup for subgroup in subgroups if len(subgroup) > 1
    }.values():
        group_id = min(members[member][1] for member in subgroup)
        yield from (
            (group_id, members[member][1], members[member][0]) for member in subgroup
        )


def _link_candidate_groups(
    members: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Return edges that connect all similar members of each group.

    A large group is hash-partitioned into blocks, with the same few pivots replicated to each. This
    gives most near-duplicates of a text the same label, so only the remaining members need to be
    compared across blocks.
    """
    weight = _document_weight()
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(weight) / block_shingles).alias("blocks")
    )
    members = lookup(members, block_counts, ["group"], "inner")
    large_groups = members.filter("blocks > 1")

    def assign_blocks(df: DataFrame, block: Column) -> DataFrame:
        df = df.withColumn("block", block)
        return df.select("group", "doc_id", xxhash64("group", "block").alias("tile"))

    assignments = assign_blocks(members, pmod(xxhash64("doc_id"), "blocks"))
    if large_groups.count() == 0:
        return find_edges(assignments)
    pivots = top_n_per_group(large_groups, ["group"], ["doc_id"], _NUM_PIVOTS)
    edges = find_edges(
        assignments.union(
            assign_blocks(pivots, expr("explode(sequence(0L, blocks - 1))"))
        )
    )

    labelled = large_groups.join(edges, ["group", "doc_id"]).groupBy(
        "group", "doc_id", "n_shingles"
    )
    labelled = materialize(labelled.agg(F.min("label").alias("label")), "labelled")
    label_counts = labelled.groupBy("group", col("label").alias("core")).count()
    top_labels = top_n_per_group(label_counts, ["group"], [desc("count"), "core"]).drop(
        "count"
    )
    has_top_label = col("label") == col("core")
    labelled = lookup(labelled, top_labels, ["group"])
    return edges.union(
        find_edges(
            assign_tiles(labelled, weight, block_shingles, col("doc_id"), has_top_label)
        )
    )


def _document_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_OVERHEAD


def _label_tile_components(settings: _JoinSettings, tile: pa.Table) -> ColumnBatch:
    """Label each document with the smallest id in its connected component within the tile."""
    sets, doc_ids = _shingle_sets_by_size(settings.shingler, tile)
    verifier = _JaccardVerifier(sets, settings.least)
    labels = doc_ids.copy()
    for i, candidates in enumerate(
        _iter_candidates(sets, settings.least, settings.orders)
    ):
        # One match makes the other candidates in its component redundant, so start with a small batch.
        batch_size = 4
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            matches, _ = verifier.similar(i, candidates[:batch_size])
            min_label, *other_labels = sorted({labels[i], *labels[matches]})
            for label in other_labels:
                labels[labels == label] = min_label
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
    return {"group": tile["group"].combine_chunks(), "doc_id": doc_ids, "label": labels}


def _find_tile_pairs(settings: _JoinSettings, tile: pa.Table) -> ColumnBatch:
    sets, doc_ids = _shingle_sets_by_size(settings.shingler, tile)
    verifier = _JaccardVerifier(sets, settings.least)
    pairs = []
    for i, candidates in enumerate(
        _iter_candidates(sets, settings.least, settings.orders)
    ):
        matches, similarities = verifier.similar(i, candidates)
        pair_ids = doc_ids[i], doc_ids[matches]
        pairs.append((np.maximum(*pair_ids), np.minimum(*pair_ids), similarities))
    return dict(
        zip(("doc_id", "other_id", "jaccard"), map(np.concatenate, zip(*pairs)))
    )


def _shingle_sets_by_size(
    shingler: _Shingler, tile: pa.Table
) -> tuple[list[np.ndarray], np.ndarray]:
    sets = shingler.sets(tile["text"].combine_chunks())
    size_order = np.argsort([len(tokens) for tokens in sets], kind="stable")
    return [sets[index] for index in size_order], tile["doc_id"].to_numpy()[size_order]


def _iter_candidates(
    sets: list[np.ndarray], min_jaccard: Fraction, orders: int
) -> Iterator[np.ndarray]:
    """Yield, for each set, the earlier sets that share a prefix token under every ordering.

    ``sets`` must be sorted by ascending size. Posting lists are stored as bitmaps over the sets, so
    the filters can be intersected with a bitwise AND.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    inverted_indexes: list[dict[int, int]] = [{} for _ in range(orders)]
    index_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
    for i, tokens in enumerate(sets):
        probe_length, index_length = (
            _prefix_size(len(tokens), ratio)
            for ratio in (min_jaccard, index_overlap_ratio)
        )
        num_too_small = int(np.searchsorted(sizes, len(tokens) - probe_length + 1))
        current_bit = 1 << i
        candidate_mask = current_bit - (1 << num_too_small)
        for order, index in enumerate(inverted_indexes):
            prefix = _reorder_tokens(tokens, order)[:probe_length].tolist()
            overlap_mask = 0
            for token in prefix:
                overlap_mask |= index.get(token, 0)
            candidate_mask &= overlap_mask
            for token in prefix[:index_length]:
                index[token] = index.get(token, 0) | current_bit
        packed_bits = np.frombuffer(
            candidate_mask.to_bytes(i // 8 + 1, "little"), np.uint8
        )
        yield np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))


def _reorder_tokens(tokens: np.ndarray, order: int) -> np.ndarray:
    """Apply a global ordering: frequent tokens stay last, but are rehashed within each level."""
    if order == 0:
        return tokens
    rehashed = mix64(tokens + np.uint64(order)) % (1 << _LEVEL_SHIFT)
    return np.sort((tokens >> _LEVEL_SHIFT << _LEVEL_SHIFT) | rehashed)


class _JaccardVerifier:
    """Computes exact Jaccard similarities within a tile.

    Each set is stored as its symmetric difference from the tokens found in most sets. This
    preserves pairwise differences and leaves few tokens to compare for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray], min_jaccard: Fraction):
        self._least = min_jaccard
        self._sizes = np.array([len(tokens) for tokens in sets])
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        majority_tokens = tokens[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(token_set, majority_tokens, assume_unique=True)
            for token_set in sets
        ]
        self._bounds = sizes_to_offsets([len(delta) for delta in deltas])
        self._codes = np.searchsorted(tokens, np.concatenate(deltas))
        self._marks = np.zeros(len(tokens), bool)

    def similar(
        self, index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold for set ``index``, and their scores."""
        codes = self._codes[self._bounds[index] : self._bounds[index + 1]]
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        self._marks[codes] = True
        cumulative_hits = sizes_to_offsets(
            self._marks[self._codes[concat_ranges(self._bounds[candidates], lengths)]]
        )
        self._marks[codes] = False
        diff_sizes = (
            len(codes)
            + lengths
            - 2 * np.diff(cumulative_hits[sizes_to_offsets(lengths)])
        )
        intersection_sizes = (
            self._sizes[index] + self._sizes[candidates] - diff_sizes
        ) // 2
        union_sizes = intersection_sizes + diff_sizes
        is_match = (
            intersection_sizes * self._least.denominator
            >= union_sizes * self._least.numerator
        )
        return candidates[is_match], (intersection_sizes / union_sizes)[is_match]
