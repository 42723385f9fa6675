"""Build the suffix array of one shard by induced sorting (SA-IS), and its permuted LCP array.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tallystar.llm.arrays import sizes_to_offsets, concat_ranges

# Up to this alphabet size, buckets are few and large enough to vectorize induced sorting.
_SMALL_ALPHABET_SIZE = 257


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(_append_sentinel(data))[1:]


def permuted_lcp_array(data: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_order``, in text order.

    If both suffixes are preceded by the same byte, the value is that of the previous position minus
    one. Only the other (irreducible) positions are compared, at a worst-case cost of O(n log n).
    """
    symbols, size = _append_sentinel(data), len(data)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_order] = np.concatenate([[size], suffix_order])[:-1]
    positions = np.arange(size)
    active = np.flatnonzero(symbols[positions - 1] != symbols[predecessor - 1])
    match_ends = np.zeros(size, np.int64)
    n_compared = 0
    while len(active):
        offsets = n_compared + np.arange(max(4, min(n_compared, size // len(active))))
        suffix_symbols = symbols.take(active[:, None] + offsets, mode="clip")
        mismatches = suffix_symbols != symbols.take(
            predecessor[active, None] + offsets, mode="clip"
        )
        match_ends[active] = active + n_compared + mismatches.argmax(axis=1)
        active = active[~mismatches.any(axis=1)]
        n_compared = n_compared + len(offsets)
    return np.maximum.accumulate(match_ends) - positions


def _append_sentinel(data: np.ndarray) -> np.ndarray:
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = data.astype(np.uint16) + 1
    return symbols


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string that ends in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    induce = (
        _induce_by_bucket if symbols.max() < _SMALL_ALPHABET_SIZE else _induce_by_suffix
    )
    is_s_type = _classify_suffix_types(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index[induce(symbols, lms_positions)]
    lms_order = lms_order[lms_order >= 0]
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return induce(symbols, lms_positions[lms_order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last one is S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank, so equal ones share a name."""
    starts = lms_positions[lms_order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    left, right = (
        symbols[concat_ranges(starts[same_size + side], sizes[same_size])]
        for side in (0, 1)
    )
    is_new = np.ones(len(lms_order) - 1, bool)
    is_new[same_size] = np.logical_or.reduceat(
        left != right, sizes_to_offsets(sizes[same_size])[:-1]
    )
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = sizes_to_offsets(is_new)
    return names


def _induce_by_suffix(symbols: np.ndarray, lms_suffixes: np.ndarray) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from ordered ``lms_suffixes``."""
    bucket_bounds = sizes_to_offsets(np.bincount(symbols))
    lms_suffixes = lms_suffixes[np.argsort(symbols[lms_suffixes], kind="stable")]
    lms_bounds = sizes_to_offsets(
        np.bincount(symbols[lms_suffixes], minlength=len(bucket_bounds) - 1)
    )
    initial_order = np.zeros(len(symbols), np.int64)
    initial_order[
        np.arange(len(lms_suffixes))
        + (bucket_bounds - lms_bounds)[symbols[lms_suffixes] + 1]
    ] = lms_suffixes
    order = initial_order.tolist()

    # Bucket 0 means there is nothing to induce, as is the case for position 0 and empty slots.
    prev_symbols = np.roll(symbols, 1)
    prev_is_s_type = np.roll(_classify_suffix_types(symbols), 1)
    buckets = np.where(prev_is_s_type, 0, prev_symbols).tolist()
    heads = bucket_bounds[:-1].tolist()
    for position in order:
        if bucket := buckets[position]:
            order[heads[bucket]] = position - 1
            heads[bucket] += 1
    buckets = np.where(prev_is_s_type, prev_symbols, 0).tolist()
    tails = bucket_bounds[1:].tolist()
    for position in reversed(order):
        if bucket := buckets[position]:
            tails[bucket] -= 1
            order[tails[bucket]] = position - 1
    return np.array(order)


def _induce_by_bucket(symbols: np.ndarray, lms_suffixes: np.ndarray) -> np.ndarray:
    """Run the same two passes as ``_induce_by_suffix``, vectorized over one bucket at a time."""
    positions = np.arange(len(symbols), dtype=np.int32)
    prev_symbols = np.roll(symbols, 1)
    run_offsets = positions - np.maximum.accumulate(
        np.where(symbols != prev_symbols, positions, 0)
    )
    alphabet = np.flatnonzero(np.bincount(symbols)).tolist()
    empty = positions[:0]

    def group_by_first_symbol(suffixes: np.ndarray) -> dict[int, np.ndarray]:
        first_symbols = symbols[suffixes]
        sizes = np.bincount(first_symbols)
        suffixes, bounds = (
            suffixes[np.argsort(first_symbols, kind="stable")],
            sizes_to_offsets(sizes).tolist(),
        )
        return {
            s: suffixes[bounds[s] : bounds[s + 1]]
            for s in np.flatnonzero(sizes).tolist()
        }

    def induce_pass(
        direction: int, compare: np.ufunc, seed_buckets: dict
    ) -> dict[int, np.ndarray]:
        queues, induced = defaultdict(lambda: [empty]), {}
        for symbol in alphabet[::direction]:
            # Runs of the same symbol induce into their own bucket, one position back per round.
            queue = np.concatenate(queues[symbol])
            run_ends = queue[run_offsets[queue] > 0]
            rounds = concat_ranges(np.ones_like(run_ends), run_offsets[run_ends])
            run_suffixes = np.repeat(run_ends, run_offsets[run_ends]) - rounds
            induced[symbol] = np.concatenate(
                [queue, run_suffixes[np.argsort(rounds, kind="stable")]]
            )
            scanned = np.concatenate(
                [induced[symbol], seed_buckets.get(symbol, empty)[::direction]]
            )
            for bucket, suffixes in group_by_first_symbol(
                scanned[compare(prev_symbols[scanned], symbol)] - 1
            ).items():
                queues[bucket].append(suffixes)
        return induced

    l_buckets = induce_pass(1, np.greater, group_by_first_symbol(lms_suffixes))
    s_buckets = induce_pass(-1, np.less, l_buckets) | {0: positions[-1:]}
    return np.concatenate(
        [part for s in alphabet for part in (l_buckets[s], s_buckets[s][::-1])]
    )
