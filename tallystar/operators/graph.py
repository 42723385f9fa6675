"""Graph algorithms as joins and aggregations. Iterations are materialised to truncate lineage."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallystar.operators.joins import hot_keys, lookup
from tallystar.sources.scratch import materialize, stores_only_result


@stores_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of undirected edges (``a``, ``b``) with its component's representative.

    Returns ``node`` and ``component``. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each node merges into the lowest-hashing node among itself and its neighbours. Each
    iteration removes a constant fraction of the nodes, so even a long chain needs only O(log n)
    iterations. The first iteration orders nodes by id instead of hash, which immediately collapses
    stars centred on their smallest node.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")), "edges")
    merges = []
    for seed in itertools.count():
        merges.append(materialize(_choose_merge_targets(edges, seed), "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break

    labels = merges.pop()
    for earlier_merges in reversed(merges):
        later_labels = labels.toDF("component", "merged_into")
        labels = lookup(earlier_merges, later_labels, ["component"]).select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col):
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", priority("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, merges.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


@stores_only_result
def bipartite_page_rank(
    edges: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    weight_col: str,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute weighted PageRank for the left nodes of an undirected bipartite graph.

    ``edges`` has one row per pair of non-null ``left_keys`` and ``right_keys``. Returns the
    ``left_keys`` columns, ``n_neighbours`` and ``score``. Scores average 1 across both sides.

    Each iteration propagates scores to the right side and back. Iteration stops when no node's
    residual exceeds ``tolerance`` times its base score (the part independent of other left nodes),
    which guarantees every score is within ``tolerance`` of the solution. Chebyshev acceleration
    converges in about a quarter of the iterations that plain power iteration needs.
    """
    nodes, transitions, hot_key_fns = _build_transition_table(
        edges, left_keys, right_keys, weight_col
    )
    reset_prob, damping_sq = 1 - damping, damping**2

    def propagate_scores(scores: DataFrame) -> DataFrame:
        outbound = lookup(
            transitions,
            scores.select("left", "score"),
            ["left"],
            "inner",
            hot=hot_key_fns["left"],
        )
        right_scores = outbound.groupBy("right").agg(
            F.sum(col("score") * col("outward")).alias("held")
        )
        inbound = lookup(
            transitions, right_scores, ["right"], "inner", hot=hot_key_fns["right"]
        )
        return inbound.groupBy("left").agg(
            F.sum(col("held") * col("inward")).alias("returned")
        )

    # Solve score = base + damping_sq * returned, where returned is linear in the scores.
    base = transitions.groupBy("left").agg(
        (reset_prob + damping * reset_prob * F.sum("inward")).alias("base")
    )
    initial_score = col("base") / (1 - damping_sq)
    state = materialize(
        base.withColumns({"score": initial_score, "previous": initial_score}),
        "page-rank",
    )
    residual = col("base") + damping_sq * col("returned") - col("score")
    for momentum in _chebyshev_weights(damping_sq / (2 - damping_sq)):
        state = state.join(propagate_scores(state), "left").withColumn(
            "residual", residual
        )
        state = materialize(state.drop("returned"), "page-rank")
        if state.filter(F.abs("residual") > tolerance * col("base")).isEmpty():
            break
        target = col("score") + col("residual") * 2 / (2 - damping_sq)
        next_score = col("previous") + momentum * (target - col("previous"))
        state = state.select(
            "left", "base", next_score.alias("score"), col("score").alias("previous")
        )
    return nodes.join(state, "left").select(*left_keys, "n_neighbours", "score")


def _build_transition_table(
    edges: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    weight_col: str,
) -> tuple[DataFrame, DataFrame, dict[str, Callable]]:
    """Return the left nodes, edge transition probabilities and a cached hot-key function per side.

    Nodes are assigned numeric ids so that iterations do not shuffle string keys.
    """
    transitions = edges = materialize(edges, "edges")
    nodes = {}
    for side, keys, prob_col in (
        ("left", left_keys, "outward"),
        ("right", right_keys, "inward"),
    ):
        totals = edges.groupBy(*keys).agg(
            F.sum(weight_col).alias("total"), count("*").alias("n_neighbours")
        )
        nodes[side] = materialize(
            totals.withColumn(side, monotonically_increasing_id()), "nodes"
        )
        transitions = lookup(
            transitions, nodes[side].drop("n_neighbours"), keys, "inner"
        )
        transitions = transitions.withColumn(
            prob_col, col(weight_col) / col("total")
        ).drop("total")
    transitions = materialize(
        transitions.select("left", "right", "outward", "inward"), "links"
    )
    hot_key_fns = {
        side: functools.cache(functools.partial(hot_keys, transitions, [side]))
        for side in nodes
    }
    return nodes["left"], transitions, hot_key_fns


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
