"""Tests for connected components, PageRank and proximity clustering against brute-force results."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallystar.operators.graph import bipartite_page_rank, connected_components
from tallystar.operators.proximity import cluster_nearby
from tallystar.plans import patterns
from tallystar.plans.cleaning import clean_reports
from tallystar.queries.patterns import group_place_centrality
from tests.comparison import run_reference_sql, rows
from tests.made_up import distinct_reports, make_df


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def group_by_component(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return {frozenset(component) for component in components.values()}


def exact_page_rank(weights):
    """Solve the PageRank linear system for {(left, right): weight} edges; return left-node scores."""
    nodes = list({(side, edge[side]) for edge in weights for side in (0, 1)})
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (left, right), weight in weights.items():
        adjacency[index[0, left], index[1, right]] = adjacency[
            index[1, right], index[0, left]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15))
    return {
        name: scores[position] for (side, name), position in index.items() if side == 0
    }


def test_connected_components_on_long_path_star_and_small_subgraphs(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(600), 600)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(-300, -150), rng.randrange(-150, 0)) for _ in range(120)),
        (2000, 2001),
        (2001, 2000),
        (2000, 2000),
    ]
    labels = rows(connected_components(make_df(spark, "a bigint, b bigint", edges)))
    assert group_by_component(labels) == find_connected_components(edges)
    assert len(labels) == len(dict(labels))


def test_page_rank_is_within_tolerance_with_high_degree_node(spark):
    weights = {(f"g{n}", "capital"): 1 for n in range(300)}
    weights |= {("big", "capital"): 5000, ("alone", "hamlet"): 3}
    weights |= {
        (f"g{n}", f"town{n + step}"): n + 1 for n in range(20) for step in (0, 1)
    }
    edges = make_df(
        spark, "g string, p string, w bigint", [(*e, w) for e, w in weights.items()]
    )
    scores = dict(rows(bipartite_page_rank(edges, ["g"], ["p"], "w"), "g", "score"))
    assert scores == pytest.approx(exact_page_rank(weights), rel=0.005)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_group_centrality_matches_exact_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    incidents = rows(
        run_reference_sql("clean_incidents", data_dir),
        "group_name",
        "country_id",
        "city",
    )
    weights = Counter(
        (group, (country, city))
        for group, country, city in incidents
        if group not in (None, "Unknown") and city is not None
    )
    actual = rows(group_place_centrality(spark, data_dir))
    assert {group: n for group, n, _ in actual} == Counter(
        group for group, _ in weights
    )
    scores = {group: score for group, _, score in actual}
    assert scores == pytest.approx(exact_page_rank(weights), rel=0.005)


@pytest.mark.parametrize("max_zooms", [20, 0])
def test_proximity_clusters_match_pairwise_comparison(spark, monkeypatch, max_zooms):
    """Point clusters are about one radius apart, so many grid cells need to be subdivided."""
    monkeypatch.setattr("tallystar.operators.proximity._MAX_ZOOMS", max_zooms)
    rng = random.Random(3)
    centres = [
        (n * 1.55, rng.uniform(-0.3, 0.3), rng.uniform(7.7, 8.3))
        for n in range(-15, 15)
    ]
    coords = [
        [c + rng.uniform(-0.35, 0.35) for c in rng.choice(centres)] for _ in range(900)
    ]
    coords += [coords[0]] * 100
    points = [
        (n, rng.randrange(2), rng.choice([0, 0, 1, 3]), *xyz)
        for n, xyz in enumerate(coords)
    ]
    edges = [
        (p[0], q[0])
        for p, q in itertools.combinations(points, 2)
        if p[1] == q[1] and abs(p[2] - q[2]) <= 1 and math.dist(p[3:], q[3:]) <= 1
    ]
    points_df = make_df(
        spark, "id bigint, kind int, day int, x double, y double, z double", points
    )
    expected = [
        (n, min(cluster), len(cluster))
        for cluster in find_connected_components(edges)
        for n in cluster
    ]
    assert rows(
        cluster_nearby(points_df, "id", ["kind"], radius=1.0, max_days=1)
    ) == sorted(expected)


def test_clusters_dense_points_near_radius_threshold(spark, as_if_large):
    """Use three diagonal lines of points whose bounding boxes are closer than the points are."""
    offset = "array(0D, 0.999D, 2.001D)[id % 3] / sqrt(2D)"
    points = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id",
        "0 AS day",
        f"id / 3e5 + {offset} AS x",
        f"id / 3e5 - {offset} AS y",
        "0D AS z",
    )
    clusters = cluster_nearby(points, "id", [], radius=1.0, max_days=0)
    assert rows(clusters.drop("id").distinct()) == [(0, 40_000), (2, 20_000)]


def test_links_incidents_across_pole_and_antimeridian(spark):
    coords = [(89.99, 0.0), (89.99, 180.0), (0.0, 179.99), (0.0, -179.99), (0.0, 179.9)]
    type_ids = {"attack_type_id": 1, "target_type_id": 1}
    reports = distinct_reports(
        spark, *({**type_ids, "latitude": lat, "longitude": lon} for lat, lon in coords)
    )
    related_df = patterns.find_related_incidents(clean_reports(reports))
    assert rows(related_df) == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]
