"""Classify URLs with explicit rules and learnt path templates, using only built-in Spark functions.

Each host's paths form a prefix tree, built one segment at a time:

* Variable parts of a segment become wildcards: ``{id}`` for long hex strings, ``{n}`` for numbers.
* Sibling branches merge into ``*`` unless a branch's bad-page rate differs significantly from that
  of the others. Rare segments, such as slugs, always merge. Significant branches with similar
  rates merge with each other, as in ``{news..sport}``.
* A branch's bad-page rate is smoothed towards its parent's, and a host's towards the global rate.
  A template is rejected if this smoothed rate, its *purity*, reaches a threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split_part,
    struct,
    substr,
    substring_index,
    translate,
    try_divide,
    when,
)

from tallystar.llm.expressions import let
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize, stores_only_result

# Gambling, drug and adult advertising keywords that ``is_likely_spam`` uses to label pages.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "roulette",
    "viagra",
    "xxx",
)

_HEX_ID_PATTERN = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}"
_NODE_KEY = ["host", "template"]

# Bad-page rates are considered similar if they round to the same multiple of 1 / _NUM_GRADES.
_NUM_GRADES = 5


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Parameters for building and pruning the path tree.

    A branch stays separate if it has at least ``min_labelled`` labelled pages and differs from its
    siblings by at least ``min_z`` standard errors. The parent's purity acts as a prior worth
    ``smoothing`` labelled pages. Depth is unlimited unless ``max_depth`` is set, in which case
    deeper segments collapse into ``**``.
    """

    min_labelled: int = 5
    min_z: float = 3.0
    smoothing: float = 5.0
    max_depth: int | None = None
    reject_from: float = 0.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify rows with ``page_id``, ``url`` and the label ``is_bad`` (null if unknown).

    Returns one row per input row, including duplicates and null ids: ``page_id``, ``host``,
    ``path``, the longest matching ``rule`` or null, the ``verdict``, the ``template`` and its
    ``purity``. A matching rule determines the verdict; otherwise it is ``block`` for a rejected
    template and ``allow`` for any other. Ties between rules of equal length go to the first listed.
    A null url, or one without ``://``, has an empty host and path. If there are no labels, the
    purity is 0. Other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        "is_bad",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    urls = materialize(urls.withColumn("shape", _path_shape(col("path"))), "urls")
    scored = lookup(urls, _learn_templates(urls, settings), ["host", "shape"], "inner")
    template_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    return scored.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    host = regexp_extract(url, r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def is_likely_spam(html: Column) -> Column:
    """Flag pages whose visible text contains spam words or is more than 10% symbols.

    Serves as a weak label when no ground truth is available. Returns null if ``html`` is null.
    """
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&#?\w+;", " "
    )
    spam_pattern = rf"(?i)\b({'|'.join(SPAM_WORDS)})\b"
    return let(
        visible_text,
        lambda text: text.rlike(spam_pattern)
        | (10 * regexp_count(text, lit(r"[!#$%&*|~^]")) > length(text)),
    )


def _path_shape(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        matches.append(when(host_matches & col("path").startswith(path), rule_struct))
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


@stores_only_result
def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the ``template`` and ``purity`` for each ``host`` and path ``shape``."""
    shapes = urls.groupBy("host", "shape").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    shapes = materialize(
        shapes.withColumn("depth", regexp_count("shape", lit("/"))), "shapes"
    )
    global_bad_rate = try_divide(F.sum("bad"), F.sum("labelled"))
    prior, max_path_depth = (
        value or 0 for value in shapes.agg(global_bad_rate, F.max("depth")).first()
    )

    roots = shapes.withColumns({"template": lit(""), "purity": lit(float(prior))})
    active = _smooth_purity(roots, settings)
    finished = active.filter("depth = 0")
    depth_limit = max_path_depth if settings.max_depth is None else settings.max_depth
    for depth in range(1, max_path_depth + 1):
        active = active.filter(col("depth") >= depth)
        if depth > depth_limit:
            truncated = active.withColumn("template", expr("template || '/**'"))
            finished = finished.unionByName(_smooth_purity(truncated, settings))
            break
        if (
            depth < max_path_depth <= depth_limit
            and active.groupBy(_NODE_KEY).count().filter("count > 1").isEmpty()
        ):
            finished = finished.unionByName(
                _extend_unshared_templates(active, depth, settings)
            )
            break
        active = _smooth_purity(_extend_templates(active, depth, settings), settings)
        finished = finished.unionByName(active.filter(col("depth") == depth))
    return finished.select("host", "shape", "template", "purity")


def _extend_templates(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Extend each shape's template by its next segment, or by ``*`` if that branch is merged."""
    shapes = shapes.withColumn("segment", split_part("shape", lit("/"), lit(depth + 1)))
    branches = shapes.groupBy(*_NODE_KEY, "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("k")
    )
    parent_totals = branches.groupBy(*_NODE_KEY).agg(
        F.sum("n").alias("all_n"),
        F.sum("k").alias("all_k"),
        count("*").alias("siblings"),
    )
    # Squared two-proportion z statistic, comparing each branch with its pooled siblings.
    n, k, all_n, all_k = (
        col(name).cast("double") for name in ("n", "k", "all_n", "all_k")
    )
    denominator = n * (all_n - n) * all_k * (all_n - all_k)
    z_squared = try_divide(all_n * (k * all_n - n * all_k) ** 2, denominator)
    is_significant = (n >= settings.min_labelled) & (z_squared >= settings.min_z**2)
    retained = lookup(branches, parent_totals, _NODE_KEY, "inner").filter(
        is_significant | (col("siblings") == 1)
    )
    grade = coalesce(F.round(try_divide(k, n) * _NUM_GRADES), lit(0.0)).alias("grade")
    retained = materialize(retained.select(*_NODE_KEY, "segment", grade), "branches")

    first, last = F.min("segment"), F.max("segment")
    name = when(first == last, first).otherwise(format_string("{%s..%s}", first, last))
    merged = retained.groupBy(*_NODE_KEY, "grade").agg(name.alias("name"))
    branch_names = lookup(retained, merged, [*_NODE_KEY, "grade"], "inner").drop(
        "grade"
    )
    template = concat("template", lit("/"), coalesce("name", lit("*")))
    named_shapes = lookup(shapes, branch_names, [*_NODE_KEY, "segment"])
    return named_shapes.withColumn("template", template).drop("segment", "name")


def _extend_unshared_templates(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Extend and smooth all levels from ``depth`` down in one step, for shapes that share no node."""
    suffix = substr("shape", length(substring_index("shape", "/", depth)) + 1)
    bad_rate = coalesce(try_divide("bad", "labelled"), "purity")
    prior_weight = settings.smoothing / (col("labelled") + settings.smoothing)
    purity = bad_rate + (col("purity") - bad_rate) * prior_weight ** (
        col("depth") - depth + 1
    )
    return shapes.withColumns(
        {"template": concat("template", suffix), "purity": purity}
    )


def _smooth_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Set each shape's purity to its template's bad-page rate, smoothed towards the parent's purity."""
    smoothed_bad_count = F.sum("bad") + settings.smoothing * F.max("purity")
    purity = smoothed_bad_count / (F.sum("labelled") + settings.smoothing)
    nodes = shapes.groupBy(*_NODE_KEY).agg(purity.alias("purity"))
    return materialize(
        lookup(shapes.drop("purity"), nodes, _NODE_KEY, "inner"), "tree-level"
    )
