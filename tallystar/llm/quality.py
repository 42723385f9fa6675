"""Score document quality from text, host and path using hierarchical empirical Bayes.

The text classifier gives each document a probability of being high quality. These are aggregated
to estimate the fraction of high-quality documents per host, and per path within a host. Host
estimates are shrunk towards the corpus mean and path estimates towards their host's, with more
shrinkage for smaller groups. The prior strength at each level is estimated from the between-group
variance. The path posterior then replaces the prior that the classifier was trained with.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, make_valid_utf8

from tallystar.llm.batches import ColumnBatch, map_text_chunks
from tallystar.llm.documents import deduplicate_by_doc_id, text_or_empty
from tallystar.llm.quality_evidence import TextClassifier
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize, stores_only_result

# Bounds on the prior strength, as a document pseudo-count, regardless of between-group variance.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)
_EPSILON = 1e-9


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document, grouping by the ``host`` and ``path`` expressions over ``docs``.

    Returns ``doc_id``; ``keep``; the posterior ``score``; the classifier's ``text_quality`` and
    ``toxicity``; and the leave-one-out estimates ``host_quality`` and ``path_quality``. A document
    is kept if its score is at least ``threshold`` and its toxicity is below 0.5. Null or blank text
    scores 0. A null host or path is treated as an empty string.
    """
    normalized_docs = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"),
        coalesce(host.cast("string"), lit("")).alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )

    def classify_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        key_columns = {name: chunk[name] for name in ("doc_id", "host", "path")}
        return key_columns | classifier.judge(chunk["text"])

    schema = (
        "doc_id bigint, host string, path string, text_quality double, toxicity double"
    )
    scored = pool_evidence(
        map_text_chunks(normalized_docs, classify_chunk, schema),
        classifier.quality.base_rate,
    )
    should_keep = (col("score") >= threshold) & (col("toxicity") < 0.5)
    return scored.select(
        "doc_id",
        should_keep.alias("keep"),
        "score",
        "text_quality",
        "toxicity",
        "host_quality",
        "path_quality",
    )


@stores_only_result
def pool_evidence(evidence: DataFrame, base_rate: float) -> DataFrame:
    """Add the host and path posteriors and the final ``score`` to each row.

    ``host``, ``path`` and ``text_quality`` must be non-null. ``base_rate`` is the prior that
    ``text_quality`` already includes.
    """
    evidence = materialize(evidence, "evidence")
    text_quality = col("text_quality")
    path_stats = evidence.groupBy("host", "path").agg(
        count("*").alias("n"), F.sum(text_quality).alias("good")
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    total_docs, total_good = (
        value or 0 for value in path_stats.agg(F.sum("n"), F.sum("good")).first()
    )
    corpus_mean = (total_good + base_rate) / (total_docs + 1)

    host_strength = _estimate_prior_strength(
        host_stats.withColumn("prior", lit(corpus_mean))
    )
    host_evidence = col("host_good") + host_strength * corpus_mean
    path_stats = lookup(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), ["host"], "inner"
    )
    host_prior = host_evidence / (col("host_n") + host_strength)
    path_strength = _estimate_prior_strength(
        path_stats.filter("n < host_n").withColumn("prior", host_prior)
    )

    # Leave-one-out: exclude each document from its host and path totals to avoid double counting.
    host_quality = (host_evidence - text_quality) / (col("host_n") - 1 + host_strength)
    path_quality = (col("good") - text_quality + path_strength * host_quality) / (
        col("n") - 1 + path_strength
    )
    odds = (
        _odds(text_quality)
        * _odds(greatest(path_quality, lit(_EPSILON)))
        / _odds(lit(base_rate))
    )
    return lookup(evidence, path_stats, ["host", "path"], "inner").select(
        *evidence.columns,
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
        (odds / (1 + odds)).alias("score"),
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the beta prior's concentration from ``good`` and ``n`` by the method of moments.

    Under the beta-binomial model, a group's count has mean ``n * prior`` and variance
    ``n * v * (1 + (n - 1) / (strength + 1))``, where ``v`` is the variance of one document.
    """
    n = col("n").cast("double")
    prior = col("prior")
    variance = prior * (1 - prior)
    excess_variance, scale = group_stats.agg(
        F.sum((col("good") - n * prior) ** 2 / n - variance), F.sum((n - 1) * variance)
    ).first()
    strength = (
        scale / excess_variance - 1 if scale and excess_variance > 0 else math.inf
    )
    return min(max(strength, _PRIOR_STRENGTH_RANGE[0]), _PRIOR_STRENGTH_RANGE[1])


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(_EPSILON))
