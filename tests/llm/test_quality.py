"""Tests classifier accuracy on held-out labels and shrinkage of sparse sites toward the prior."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tallystar.llm.documents import read_table
from tallystar.llm.quality import pool_evidence, score_quality
from tallystar.llm.quality_evidence import fit_classifier
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids
from tests.made_up import make_df

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(docs_df, labels_df.filter("doc_id % 4 != 0"))
    scored_df = score_quality(docs_df, classifier, col("source"), col("lang"))
    held_out = scored_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").collect()
    clean_kept = [row.keep for row in held_out if row.quality and not row.toxic]
    low_quality_kept = [row.keep for row in held_out if not row.quality]
    toxic_kept = [row.keep for row in held_out if row.toxic]
    assert sum(clean_kept) >= 0.95 * len(clean_kept) > 0
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept) and sum(
        toxic_kept
    ) <= 0.3 * len(toxic_kept)


def test_site_influence_on_borderline_document_grows_with_site_size(spark):
    sites = {
        ("bad", "a"): (200, 0.1),
        ("good", "a"): (200, 0.9),
        ("good", "spam"): (60, 0.05),
    }
    sites |= {("sparse", "a"): (1, 0.1), ("new", "a"): (0, 0.0)}
    evidence = [
        (*site, probability)
        for site, (n, probability) in sites.items()
        for _ in range(n)
    ]
    evidence += [(*site, 0.5) for site in sites]
    evidence_df = make_df(
        spark, "host string, path string, text_quality double", evidence
    )
    borderline_rows = (
        pool_evidence(evidence_df, base_rate=0.5).filter("text_quality = 0.5").collect()
    )
    scores = {(row.host, row.path): row.score for row in borderline_rows}
    assert scores["bad", "a"] == pytest.approx(0.1, abs=0.02)
    assert scores["good", "a"] == pytest.approx(0.9, abs=0.02)
    assert scores["good", "spam"] < 0.1
    assert scores["new", "a"] == pytest.approx(0.44, abs=0.01)
    assert scores["bad", "a"] + 0.05 < scores["sparse", "a"] < scores["new", "a"]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1, 0), (1, 1, None), (2, 0, 0), (4, None, None), (None, 0, 1), (9, 0, 1)],
    ],
)
def test_handles_edge_case_documents_and_labels(spark, labels):
    texts = {1: generate_text(1, 80), 2: None, 3: " \n", 4: generate_text(2, 100_000)}
    docs_df = documents(spark, with_null_and_duplicate_ids(texts))
    classifier = fit_classifier(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    scored_df = score_quality(docs_df, classifier, host=lit(None), path=col("path"))
    assert rows(scored_df, "doc_id", "keep") == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, {})
    classifier = fit_classifier(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1, 0)]))
    assert score_quality(docs_df, classifier, col("host"), col("path")).collect() == []
