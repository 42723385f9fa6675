"""Tests that Merkle root hashes distinguish texts and that tree diffs locate edits."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallystar.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import documents, generate_text

PARAGRAPHS = [generate_text(seed, 8, "cc") + "\n" for seed in range(5_000)]


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    long_text = "".join(PARAGRAPHS)
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "A",
        "😀",
        long_text,
        long_text[:-1],
    ]
    texts += ["word. " * 30_000, "x" * 200_000]
    trees_df = fingerprint_documents(
        documents(spark, [*enumerate(texts), (3, "a"), (None, "a")])
    )
    assert "Python" not in get_physical_plan(
        trees_df
    ) and "Exchange" not in get_physical_plan(trees_df)
    actual = [
        ("a" if doc_id is None else texts[doc_id] or "", tree)
        for doc_id, tree in trees_df.collect()
    ]
    assert len(actual) == len(texts) + 2
    pairs = {(text, tree.root) for text, tree in actual}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(
        sum(section.chars for section in tree.sections) == len(text)
        for text, tree in actual
    )


def test_inserted_paragraph_changes_only_its_own_section(spark):
    head = "".join(PARAGRAPHS[:5])
    tail = "".join(PARAGRAPHS[5:300])
    texts = {1: head + tail, 2: f"{head}new\n{tail}"}
    tree_rows = (
        fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    )
    old_digests, new_digests = (
        {section.digest for section in row.tree.sections} for row in tree_rows
    )
    assert len(old_digests) > 20 and len(old_digests - new_digests) <= 1


def test_locates_edits_in_both_versions(spark):
    head = "".join(PARAGRAPHS[:50])
    tail = "".join(PARAGRAPHS[50:100])
    old_texts = {1: f"{head}before\n{tail}", 2: head, 3: "gone", 5: None}
    new_texts = {1: f"top\n{head}after\n{tail}", 2: head, 4: "fresh", 5: ""}
    snapshots = (
        [*texts.items(), (1, texts[1]), (None, "no id")]
        for texts in (old_texts, new_texts)
    )
    fingerprint_dfs = (
        fingerprint_documents(documents(spark, snapshot)) for snapshot in snapshots
    )
    assert rows(locate_edits(*fingerprint_dfs)) == [
        (1, "added", 0, 4),
        (1, "added", len(head) + 4, 6),
        (1, "removed", len(head), 7),
        (3, "removed", 0, 4),
        (4, "added", 0, 5),
    ]


def test_similarity_is_fraction_of_shared_characters(spark):
    texts = {1: "aaa\nb", 2: "", 3: None, 4: "a\nb\n"}
    docs_df = documents(spark, texts, other=["aaa\ncc", None, "a", "b\na\n"])
    similarity = tree_similarity(merkle_tree(col("text")), merkle_tree(col("other")))
    actual = dict(docs_df.select("doc_id", similarity).collect())
    assert actual == pytest.approx({1: 8 / 11, 2: 1, 3: 0, 4: 1})


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(documents(spark, {}))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
