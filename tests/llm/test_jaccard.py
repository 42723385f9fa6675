"""Tests that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import pytest

from tallystar.llm import jaccard
from tallystar.llm.jaccard import drop_near_duplicates, similar_documents, similar_pairs
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids


def build_shingle_sets(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    return shingles


def brute_force_clusters(texts, shingle_size, threshold):
    shingles = build_shingle_sets(texts, shingle_size)
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def generate_overlapping_texts():
    rng = random.Random(3)
    long_text = generate_text(9, 20_000)
    texts = [
        generate_text(1, 50),
        generate_text(1, 50).upper().replace(" ", "\t\n"),
        None,
        "",
        " \n",
        " \n",
    ]
    texts += [
        "a b",
        "A  B",
        "b a",
        "a",
        "É x",
        "é x",
        "a\u00a0b",
        long_text,
        long_text + " more",
    ]
    source_words = generate_text(2, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 120, 4)]
    for _ in range(70):
        words = generate_text(3, 110).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(0, len(words), 6)] = rng.choice(["", "other"])
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(4, 80)} {generate_text(seed, rng.randrange(25))}"
        for seed in range(100, 140)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_brute_force(spark):
    texts = generate_overlapping_texts()
    result_df = similar_documents(
        documents(spark, with_null_and_duplicate_ids(texts)), words=3, threshold=0.9
    )
    assert rows(result_df) == brute_force_clusters(texts, 3, 0.9)


def test_components_match_brute_force_when_candidate_groups_are_tiled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "_SCREENED_MEMBERS", 12)
    texts = generate_overlapping_texts()
    result_df = similar_documents(documents(spark, texts), block_shingles=1500)
    assert rows(result_df) == brute_force_clusters(texts, 5, 0.8)


def test_lists_each_similar_pair_of_distinct_shingle_sets_once(spark):
    texts = generate_overlapping_texts()
    canonical_ids = {}
    expected = []
    for doc_id, shingles in sorted(build_shingle_sets(texts, 5).items()):
        if shingles and canonical_ids.setdefault(frozenset(shingles), doc_id) != doc_id:
            expected.append((doc_id, canonical_ids[frozenset(shingles)], 1.0))
    for (a, min_id), (b, max_id) in itertools.combinations(canonical_ids.items(), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            expected.append((max_id, min_id, len(a & b) / len(a | b)))
    assert rows(similar_pairs(documents(spark, texts), block_shingles=1500)) == sorted(
        expected
    )


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{i}" for i in range(14)]
    texts = {
        7: " ".join(words),
        5: " ".join(words[:12]),
        6: " ".join(words[3:]),
        8: None,
        9: None,
    }
    docs_df = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == [(5,), (6,), (8,), (9,)]


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(documents(spark, {})).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_documents(documents(spark, {}), threshold=0)
