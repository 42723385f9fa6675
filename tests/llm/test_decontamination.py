"""Tests that spaced seeds find every overlap that brute-force alignment finds. Benchmark items are synthetic."""

from __future__ import annotations

import itertools
import math
import random

from tallystar.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHING_WORDS,
    WINDOW_WORDS,
    benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    min_matches = min(
        MIN_MATCHING_WORDS,
        math.ceil(len(item_words) * MIN_MATCHING_WORDS / WINDOW_WORDS),
    )
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            i + shift >= 0 and doc_words[i + shift :][:1] == [w]
            for i, w in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + WINDOW_WORDS]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False


def test_seed_masks_tolerate_every_allowed_substitution_pattern():
    mask_placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for replaced in itertools.combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHING_WORDS
    ):
        assert any(positions.isdisjoint(replaced) for positions in mask_placements)


def test_overlaps_match_brute_force_alignment(spark, as_if_large):
    rng = random.Random(1)
    items = {n: generate_text(n, 3 + 3 * n) for n in range(12)}
    texts = {}
    for doc_id in range(120):
        words = rng.choice([*items.values()]).split()[rng.randrange(3) :]
        noisy_words = [word if rng.random() > 0.2 else "other" for word in words]
        prefix = generate_text(100 + doc_id, doc_id % 5)
        suffix = generate_text(doc_id, doc_id % 3)
        texts[doc_id] = " ".join([prefix, *noisy_words, suffix])
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in itertools.product(
            texts.items(), items.items()
        )
        if overlaps(text.split(), item.split())
    }
    result_df = benchmark_overlaps(documents(spark, texts), benchmark(spark, items))
    assert 20 < len(expected) < 100
    assert set(rows(result_df, "doc_id", "item_id")) == expected


def test_short_items_match_regardless_of_substitution_position(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, WINDOW_WORDS)}
    texts, expected = [], []
    for n, words in items.items():
        max_substitutions = (n >= 6) + (n >= 11)
        for count in range(max_substitutions + 2):
            for replaced in itertools.combinations(words, count):
                expected += [(len(texts), n)] if count <= max_substitutions else []
                texts.append(
                    " ".join("other" if word in replaced else word for word in words)
                )
    items_df = benchmark(spark, {n: " ".join(words) for n, words in items.items()})
    result_df = benchmark_overlaps(documents(spark, dict(enumerate(texts))), items_df)
    assert sorted(rows(result_df, "doc_id", "item_id")) == expected


def test_locates_reformatted_passage_at_end_of_long_text(spark):
    item = generate_text(1, 30)
    words = item.upper().split()
    words[4::6] = ["other"] * 5
    texts = {
        1: f"{generate_text(2, 50_000)} -- {', '.join(words)}.",
        2: generate_text(3, 50),
        3: None,
        4: "",
    }
    items_df = benchmark(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "")]
    )
    docs_df = documents(spark, with_null_and_duplicate_ids(texts))
    [row] = contamination_report(docs_df, items_df).collect()
    assert (row.doc_id, row.item_ids) == (1, [7])
    assert [*map(tuple, row.overlaps)] == [
        (50_000, 30, 25, None, 0),
        (50_000, 30, 25, 7, 0),
    ]
    assert rows(drop_contaminated(docs_df, items_df), "doc_id", "row") == [
        (2, "x"),
        (3, "x"),
        (4, "x"),
    ]


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        drop_contaminated(
            documents(spark, {1: generate_text(1, 30)}), benchmark(spark, {})
        ).count()
        == 1
    )
    assert contamination_report(
        documents(spark, {}), benchmark(spark, {1: generate_text(1, 30)})
    ).isEmpty()
