"""Tests that line and paragraph deduplication keeps only the first occurrence."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from tallystar.llm.line_dedup import (
    PARAGRAPH_END,
    UnitSplitConfig,
    normalise,
    remove_repeated_units,
)
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids


def test_matches_sequential_line_deduplication(spark, as_if_large):
    rng = random.Random(1)
    lines = [generate_text(seed, seed % 12, "bb") for seed in range(40)]
    texts = {doc_id: "\n".join(rng.choices(lines, k=8)) for doc_id in range(30)}
    texts |= {
        30: None,
        31: "",
        32: "\n".join(rng.choices(lines, k=20_000)),
        33: texts[0].upper(),
    }
    seen, expected = set(), []
    for doc_id, text in texts.items():
        deduplicated_text = ""
        for line in (text or "").splitlines(keepends=True):
            deduplicated_text += (
                line if not normalise(line) or normalise(line) not in seen else ""
            )
            seen.add(normalise(line))
        expected.append((doc_id, deduplicated_text))
    result_df = remove_repeated_units(
        documents(spark, with_null_and_duplicate_ids(texts))
    )
    assert rows(result_df, "doc_id", "text") == expected


def test_deduplicates_short_lines_but_not_blank_lines_or_short_inline_sentences(spark):
    page = f"Home\nRead more.\n{generate_text(1, 12)}\nx"
    texts = {1: page, 2: page, 3: "HOME\n\nNew. Read more.\n \n\nok\nok"}
    result_df = remove_repeated_units(documents(spark, texts))
    assert rows(result_df, "doc_id", "text") == [
        (1, page),
        (2, ""),
        (3, "\nNew. Read more.\n \n\nok\n"),
    ]


def test_keeps_top_ranked_paragraph_and_reports_original_offsets(spark):
    texts = {
        1: "é\n\nSame  ﬁne\nwords\n\nend",
        2: "same fine words",
        3: "SAME FINE WORDS",
    }
    docs_df = documents(spark, texts, priority=["2", None, "1"])
    paragraph_config = UnitSplitConfig(PARAGRAPH_END, min_chars=5)
    actual = remove_repeated_units(docs_df, paragraph_config, col("priority")).collect()
    assert sorted(
        (row.doc_id, row.text, [*map(tuple, row.removed)]) for row in actual
    ) == [
        (1, "é\n\nend", [(4, 23, 3, 0)]),
        (2, "", [(0, 15, 3, 0)]),
        (3, "SAME FINE WORDS", []),
    ]


def test_removes_duplicate_inline_sentences_and_preserves_line_break(spark):
    passage = f"Ka. {generate_text(1, 12)}. Lo mi! {generate_text(2, 12)}. Nu."
    texts = {
        1: f"One. {passage} More",
        2: f"Two. {passage}\nKa. Nu.",
        3: f"One. {passage} More\nx",
    }
    result_df = remove_repeated_units(documents(spark, texts))
    # The passage's short first sentence is kept because it is grouped with the preceding sentence, which is unique.
    assert rows(result_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, "Two. Ka. \nKa. Nu."),
        (3, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(documents(spark, {})).collect() == []
