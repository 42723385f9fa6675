"""Tests that suffix array construction and substring deduplication match brute-force results."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from tallystar.llm.suffix_array import permuted_lcp_array, suffix_array
from tallystar.llm.suffix_dedup import (
    drop_repeated_passages,
    remove_repeated_substrings,
    repeated_spans,
)
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids


def brute_force_duplicate_spans(texts, min_bytes, keep_first=False):
    """Return the maximal duplicate byte spans to remove from each text, keyed by document ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    ngram_index = defaultdict(list)
    masks = {doc_id: bytearray(len(data)) for doc_id, data in encoded.items()}
    for doc_id, data in encoded.items():
        for start in range(len(data) - min_bytes + 1):
            ngram_index[data[start : start + min_bytes]].append((doc_id, start))
    for occurrences in ngram_index.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            masks[doc_id][start : start + min_bytes] = b"x" * min_bytes
    return {
        doc_id: [match.span() for match in re.finditer(b"x+", mask)]
        for doc_id, mask in masks.items()
    }


def generate_overlapping_texts():
    rng = random.Random(1)
    passage = generate_text(1, 40, "cc")
    base = generate_text(2, 120)
    texts = {
        1: base,
        2: base,
        3: None,
        4: "",
        5: "short",
        6: "short",
        7: "ab" * 50,
        -8: "é" * 31,
    }
    texts[9] = generate_text(3, 14_000) + passage + "z" * 40_000
    texts[10], texts[11] = generate_text(4, 30) + base[:30], base[
        30:60
    ] + generate_text(5, 30)
    for doc_id in range(20, 90):
        texts[doc_id] = (
            generate_text(doc_id, 15)
            + passage[rng.randrange(20) :]
            + generate_text(-doc_id * 7, 15)
        )
    for doc_id in range(100, 160):
        position = rng.randrange(len(base))
        texts[doc_id] = base[:position] + str(doc_id) + base[position + 1 :]
    return texts


def assert_suffix_array_correct(data: bytes):
    suffix_order = suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_order)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert (
        permuted_lcp_array(np.frombuffer(data, np.uint8), suffix_order)[
            suffix_order
        ].tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60), st.integers(1, 4))
def test_suffix_array_handles_repetitive_bytes(symbols, num_repeats):
    assert_suffix_array_correct(bytes(symbols) * num_repeats)


def test_suffix_array_handles_large_alphabet_in_recursion():
    assert_suffix_array_correct(random.Random(2).randbytes(1500) * 2)


def test_removes_exactly_the_duplicate_bytes(spark):
    texts = generate_overlapping_texts()
    expected = brute_force_duplicate_spans(texts, 60)
    actual = remove_repeated_substrings(
        documents(spark, with_null_and_duplicate_ids(texts)), min_bytes=60
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_bytes = bytearray((texts[row.doc_id] or "").encode())
        assert row.n_bytes == len(expected_bytes)
        assert [tuple(span) for span in row.removed] == expected[row.doc_id]
        for start, end in reversed(expected[row.doc_id]):
            del expected_bytes[start:end]
        assert row.kept == expected_bytes


def test_keeps_first_occurrences_when_groups_exceed_shard_size(spark, as_if_large):
    texts = generate_overlapping_texts()
    actual = repeated_spans(
        documents(spark, texts), 45, keep_first=True, shard_bytes=1500
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_duplicate_spans(texts, 45, True).items()
        if spans
    }
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in actual
    } == expected


def test_passage_removal_respects_word_and_character_boundaries(spark):
    passage = generate_text(1, 60)
    unspaced = generate_text(2, 40, "cc").replace(" ", "")
    texts = {
        1: f"first {passage} one",
        2: f"last {passage} only",
        3: passage,
        4: None,
        5: f"\u00e9{unspaced}\u00e9",
        6: f"\u0129{unspaced}\u00e8",
    }
    docs_df = documents(spark, texts).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {**texts, 2: "last  only", 6: "\u0129\u00e8"}
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, text and len(text))
        for doc_id, text in expected.items()
        if doc_id != 3
    ]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(spark):
    rng = random.Random(3)
    over_limit, at_limit = (
        " ".join(rng.choices("abcdefgh", k=num_words)) for num_words in (51, 50)
    )
    texts = {
        1: over_limit,
        2: f"é {over_limit} end",
        3: over_limit,
        4: f"xo {at_limit} ox",
        5: f"yo {at_limit} oy",
    }
    deduplicated_df = drop_repeated_passages(documents(spark, texts))
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, over_limit),
        (2, "é  end"),
        (4, texts[4]),
        (5, texts[5]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, {})).collect() == []
