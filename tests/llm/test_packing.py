"""Tests that every token is packed exactly once, into a near-minimal number of sequences."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm.packing import assemble_sequences, pack_pieces, plan_bins
from tallystar.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    documents,
    generate_text,
    with_clashing_columns,
    with_null_and_duplicate_ids,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_has_maximum_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in plan_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subsets = (
                s
                for n in range(len(others) + 1)
                for s in itertools.combinations(others, n)
            )
            max_fill = max(longest + sum(s) for s in subsets if longest + sum(s) <= 30)
            assert combination <= remaining and sum(combination.elements()) == max_fill
            remaining -= combination
    assert not remaining


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**10 // length) for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    min_bins = sum(length * count for length, count in histogram.items()) / 512
    assert (
        len(plan) < 3 * 512 and sum(num_bins for _, num_bins in plan) < 1.001 * min_bins
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_token_ids_match_full_text_tokenization(
    spark, as_if_large, name, by_word
):
    texts = {doc_id: generate_text(doc_id, 3 * doc_id, "bb") for doc_id in range(1, 40)}
    texts |= {
        40: None,
        41: "",
        42: generate_text(0, 8_000),
        43: "a " * 127,
        44: "a " * 128,
    }
    texts[45] = "It's ^ a^b e\u0301 \u0301 ΟΔΟΣ x\u00a0y\x1cz\x0b"
    texts[45] += " <|endoftext|>! <|ENDOFTEXT|> 😀 2024"
    texts[46] = (
        "Straße, ÀÉÎ!!! ÿ. Ÿ. A.b ... x×y 'tis J\u030c. word<|endoftext|> Word%%% word"
    )
    docs_df = documents(spark, with_null_and_duplicate_ids(texts))
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(name), 1, 128, by_word=by_word
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 128)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    actual = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(actual[piece.doc_id]) == 128 * piece.piece
        token_ids = sequences[piece.sequence_id].token_ids
        actual[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    expected = {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert actual == expected
    token_counts = [row.n_tokens for row in sequences.values()]
    assert (
        sum(token_counts) == sum(map(len, actual.values())) and max(token_counts) <= 128
    )
    assert len(token_counts) <= math.ceil(sum(token_counts) / 128) + 3


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, {}), get_tokenizer_path(), 1, 128), 128
    )
    assert assemble_sequences(packed_df).collect() == []


def test_rejects_oversized_pieces_and_token_id_overflow(spark):
    with pytest.raises(ValueError, match="length"):
        list(plan_bins({9: 1}, 8))
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_into_pieces(
            documents(spark, {}), get_tokenizer_path(), 1, 128, id_type="<u1"
        )
