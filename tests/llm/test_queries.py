"""Tests that the built-in corpus queries match brute-force results on the full sample tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallystar.llm import queries
from tests.comparison import rows
from tests.llm import test_jaccard, test_packing, test_suffix_dedup
from tests.test_lost_executors import losing_shuffle_output


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(rows(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text"))


def test_jaccard_components(spark, small_dir, texts):
    expected = test_jaccard.brute_force_clusters(texts, 3, 0.9)
    assert rows(queries.jaccard_components(spark, small_dir)) == expected


def test_repeated_substrings_tolerates_executor_loss(spark, small_dir, texts):
    expected = []
    for doc_id, spans in test_suffix_dedup.brute_force_duplicate_spans(
        texts, 400
    ).items():
        deduplicated = bytearray(original := texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                doc_id,
                len(original),
                len(original) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    with losing_shuffle_output(spark):
        assert rows(queries.repeated_substrings(spark, small_dir)) == expected


def test_packed_pieces(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(test_packing.get_tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece_index, piece_tokens in enumerate(itertools.batched(token_ids, 4096)):
            checksum = zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
            expected.append(
                (doc_id, piece_index, 4096 * piece_index, len(piece_tokens), checksum)
            )
    packed_table = queries.packed_pieces(spark, small_dir).toArrow()
    assert (
        rows(packed_table, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    sequence_lengths = {}
    for sequence_id, offset, length in rows(
        packed_table, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths.get(sequence_id, 0) <= 4096 - length
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_detects_all_verbatim_benchmark_items(spark, small_dir, texts):
    items = rows(pq.read_table(f"{small_dir}/benchmark.parquet"))
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id, item in items
        if item in texts[doc_id]
    }
    actual = queries.contaminated_documents(spark, small_dir).collect()
    assert verbatim_pairs and verbatim_pairs <= {
        (row.doc_id, item_id) for row in actual for item_id in row.item_ids
    }
