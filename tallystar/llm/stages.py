"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return documents with the same
columns as their input. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
``doc_id``, and empty input produces empty output.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.documents import read_table
from tallystar.llm.jaccard import drop_near_duplicates
from tallystar.llm.language import fit_language_model, filter_by_language
from tallystar.llm.packing import assemble_sequences, pack_pieces
from tallystar.llm.suffix_dedup import drop_repeated_passages
from tallystar.llm.tokens import tokenize_into_pieces
from tallystar.sources.scratch import stores_only_result

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for stage in stages:
        docs = stores_only_result(stage)(spark, docs, data_dir)
    return docs


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one corpus language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Blank texts are always kept.

    Near duplicates share at least 80% of their five-word shingles.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of at least 200 bytes or over 50 words."""
    return drop_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack the token ids into sequences of at most 4,096 tokens.

    A null text produces only the end-of-document token.
    """
    # The vocabulary fits in 16 bits, which halves storage and shuffle size.
    packed_pieces = pack_pieces(tokenize_for_training(docs, "<u2"), SEQUENCE_TOKENS)
    return assemble_sequences(packed_pieces, "<u2")


def tokenize_for_training(
    docs: DataFrame, id_type: str = "<u4", tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` with the standard tokenizer.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, id_type, by_word=True
    )
