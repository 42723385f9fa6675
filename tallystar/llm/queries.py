"""Predefined jobs that each apply one corpus operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size, transform

from tallystar.llm.decontamination import contamination_report
from tallystar.llm.documents import read_table
from tallystar.llm.expressions import total
from tallystar.llm.jaccard import similar_documents
from tallystar.llm.language import fit_language_model, identify_languages
from tallystar.llm.line_dedup import remove_repeated_units
from tallystar.llm.packing import pack_pieces
from tallystar.llm.quality import score_quality
from tallystar.llm.quality_evidence import fit_classifier
from tallystar.llm.stages import SEQUENCE_TOKENS, tokenize_for_training
from tallystar.llm.suffix_dedup import remove_repeated_substrings
from tallystar.llm.url_filter import UrlRule, classify_urls, is_likely_spam

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

LANGUAGE_FOLDS = 5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus and report each document's removed spans."""
    deduplicated = remove_repeated_units(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", _removed_bytes().alias("n_removed"), "removed"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    return similar_documents(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. URL templates learn from spam labels based on the HTML."""
    pages = read_table(spark, data_dir, "pages")
    labelled = pages.select(
        "page_id", "url", is_likely_spam(col("html")).alias("is_bad")
    )
    return classify_urls(labelled, URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier, host=col("source"), path=col("lang"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        _removed_bytes().alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark passage, with the matched items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a token id checksum."""
    pieces = tokenize_for_training(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _removed_bytes() -> Column:
    return total(transform("removed", lambda span: span["end"] - span["start"]))
