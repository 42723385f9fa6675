"""Pipeline from raw documents to packed training sequences. See ``tallystar.llm.stages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm import stages

STAGES = [
    ("language_id", stages.filter_languages),
    ("jaccard_join", stages.remove_near_duplicates),
    ("suffix_array_dedup", stages.remove_repeated_passages),
    ("decontamination", stages.remove_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences."""
    return stages.run_stages(spark, [stage for _, stage in STAGES], sf_dir)
