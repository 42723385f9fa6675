"""Tests that each pipeline stage takes effect and leaves clean documents unchanged."""

from __future__ import annotations

from pyspark.sql.functions import col, when

from corpus_pipeline import STAGES
from tallystar.llm.stages import run_stages
from tests.comparison import rows
from tests.llm.corpora import documents, generate_text, with_null_and_duplicate_ids


def run(spark, input_dir, texts, benchmark_item):
    """Run the pipeline and return each stage's input documents and the final sequences."""
    docs_df = documents(spark, texts).withColumn("lang", when(col("doc_id") != 2, "aa"))
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    items_df = documents(spark, {1: benchmark_item}).withColumnRenamed(
        "doc_id", "item_id"
    )
    items_df.write.parquet(str(input_dir / "benchmark.parquet"))
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(dict(rows(input_df, "doc_id", "text")))
            return stage(spark, input_df, data_dir)

        return wrapper

    return (
        stage_inputs,
        run_stages(
            spark, [capture_input(stage) for _, stage in STAGES], str(input_dir)
        ).collect(),
    )


def test_each_stage_removes_its_target_defects(spark, tmp_path):
    passage = generate_text(100, 55)
    benchmark_item = generate_text(101, 25)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(1, 8)}
    texts |= {8: None, 9: "", 10: "1234 5678", 11: texts[1], 12: f"{texts[2]} kalo"}
    texts |= {
        13: f"{generate_text(13, 90)} {passage} ka",
        14: f"{generate_text(14, 90)} {passage} lo",
    }
    texts |= {
        15: f"{generate_text(15, 90)} {benchmark_item}",
        16: generate_text(16, 20_000),
    }
    stage_inputs, sequences = run(
        spark, tmp_path, with_null_and_duplicate_ids(texts), benchmark_item
    )

    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [{None, 8, 9, 10}, {11, 12}, set(), {15}]
    assert stage_inputs[-1] == {
        doc_id: texts[doc_id] for doc_id in stage_inputs[-1]
    } | {14: f"{generate_text(14, 90)}  lo"}
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        stage_inputs[-1]
    )
    assert all(sum(row.lengths) == len(row.token_ids) <= 4096 for row in sequences)


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, {}, "an item") == ([{}] * len(STAGES), [])
