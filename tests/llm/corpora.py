"""Small test corpora. All words, texts and chat turns are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["brz", "sch", "öck", "wer", "pf", "ung", "ätz", "ein"],
    "cc": ["да", "ро", "ли", "ск", "ий", "не", "жу", "ва"],
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = (
    "row",
    "spans",
    "start",
    "end",
    "group",
    "tile",
    "count",
    "n",
    "rank",
    "digest",
    "score",
    "label",
    "piece",
    "length",
    "offset",
    "host",
    "path",
    "template",
    "height",
    "_salt",
    "_word",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a single line of random words in a synthetic language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(
    spark: SparkSession, rows: Mapping | Sequence[tuple], **extra_columns: Sequence
) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, plus ``extra_columns`` and the clashing columns."""
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(arrays)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_COLUMN_NAMES`` that is not yet in ``df``."""
    return df.withColumns(
        {name: lit("x") for name in CLASHING_COLUMN_NAMES if name not in df.columns}
    )


def with_null_and_duplicate_ids(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return the documents plus null-ID rows and exact and conflicting duplicates of the first."""
    first_doc = next(iter(texts.items()))
    return [
        *texts.items(),
        first_doc,
        (first_doc[0], None),
        (None, first_doc[1]),
        (None, None),
    ]
