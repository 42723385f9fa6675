"""Tests for column expression helpers."""

from __future__ import annotations

import datetime
import itertools
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.functions import col

from tallystar.functions.dates import calendar_year, make_date_or_null
from tallystar.functions.fingerprints import row_fingerprint
from tallystar.functions.text import format_caption, format_short_date, rounded_percent
from tests.made_up import make_df


def values(df, column):
    return df.select(column).toArrow()[0].to_pylist()


def test_make_date_or_null_matches_standard_library(spark):
    def expected(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, -1, 0, 1, 1500, 1582, 1900, 2000, 2001, 2004, 9999, 10000, 2**31 - 1]
    days = [None, -(2**31), 0, 1, 10, 28, 29, 30, 31, 32]
    cases = list(itertools.product(years, [None, *range(14)], days))
    dates = values(
        make_df(spark, "y int, m int, d int", cases), make_date_or_null("y", "m", "d")
    )
    assert dates == [expected(*parts) for parts in cases]


def test_calendar_year_is_null_outside_calendar_range(spark):
    date_strings = ["1970-01-01", "1970-01-02", "2021-12-31", "2022-01-01", None]
    df = spark.createDataFrame(
        pa.table({"date": pa.array(date_strings).cast(pa.date32())})
    )
    assert values(df, calendar_year()) == [None, 1970, 2021, None, None]


def test_rounded_percent_rounds_half_away_from_zero(spark):
    def expected(part, total):
        if part is None or not total:
            return None
        percent = Fraction(100 * part, total)
        return int(math.copysign(math.floor(abs(percent) + Fraction(1, 2)), percent))

    pairs = list(
        itertools.product(
            [None, -29, -1, 0, 1, 5, 29], [None, -200, -8, 0, 8, 200, 999]
        )
    )
    pairs.append((2**63 - 1, 2**63 - 1))
    df = make_df(spark, "a bigint, b bigint", pairs)
    actual = values(df, rounded_percent(col("a"), col("b")))
    assert actual == [expected(*pair) for pair in pairs]


def test_format_caption_treats_null_as_empty_string(spark):
    df = spark.createDataFrame(pa.table({"date": [datetime.date(1998, 3, 7), None]}))
    assert values(df, format_caption("On {}.", format_short_date(col("date")))) == [
        "On 3/7/1998.",
        "On .",
    ]


def test_row_fingerprint_matches_group_by_equality(spark):
    strings = [None, "", "a", "ab", "b", "A", "a ", '{"0":1}']
    numbers = [None, 0.0, -0.0, 1.0, float("nan")]
    df = make_df(
        spark,
        "a string, b string, x double, i int, j int",
        itertools.product(strings, strings, numbers, [None, 1, 11], [None, 1]),
    )
    hashed_df = df.withColumn("digest", row_fingerprint(df, df.columns))
    assert hashed_df.select("digest").distinct().count() == df.distinct().count()
    assert hashed_df.distinct().count() == df.distinct().count()
