import random

import pytest
from pyspark.sql.functions import expr, lit

from areacast.functions import delimited, statistics, text
from areacast.operators.rows import create_small_df
from tests import brute_force


def apply(spark, function, values):
    df = create_small_df(spark, ([value] for value in values), "text string")
    return [row[0] for row in df.select(function("text")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.numeral,
            {"007": 7, "9" * 15: 10**15 - 1, "9" * 16: None, "7\n": None, "+7": None},
        ),
        (
            lambda col: text.numeral(col, "+,"),
            {"250,000+": 250000, "2,500-": None, ",": None},
        ),
        (
            text.amount,
            {"27.0%": 27.0, "±1,266": 1266.0, "1.": None, "(X)": None, None: None},
        ),
        (
            text.area_code,
            {"ZCTA5 91901!!Estimate": 91901, "ZCTA5 " + "1" * 16: None, "US": None},
        ),
        (
            lambda code: expr(text.is_sector_code(code)),
            {"23----": True, "72": True, "236///": False, "------": False, "2": False},
        ),
        (
            text.unindented,
            {"\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}Male": "Male", " Male": " Male"},
        ),
        (
            lambda path: text.extract_year_from_path("s.txt", path),
            {"a/18s.txt": 2018, "18s.txt.tmp": None},
        ),
    ],
)
def test_text_parsing_is_strict(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('a,""é ', k=rng.randrange(9))) for _ in range(2000)]
    fields = apply(spark, delimited.split_fields, lines)
    assert fields == [brute_force.parse_fields(line) for line in lines]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).withColumn("same", lit(0.1))
    stats_df = df.agg(
        statistics.sample_stddev("same"), statistics.correlation("same", "id")
    )
    assert tuple(stats_df.first()) == (0.0, None)
