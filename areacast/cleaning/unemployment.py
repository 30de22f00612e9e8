"""Monthly unemployment rates by region."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, year

from areacast.functions.text import parse_iso_date


def yearly_unemployment(series: DataFrame) -> DataFrame:
    """Average the first-published rate by region and year, ignoring revised rates.

    Exact duplicates are dropped, but distinct rows for the same date are all included.
    """
    initial_rate = col("rate_first")
    rates = series.distinct().select(
        "region_id",
        year(parse_iso_date("obs_date")).alias("year"),
        when(F.abs(initial_rate) < math.inf, initial_rate).alias("rate"),
    )
    return (
        rates.where(col("year").isNotNull())
        .groupBy("region_id", "year")
        .agg(
            count("rate").alias("observations"), avg("rate").alias("unemployment_rate")
        )
    )
