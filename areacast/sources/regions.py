"""Region configurations: the areas and years in scope, and the area-to-region mapping."""

import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
)

from areacast.columns import AREA_YEAR
from areacast.operators.bloom import BloomFilter
from areacast.operators.working_tables import lasting_table
from areacast.runtime import checkpoint
from areacast.sources.tables import RAW_SCHEMAS, read_table

# Maximum number of (area, year) listings to broadcast, about 70 MB as a hash table.
MAX_BROADCAST_PAIRS = 1_000_000

# Above that threshold, hot join keys are salted by blocks of consecutive row or region IDs.
IDS_PER_BLOCK = 4_096
BLOCKS_PER_KEY = 65_536


class Regions:
    """Regions defined by lists of areas and years. They may overlap or contain duplicate codes.

    Spark estimates the size of an exploded array from its source table, which is far too low.
    Derived DataFrames therefore use a shuffle join hint unless their size has been counted.
    """

    def __init__(self, configs: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS):
        self.configs = configs
        self.broadcast_pairs = broadcast_pairs
        self._building_filter = threading.Lock()

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> "Regions":
        return cls(read_table(spark, data_dir, "region_configs"))

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> "Regions":
        """Read ``{"years": [...], "zip_codes": [...]}``, or a list of those with ``region_id``."""
        raw_configs = spark.read.json(
            str(path), RAW_SCHEMAS["region_configs"], multiLine=True, mode="FAILFAST"
        )
        configs = raw_configs.fillna({"region_id": 1})
        total_count, distinct_id_count, complete_count = configs.agg(
            count("*"),
            count_distinct("region_id"),
            count_if(col("years").isNotNull() & col("zip_codes").isNotNull()),
        ).first()
        if total_count == 0 or complete_count < total_count:
            raise ValueError(f"Every region in {path} needs 'years' and 'zip_codes'.")
        if distinct_id_count < total_count:
            raise ValueError(f"Every region in {path} needs a 'region_id' of its own.")
        return cls(configs)

    def through(self, last_year: int) -> "Regions":
        """Return the same regions with the years after ``last_year`` removed."""
        years = F.filter("years", lambda year: year <= last_year)
        # Checkpoint because Spark evaluates local relations during planning, where concurrent
        # jobs would share the lambda variable and overwrite each other's year.
        return Regions(
            checkpoint(self.configs.withColumn("years", years)), self.broadcast_pairs
        )

    def listings(self, details: DataFrame | None = None) -> DataFrame:
        """Return one row per ``region_id``, ``zip`` and ``year``, with the region's ``details``.

        To avoid skew from large regions, details are joined while each region is still one row,
        and areas are repartitioned before the years are exploded.
        """
        extra_cols = [] if details is None else details.drop("region_id").columns
        configs = (
            self.configs.join(details, "region_id", "left")
            if extra_cols
            else self.configs
        )
        return _explode_years(
            _explode_areas(configs, extra_cols).repartition("region_id", "zip")
        )

    def scope(self) -> DataFrame:
        """Return each in-scope (zip, year) with the count and IDs of the regions that list it."""
        return (
            self.listings()
            .groupBy(*AREA_YEAR)
            .agg(
                count("*").alias("regions"),
                sort_array(collect_list("region_id")).alias("region_ids"),
            )
        )

    def by_area(self, df: DataFrame) -> DataFrame:
        """Join each row to every region with its area, adding ``region_id`` and ``listed_years``."""
        return self._attach(df, _explode_areas(self.configs), ["zip"])

    def by_area_year(
        self, df: DataFrame, listings: DataFrame | None = None
    ) -> DataFrame:
        """Join to ``listings`` on area and year, replicating each row per matching region."""
        return self._attach(
            df, self.listings() if listings is None else listings, AREA_YEAR
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to in-scope rows. Expects only a few rows per area and year."""
        return self.keep_late(self.keep_early(df))

    def keep_early(self, df: DataFrame) -> DataFrame:
        """Drop the out-of-scope rows that can be identified without a shuffle.

        The year range is pushed down to the scan. If the listings are too large to broadcast, a
        Bloom filter on area is used instead, and ``keep_late`` removes the few false positives.
        """
        year_filtered = df.where(
            col("year").between(self._extent.first, self._extent.last)
        )
        if not self.are_few:
            with self._building_filter:
                return self._listed_areas.keep(year_filtered)
        scope_keys = broadcast(
            _explode_years(_explode_areas(self.configs)).select(*AREA_YEAR)
        )
        return year_filtered.join(scope_keys, AREA_YEAR, "left_semi").select(df.columns)

    def keep_late(self, df: DataFrame) -> DataFrame:
        """Drop out-of-scope rows left by ``keep_early``. Expects few rows per area and year."""
        if self.are_few:
            return df
        scope_keys = self.listings().select(*AREA_YEAR).distinct()
        return df.join(scope_keys.hint("merge"), AREA_YEAR, "left_semi").select(
            df.columns
        )

    def keep_skewed(self, df: DataFrame) -> DataFrame:
        """Filter like ``keep_late``, for a table that is skewed by area and unique by ``row_id``.

        Unless ``are_few`` is true, the input is materialized once. Usually few of its (area, year)
        keys are out of scope, so a broadcast anti join removes them without shuffling the rows.
        """
        if self.are_few:
            return df
        df = lasting_table(df)
        # Without the checkpoints, Spark would join every row before deduplicating the keys.
        input_keys = checkpoint(df.select(AREA_YEAR).distinct())
        scope_keys = self.listings().select(AREA_YEAR).distinct()
        unmatched_keys = checkpoint(
            input_keys.join(scope_keys.hint("merge"), AREA_YEAR, "anti")
        )
        if unmatched_keys.count() <= self.broadcast_pairs:
            in_scope = df.dropna(subset=AREA_YEAR).join(
                broadcast(unmatched_keys), AREA_YEAR, "anti"
            )
            return in_scope.select(df.columns)
        salted_key = [*AREA_YEAR, "block"]
        salted = _with_block_id(df, "row_id")
        matched_keys = self.keep_late(checkpoint(salted.select(salted_key).distinct()))
        return salted.join(matched_keys.hint("merge"), salted_key, "left_semi").select(
            df.columns
        )

    @property
    def are_few(self) -> bool:
        """Whether the listings can be broadcast, using the array lengths as an upper bound."""
        return (self._extent.pairs or 0) <= self.broadcast_pairs

    @cached_property
    def _extent(self) -> Row:
        return self.configs.selectExpr(
            "sum(bigint(size(zip_codes)) * greatest(size(years), 1)) AS pairs",
            "sum(size(zip_codes)) AS areas",
            "min(array_min(years)) AS first",
            "max(array_max(years)) AS last",
        ).first()

    @cached_property
    def _listed_areas(self) -> BloomFilter:
        return BloomFilter.of(
            _explode_areas(self.configs).select("zip"), self._extent.areas or 0
        )

    def _attach(
        self, df: DataFrame, memberships: DataFrame, join_key: list[str]
    ) -> DataFrame:
        """Join ``df``, which has few rows per key, to ``memberships``, which may be skewed."""
        if self.are_few:
            return df.join(broadcast(memberships), join_key)
        salted_key = [*join_key, "block"]
        salted = _with_block_id(memberships, "region_id")
        replicated = df.join(
            salted.select(salted_key).distinct().hint("merge"), join_key
        )
        return replicated.join(salted.hint("merge"), salted_key).drop("block")


def _explode_areas(configs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    zip_expr = "explode(array_distinct(zip_codes)) AS zip"
    exploded = configs.selectExpr(
        "region_id", zip_expr, "years AS listed_years", *extra_cols
    )
    return exploded.where("zip IS NOT NULL")


def _explode_years(areas: DataFrame) -> DataFrame:
    exploded = areas.selectExpr("*", "explode(array_distinct(listed_years)) AS year")
    return exploded.where("year IS NOT NULL").drop("listed_years")


def _with_block_id(df: DataFrame, id_col: str) -> DataFrame:
    block_expr = f"pmod({id_col} DIV {IDS_PER_BLOCK}, {BLOCKS_PER_KEY}) AS block"
    return df.selectExpr("*", block_expr)
