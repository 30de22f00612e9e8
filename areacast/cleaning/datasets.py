"""Source tables and cleaning functions for the seven processed datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning import detail, reports, totals, unemployment
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.regions import Regions
from areacast.sources.tables import RawTables, parquet_tables
from areacast.sources.workspace import Workspace

DETAIL_QUARANTINE = "quarantine/industry_detail"


@dataclass(frozen=True)
class Dataset:
    """A source table, its cleaning function and the measure used to summarize a load."""

    source: str
    clean: Callable[..., DataFrame]
    measure: str


DATASETS = {
    "industry_detail": Dataset("industry_detail", detail.sector_rows, "est"),
    "business_totals": Dataset("business_totals", totals.current_totals, "est"),
    "household_income": Dataset(
        "income_report", reports.household_income, "median_hh_income"
    ),
    "population": Dataset("population_report", reports.population, "total_population"),
    "age_bands": Dataset("age_report", reports.age_bands, "total_retirement"),
    "household_counts": Dataset(
        "household_report", reports.household_counts, "total_households"
    ),
    "unemployment": Dataset(
        "unemployment_series", unemployment.yearly_unemployment, "unemployment_rate"
    ),
}


class Loader:
    """Cleans raw tables for the configured regions without writing any output."""

    def __init__(self, raw: RawTables, regions: Regions | None = None):
        self.raw = raw
        self._regions = regions

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Loader":
        return cls(parquet_tables(spark, data_dir))

    @cached_property
    def regions(self) -> Regions:
        return self._regions or Regions(self.raw("region_configs"))

    def clean(self, name: str) -> DataFrame:
        """Clean a dataset, applying ``Regions.keep_early`` to all but region-level unemployment."""
        filter_kwargs = (
            {} if name == "unemployment" else {"keep": self.regions.keep_early}
        )
        return DATASETS[name].clean(self.raw(DATASETS[name].source), **filter_kwargs)

    def load(self, name: str) -> DataFrame:
        """Return a cleaned dataset filtered to exactly the configured areas and years."""
        cleaned = self.clean(name)
        if name == "unemployment":
            return cleaned
        if name == "industry_detail":
            return self.regions.keep_skewed(cleaned)
        return self.regions.keep_late(cleaned)

    def outputs(self, name: str) -> dict[str, DataFrame]:
        """Return a load's output tables. The industry detail and its quarantine share one scan."""
        if name != "industry_detail":
            return {processed_table(name): self.load(name)}
        classified = detail.classify_sector_rows(
            self.raw(name), self.regions.keep_early
        )
        materialize = checkpoint if self.regions.are_few else self.regions.keep_skewed
        valid_df, rejected_df = detail.split_valid_and_rejected(materialize(classified))
        return {processed_table(name): valid_df, DETAIL_QUARANTINE: rejected_df}


def processed_table(name: str) -> str:
    """Return the workspace table name for a dataset."""
    return f"processed/{name}"


def store_dataset(
    loader: Loader, workspace: Workspace, name: str, for_joins: bool = False
) -> DataFrame:
    """Load one dataset, overwrite its table and read it back.

    The industry detail is by far the largest, so it is partitioned by year. Its quarantine table is
    also overwritten. ``for_joins`` buckets a dataset by area if it has one row per area and year.
    """
    table = processed_table(name)
    outputs = loader.outputs(name)
    bucket_by = (
        "zip" if for_joins and name not in ("industry_detail", "unemployment") else None
    )

    def write_output(target: str) -> DataFrame:
        partition_by_year = target == processed_table("industry_detail")
        return workspace.write(
            target,
            outputs[target],
            ["year"] if partition_by_year else [],
            bucket_by=bucket_by,
        )

    return run_concurrently(workspace.spark, write_output, outputs)[table]
