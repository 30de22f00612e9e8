"""Jobs that each clean one source from a directory of raw tables.

Each load overwrites its table in ``workspace`` (a scratch workspace by default) and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning import detail, reports
from areacast.cleaning.datasets import Loader, store_dataset
from areacast.sources.tables import read_table
from areacast.sources.workspace import Workspace


def load_industry_detail(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load sector rows with numeric size bands and quarantine rows with invalid bands."""
    return _load_dataset(spark, data_dir, workspace, "industry_detail")


def load_business_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the latest release of the totals for each configured area and year."""
    return _load_dataset(spark, data_dir, workspace, "business_totals")


def load_household_income(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the median household income for each configured area and year."""
    return _load_dataset(spark, data_dir, workspace, "household_income")


def load_population(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the total population for each configured area and year."""
    return _load_dataset(spark, data_dir, workspace, "population")


def load_age_bands(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load mid-career and retirement-age resident counts for each configured area and year."""
    return _load_dataset(spark, data_dir, workspace, "age_bands")


def load_household_counts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the household count for each configured area and year."""
    return _load_dataset(spark, data_dir, workspace, "household_counts")


def load_unemployment(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the mean unemployment rate for each region and year."""
    return _load_dataset(spark, data_dir, workspace, "unemployment")


def unpivot_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide income reports into a long table of every area, measure and label."""
    return reports.unpivot_wide_report(read_table(spark, data_dir, "income_report"))


def size_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, suppressed, missing and invalid cells by year and size band."""
    return detail.audit_size_bands(read_table(spark, data_dir, "industry_detail"))


def age_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many age cells parse to null, and why, for each year and band."""
    return reports.audit_age_cells(read_table(spark, data_dir, "age_report"))


def _load_dataset(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, name: str
) -> DataFrame:
    workspace = workspace or Workspace.scratch(spark)
    return store_dataset(Loader.from_tables(spark, data_dir), workspace, name)
