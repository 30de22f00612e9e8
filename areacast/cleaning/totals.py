"""Business totals: employment, payroll and establishments by area and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from areacast.columns import AREA_YEAR, TOTALS_FIELDS
from areacast.functions.text import INTEGER_PATTERN, matches_pattern
from areacast.operators.rows import RowFilter, keep_all, get_latest_records
from areacast.sources.tables import read_table

# Later releases supersede earlier ones. Within a release, the later source row takes precedence.
RELEASE_ORDER = ["released_at", "row_id"]


def parse_totals(totals: DataFrame, fields: Sequence[str] = TOTALS_FIELDS) -> DataFrame:
    """Parse all releases, dropping rows with an invalid area code. Supports streaming input."""
    valid_df = totals.where(matches_pattern("zip", INTEGER_PATTERN))
    return valid_df.selectExpr(
        "try_cast(zip AS bigint) AS zip", "year", *RELEASE_ORDER, *fields
    )


def get_latest_releases(
    totals: DataFrame, fields: Sequence[str] = TOTALS_FIELDS, keep: RowFilter = keep_all
) -> DataFrame:
    """Return the latest release per area and year. Nulls are not filled from older releases."""
    return get_latest_records(
        keep(parse_totals(totals, fields)), AREA_YEAR, RELEASE_ORDER
    )


def current_totals(
    totals: DataFrame, fields: Sequence[str] = TOTALS_FIELDS, keep: RowFilter = keep_all
) -> DataFrame:
    """Return ``zip``, ``year`` and ``fields`` from the latest release per area and year."""
    return get_latest_releases(totals, fields, keep).drop(*RELEASE_ORDER)


def build_establishment_series(totals: DataFrame) -> DataFrame:
    """Return ``zip``, ``year`` and ``est`` where the latest release has a non-null count."""
    return current_totals(totals, ["est"]).where("est IS NOT NULL")


def read_establishment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the establishment series for all areas in ``data_dir``, without filtering by region."""
    return build_establishment_series(read_table(spark, data_dir, "business_totals"))
