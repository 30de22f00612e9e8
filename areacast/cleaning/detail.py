"""Industry detail: establishments by area, year, sector and number of employees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from areacast.columns import SIZE_BANDS
from areacast.functions.statistics import sum_or_zero
from areacast.functions.text import (
    INTEGER_PATTERN,
    matches_pattern,
    is_sector_code,
    numeral,
)
from areacast.operators.rows import RowFilter, keep_all
from areacast.sources.detail_files import NEW_LAYOUT_YEAR

# Marks a count that was suppressed because it is too small to publish. Parsed as 0.
NOT_AVAILABLE = "N"

_NUMERIC_EXPRS = [
    "row_id",
    "zip",
    "year",
    "coalesce(try_cast(left(naics, 2) AS int), 0) AS sector",
    "est",
    *(
        f"coalesce(if({band} IN ('0', '{NOT_AVAILABLE}'), 0, try_cast({band} AS bigint)), 0) {band}"
        for band in SIZE_BANDS
    ),
]
_OUTPUT_EXPRS = [
    "row_id",
    "zip",
    "year",
    "lpad(string(sector), 2, '0') AS naics",
    "est",
    *SIZE_BANDS,
]


def normalize_schema(detail: DataFrame) -> DataFrame:
    """Map the smallest size band to ``n1_4``, whichever source column its year uses."""
    smallest_band = expr(f"if(year < {NEW_LAYOUT_YEAR}, n1_4, n_lt_5)")
    return detail.withColumn("n1_4", smallest_band).drop("n_lt_5")


def parse_sector_rows(detail: DataFrame) -> DataFrame:
    """Parse valid sector rows into numeric columns, including ``sector``.

    Duplicates are retained, so this supports streaming input. Each ``coalesce`` only marks its
    column as non-nullable. Non-nullable numeric rows are compared and shuffled a third faster,
    and this table dominates the cost of every job.
    """
    return (
        _select_sector_rows(detail)
        .where(_are_bands_valid(*SIZE_BANDS))
        .selectExpr(*_NUMERIC_EXPRS)
    )


def sector_rows(detail: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Return valid sector rows, one per ``row_id``, with the two-digit sector code as ``naics``.

    Rows with the same ID are exact duplicates, so deduplicating on all columns is sufficient. This
    spreads a skewed area's rows across all tasks and drops most duplicates before the shuffle.
    """
    return keep(parse_sector_rows(detail)).distinct().selectExpr(*_OUTPUT_EXPRS)


def classify_sector_rows(detail: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Deduplicate sector rows, preserving the raw values in ``rejected`` if any band is invalid."""
    rejected = when(~_are_bands_valid(*SIZE_BANDS), struct("naics", *SIZE_BANDS)).alias(
        "rejected"
    )
    return (
        keep(_select_sector_rows(detail))
        .select(*map(expr, _NUMERIC_EXPRS), rejected)
        .distinct()
    )


def split_valid_and_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid ``sector_rows`` and raw rows rejected only for invalid size bands."""
    invalid_bands = array_compact(
        array(*(when(~_are_bands_valid(band), band) for band in SIZE_BANDS))
    )
    raw_bands = (f"rejected.{band}" for band in SIZE_BANDS)
    rejected_df = classified.where("rejected IS NOT NULL")
    rejected_df = rejected_df.select(
        "row_id", "zip", "year", "rejected.naics", "est", *raw_bands
    )
    valid_df = classified.where("rejected IS NULL").selectExpr(*_OUTPUT_EXPRS)
    return valid_df, rejected_df.withColumn("unreadable_bands", invalid_bands)


def audit_size_bands(detail: DataFrame) -> DataFrame:
    """Count the numeric, suppressed, missing and invalid raw cells by year and size band."""
    # Encode each cell as its count or a sentinel value so that rows are compared numerically.
    sentinels = {"unavailable": -1, "missing": -2, "bad": -3}
    cell_exprs = (f"""CASE WHEN {band} = '0' THEN 0
            WHEN {band} = '{NOT_AVAILABLE}' THEN {sentinels["unavailable"]}
            WHEN {_is_count(band)} THEN coalesce(try_cast({band} AS bigint), 0)
            WHEN {band} != '' THEN {sentinels["bad"]}
            ELSE {sentinels["missing"]} END AS {band}""" for band in SIZE_BANDS)
    return (
        normalize_schema(detail)
        .selectExpr("row_id", "year", *cell_exprs)
        .distinct()
        .groupBy("year", *SIZE_BANDS)
        .count()
        .unpivot(["year", "count"], SIZE_BANDS, "band", "cell")
        .groupBy("year", "band")
        .agg(
            expr("sum(if(cell >= 0, count, 0)) AS numeric_cells"),
            *(
                expr(f"sum(if(cell = {sentinels[kind]}, count, 0)) AS {kind}_cells")
                for kind in sentinels
            ),
            expr("sum(greatest(cell, 0) * count) AS establishments"),
        )
    )


def profile_years(detail: DataFrame) -> DataFrame:
    """Compute yearly control totals to validate the raw detail before cleaning."""
    return (
        normalize_schema(detail)
        .groupBy("year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("zip").alias("zips"),
            count_distinct("naics").alias("codes"),
            sum_or_zero("est").alias("est_sum"),
            sum_or_zero(numeral("n1_4")).alias("smallest_sum"),
            count_if(col("n1_4") == NOT_AVAILABLE).alias("smallest_unavailable"),
        )
    )


def _select_sector_rows(detail: DataFrame) -> DataFrame:
    sectors = normalize_schema(detail).where(
        f"{is_sector_code('naics')} AND {matches_pattern('zip', INTEGER_PATTERN)}"
    )
    zip_expr = "coalesce(try_cast(zip AS bigint), 0) AS zip"
    return sectors.selectExpr("row_id", zip_expr, "year", "naics", "est", *SIZE_BANDS)


def _are_bands_valid(*bands: str) -> Column:
    """Check that every band holds a count or ``NOT_AVAILABLE``. The result is never null."""
    checks = (
        f"({_is_count(band)} OR {band} = '{NOT_AVAILABLE}') IS TRUE" for band in bands
    )
    return expr(" AND ".join(checks))


def _is_count(band: str) -> str:
    """Build a SQL predicate for a valid count. Single-character cells (90%) skip the regex."""
    return f"if(octet_length({band}) = 1, {band} BETWEEN '0' AND '9', {matches_pattern(band, INTEGER_PATTERN)})"
