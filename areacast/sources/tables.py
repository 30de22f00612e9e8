"""Raw table schemas and readers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Loads a raw table by its name in RAW_SCHEMAS, regardless of where it is stored.
RawTables = Callable[[str], DataFrame]

REPORT_TABLES = ("income_report", "population_report", "age_report", "household_report")
REPORT_LINE_SCHEMA = "file_id bigint, year int, line_no int, cells array<string>"

RAW_SCHEMAS = {
    "region_configs": (
        "region_id bigint, region_name string, years array<int>, zip_codes array<bigint>"
    ),
    "industry_detail": (
        "row_id bigint, year int, released_at timestamp, zip string, naics string, est bigint, "
        "n1_4 string, n_lt_5 string, n5_9 string, n10_19 string, n20_49 string, n50_99 string, "
        "n100_249 string, n250_499 string, n500_999 string, n1000 string"
    ),
    "business_totals": (
        "row_id bigint, year int, released_at timestamp, zip string, name string, empflag string, "
        "emp_nf string, emp bigint, qp1_nf string, qp1 bigint, ap_nf string, ap bigint, "
        "est bigint, city string, stabbr string, cty_name string"
    ),
    "totals_files": "file_id bigint, path string, released_at timestamp, content binary",
    "download_files": "file_id bigint, path string, content binary",
    "unemployment_series": (
        "region_id bigint, obs_date string, rate_first double, rate_revised double"
    ),
    **dict.fromkeys(REPORT_TABLES, REPORT_LINE_SCHEMA),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a raw table from Parquet files arriving anywhere under ``input_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


def parquet_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Return a loader that reads raw tables from ``data_dir`` on demand."""
    return lambda name: read_table(spark, data_dir, name)
