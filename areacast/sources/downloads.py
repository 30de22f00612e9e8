"""Load raw tables directly from downloaded text files, for users without a Parquet copy.

A manifest maps each raw table to its files using a ``find_yearly_files`` pattern::

    {
      "industry_detail": "raw/detail/biz{yy}detail.txt",
      "business_totals": "raw/totals/biz{yy}totals.txt",
      "income_report": "raw/income/{year}.csv",
      "population_report": "raw/population/{year}.csv",
      "age_report": "raw/age/{year}.csv",
      "household_report": "raw/households/{year}.csv",
      "unemployment_series": {"1": "raw/unemployment.csv"}
    }

Unemployment files are keyed by region ID. See ``download_files`` for the unemployment and report
file formats.
"""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
)

from areacast.operators.rows import create_small_df
from areacast.runtime import checkpoint
from areacast.sources import totals_files
from areacast.sources.detail_files import scan_detail_files
from areacast.sources.download_files import (
    parse_report_lines,
    parse_series_lines,
    quarantine_invalid_lines,
)
from areacast.sources.filesystem import FileSystem
from areacast.sources.tables import REPORT_TABLES, RawTables
from areacast.sources.workspace import Workspace
from areacast.sources.yearly_files import find_yearly_files


def load_downloaded_tables(workspace: Workspace, manifest_path: str) -> RawTables:
    """Return a loader for a manifest's raw tables. Malformed lines go to workspace quarantine."""
    spark = workspace.spark
    manifest = json.loads(FileSystem(spark, manifest_path).read(manifest_path))

    def load_table(name: str) -> DataFrame:
        if name not in manifest:
            raise ValueError(f"{manifest_path} names no files for '{name}'.")
        if name in REPORT_TABLES:
            lines = read_text_lines(
                spark, _require_files(spark, manifest[name]), "year int"
            )
            return quarantine_invalid_lines(
                parse_report_lines(lines.drop("released_at")), workspace, name
            )
        if name == "business_totals":
            is_latin_1 = f"year >= {totals_files.LATIN_1_FROM_YEAR}"
            lines = read_text_lines(
                spark, _require_files(spark, manifest[name]), "year int", is_latin_1
            )
            lines = totals_files.ingest_lines(lines, workspace)
            return lines.withColumn("row_id", shiftleft("file_id", 32) + col("line_no"))
        if name == "industry_detail":
            _require_files(spark, manifest[name])
            lines = scan_detail_files(spark, manifest[name], other_columns=True)
            # The IDs depend on the input splits, so checkpoint before use to keep them stable.
            return checkpoint(lines.withColumn("row_id", monotonically_increasing_id()))
        files = [
            (FileSystem(spark, path).qualified(path), int(region_id))
            for region_id, path in manifest[name].items()
        ]
        lines = parse_series_lines(read_text_lines(spark, files, "region_id bigint"))
        return quarantine_invalid_lines(lines, workspace, name).drop(
            "file_id", "line_no"
        )

    return load_table


def read_text_lines(
    spark: SparkSession,
    files: list[tuple[str, int]],
    tag_ddl: str,
    is_latin_1: str = "false",
) -> DataFrame:
    """Read and number the non-empty lines of ``files``, given as (path, tag) pairs.

    ``tag_ddl`` defines the tag column, e.g. ``"year int"``. ``file_id`` increases in list order.
    Files are decoded as UTF-8 unless they satisfy the SQL predicate ``is_latin_1``.

    All files are read in one scan, with multiple splits for large files. Each line number is the
    line's position in its split plus the line count of the file's preceding splits.
    """
    raw_lines = spark.read.text(
        sorted({path for path, _ in files}), lineSep="\n"
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS released_at",
        "value AS line",
    )
    non_empty_lines = raw_lines.where(~col("line").isin("", "\r"))
    lines = checkpoint(non_empty_lines.withColumn("at", monotonically_increasing_id()))
    splits = lines.groupBy("path", "split").agg(
        F.max("at").alias("last"), count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    offsets = splits.select(
        "path", "split", (cumulative_count - col("last")).alias("offset")
    )
    # Safe to broadcast: one row per split, and the driver already listed those to plan the scan.
    lookup = broadcast(offsets.join(_build_file_listing(spark, files, tag_ddl), "path"))
    text = expr(
        f"if({is_latin_1}, decode(binary(line), 'ISO-8859-1'), make_valid_utf8(line))"
    )
    columns = {
        "line_no": expr("int(at + offset)"),
        "line": regexp_replace(text, r"\r\z", ""),
    }
    return (
        lines.join(lookup, ["path", "split"])
        .withColumns(columns)
        .drop("split", "at", "offset")
    )


def _build_file_listing(
    spark: SparkSession, files: list[tuple[str, int]], tag_ddl: str
) -> DataFrame:
    records = ((file_id, *entry) for file_id, entry in enumerate(files, start=1))
    return create_small_df(spark, records, f"file_id bigint, path string, {tag_ddl}")


def _require_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Return (path, year) for each file matching ``pattern``, or raise if there are none."""
    paths_by_year = find_yearly_files(spark, pattern)
    if not paths_by_year:
        raise FileNotFoundError(f"No file fits {pattern}.")
    return [
        (path, year) for year, paths in paths_by_year.items() for path in sorted(paths)
    ]
