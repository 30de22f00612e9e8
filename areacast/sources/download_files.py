"""Parse the four survey reports and the unemployment series from downloaded CSV files.

Each line record has a ``file_id``, ``path``, ``line_no`` and text. Numbering skips empty lines.
Lines are repartitioned before being split into fields, so uneven file sizes don't skew parsing.
"""

import threading
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    size,
    when,
)

from areacast.functions.delimited import split_fields, split_lines
from areacast.functions.text import INTEGER_PATTERN, file_name_part, parse_rate
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.tables import REPORT_TABLES, RawTables
from areacast.sources.workspace import Workspace

SERIES_TABLE = "unemployment_series"
REPORTS = "reports"
LINE_KEY = ["file_id", "line_no"]

_REPORT_FILE_PATTERN = (
    rf"({'|'.join(REPORT_TABLES).replace('_report', '')})_([0-9]{{4}})\.csv"
)
_SERIES_FILE_PATTERN = rf"unemployment_({INTEGER_PATTERN})\.csv"
_BAD_QUOTE_REASON = "stray or unclosed quote"


def parsed_table(name: str) -> str:
    """Return the workspace table name for a raw table parsed from files."""
    return f"parsed/{name}"


def quarantine_table(name: str) -> str:
    """Return the workspace table name for a source's quarantined lines."""
    return f"quarantine/{name}"


def with_download_files(raw_tables: RawTables, workspace: Workspace) -> RawTables:
    """Wrap ``raw_tables`` so the reports and the series are parsed from ``download_files``."""
    get_reports = cache(lambda: ingest_reports(raw_tables("download_files"), workspace))
    reports_lock = threading.Lock()

    def load_table(name: str) -> DataFrame:
        if name in REPORT_TABLES:
            with reports_lock:
                return get_reports()[name]
        if name == SERIES_TABLE:
            return ingest_series(raw_tables("download_files"), workspace).drop(
                *LINE_KEY
            )
        return raw_tables(name)

    return load_table


def ingest_reports(files: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Overwrite each report's line table from files like ``income_2018.csv``, in one scan."""
    name_part = partial(file_name_part, "path", _REPORT_FILE_PATTERN)
    tagged = files.withColumns(
        {"report": name_part(1, "string"), "year": name_part(2, "int")}
    )
    lines = split_file_lines(tagged.where("report IS NOT NULL"))
    valid_lines = quarantine_invalid_lines(
        parse_report_lines(lines), workspace, REPORTS
    )

    def write_report(name: str) -> DataFrame:
        report_lines = valid_lines.where(col("report") == name.removesuffix("_report"))
        return workspace.write(parsed_table(name), report_lines.drop("report"))

    return run_concurrently(workspace.spark, write_report, REPORT_TABLES)


def ingest_series(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the series for all regions from files like ``unemployment_12.csv``, in one scan."""
    tagged = files.withColumn(
        "region_id", file_name_part("path", _SERIES_FILE_PATTERN, 1, "bigint")
    )
    lines = split_file_lines(tagged.where("region_id IS NOT NULL"))
    valid_lines = quarantine_invalid_lines(
        parse_series_lines(lines), workspace, SERIES_TABLE
    )
    return workspace.write(parsed_table(SERIES_TABLE), valid_lines)


def split_file_lines(files: DataFrame) -> DataFrame:
    """Split UTF-8 ``content`` into lines. A BOM is stripped and invalid bytes become U+FFFD."""
    text = make_valid_utf8(col("content").cast("string"))
    lines = array_remove(
        split_lines(regexp_replace(text, "^\N{BYTE ORDER MARK}", "")), ""
    )
    return (
        files.select(
            *files.drop("content").columns, posexplode(lines).alias("line_no", "line")
        )
        .withColumn("line_no", col("line_no") + 1)
        .repartition(*LINE_KEY)
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``cells``, setting ``reason`` for malformed lines."""
    parsed = lines.withColumn("cells", split_fields("line"))
    return parsed.withColumn("reason", when(col("cells").isNull(), _BAD_QUOTE_REASON))


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Parse the date and rates from each data line, setting ``reason`` for malformed lines.

    Rate column names end in their vintage date. Only the first and latest vintages are read.
    """
    vintage_expr = r"regexp_extract(name, r'_([0-9]{8})\z', 1)"
    headers = (
        lines.where("line_no = 1")
        .select("file_id", split_fields("line").alias("names"))
        .selectExpr(
            "*", f"transform(names, name -> nullif({vintage_expr}, '')) AS editions"
        )
        .selectExpr(
            "file_id",
            "array_size(names) AS width",
            "array_position(names, 'DATE') AS date_at",
            "array_position(editions, array_min(editions)) AS first_at",
            "array_position(editions, array_max(editions)) AS last_at",
        )
    )
    reason = (
        when(col("cells").isNull(), _BAD_QUOTE_REASON)
        .when(col("width").isNull(), "unreadable heading line")
        .when(size("cells") != col("width"), "wrong number of fields")
    )
    data_lines = lines.where("line_no > 1").withColumn("cells", split_fields("line"))
    return data_lines.join(headers.hint("merge"), "file_id").select(
        *LINE_KEY,
        "region_id",
        expr("get(cells, int(date_at) - 1) AS obs_date"),
        parse_rate("get(cells, int(first_at) - 1)").alias("rate_first"),
        parse_rate("get(cells, int(nullif(last_at, first_at)) - 1)").alias(
            "rate_revised"
        ),
        "path",
        "line",
        reason.alias("reason"),
    )


def quarantine_invalid_lines(
    parsed: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    """Overwrite the named quarantine table with the invalid lines and return the valid ones.

    The input is checkpointed so that it is parsed only once.
    """
    parsed = checkpoint(
        parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
    )
    invalid_lines = parsed.where("reason IS NOT NULL").select(
        *LINE_KEY, "path", "reason", "line"
    )
    workspace.write(quarantine_table(name), invalid_lines)
    return parsed.where("reason IS NULL").drop("path", "reason", "line")
