"""Parse and validate business totals delivered as CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, decode, make_valid_utf8, posexplode_outer, when

from areacast.columns import BUSINESS_MEASURES, TOTALS_FIELDS
from areacast.functions.delimited import split_fields, split_lines
from areacast.functions.text import numeral, extract_year_from_path
from areacast.runtime import checkpoint
from areacast.sources.workspace import Workspace

FILE_SUFFIX = "totals.txt"
LATIN_1_FROM_YEAR = 2018
QUARANTINE_TABLE = "quarantine/totals_files"

# Union of the fields in both file layouts. Files from 2018 onward have no empflag.
FIELDS = ["zip", "name", "empflag", *TOTALS_FIELDS, "city", "stabbr", "cty_name"]
NUMBER_FIELDS = ["zip", *BUSINESS_MEASURES]
LINE_KEY = ["file_id", "line_no"]

# Values of the outcome column. Every file has exactly one RECEIVED row, even an ignored file.
RECEIVED = "received"
GOOD = "good"
QUARANTINED = "quarantined"

CLASSIFIED_SCHEMA = ", ".join(
    [
        "file_id bigint, line_no int, year int",
        *(
            f"{name} {'bigint' if name in NUMBER_FIELDS else 'string'}"
            for name in FIELDS
        ),
        "released_at timestamp, path string, reason string, line string, outcome string",
    ]
)

_OFFSETS = ", ".join(f"int(array_position(heading, '{name}')) - 1" for name in FIELDS)
_LAYOUT = [f"array({_OFFSETS}) AS offsets", "array_size(heading) AS width"]


def classify_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per file and per non-empty data line, labelled with its ``outcome``.

    Valid lines carry their typed fields; quarantined lines carry their raw text and a ``reason``.
    Supports both batch and streaming DataFrames.
    """
    return _classify_numbered_lines(_split_numbered_lines(files_df))


def _classify_numbered_lines(lines_df: DataFrame) -> DataFrame:
    split_df = lines_df.withColumn("fields", split_fields("line"))
    raw_fields_df = split_df.selectExpr(
        "*", *(f"get(fields, offsets[{i}]) AS {name}" for i, name in enumerate(FIELDS))
    )
    parsed_df = raw_fields_df.withColumns(
        {f"{name}_read": numeral(name) for name in NUMBER_FIELDS}
    )
    error_conditions = {
        "stray or unclosed quote": "fields IS NULL",
        "unreadable heading line": "width IS NULL",
        "wrong number of fields": "size(fields) != width",
        "unreadable zip": "zip_read IS NULL",
        **{
            f"unreadable {n}": f"{n} IS NOT NULL AND {n}_read IS NULL"
            for n in BUSINESS_MEASURES
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_conditions.items()
    )
    validated_df = parsed_df.selectExpr(
        "*", f"CASE WHEN line_no = 1 THEN NULL {when_clauses} END AS reason"
    )
    return validated_df.selectExpr(
        *LINE_KEY,
        "year",
        *(
            f"{name}_read AS {name}" if name in NUMBER_FIELDS else name
            for name in FIELDS
        ),
        "released_at",
        "path",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        f"if(line_no = 1, '{RECEIVED}', if(reason IS NULL, '{GOOD}', '{QUARANTINED}')) AS outcome",
    )


def select_valid_lines(classified_df: DataFrame) -> DataFrame:
    """Return the valid lines, each with its file's ``released_at``."""
    valid_df = classified_df.where(col("outcome") == GOOD)
    return valid_df.select(*LINE_KEY, "year", *FIELDS, "released_at")


def select_invalid_lines(classified_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection reason."""
    invalid_df = classified_df.where(col("outcome") == QUARANTINED)
    return invalid_df.select(*LINE_KEY, "year", "path", "reason", "line")


def ingest(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse the files once, quarantine the invalid lines and return the valid ones."""
    return _quarantine_invalid_lines(classify_lines(files_df), workspace)


def ingest_lines(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Ingest files that have already been read as numbered lines. See ``ingest``."""
    headers_df = lines_df.where("line_no = 1").select(
        "file_id", split_fields("line").alias("heading")
    )
    with_layout_df = lines_df.join(
        headers_df.selectExpr("file_id", *_LAYOUT), "file_id"
    )
    return _quarantine_invalid_lines(
        _classify_numbered_lines(with_layout_df), workspace
    )


def _quarantine_invalid_lines(
    classified_df: DataFrame, workspace: Workspace
) -> DataFrame:
    classified_df = checkpoint(classified_df)
    workspace.upsert(QUARANTINE_TABLE, select_invalid_lines(classified_df), LINE_KEY)
    return select_valid_lines(classified_df)


def _split_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Split files into numbered lines, each with its file's field count and offsets.

    Lines are repartitioned so that large files do not cause skew.
    """
    year, content = col("year"), col("content")
    text = (
        when(year.isNull(), "")
        .when(year >= LATIN_1_FROM_YEAR, decode(content, "ISO-8859-1"))
        .otherwise(make_valid_utf8(content.cast("string")))
    )
    metadata_columns = ["file_id", "year", "released_at", "path"]
    return (
        files_df.withColumn("year", extract_year_from_path(FILE_SUFFIX, "path"))
        .withColumn("lines", split_lines(text))
        .withColumn("heading", split_fields("lines[0]"))
        .selectExpr("*", *_LAYOUT)
        .select(
            *metadata_columns,
            "offsets",
            "width",
            posexplode_outer("lines").alias("at", "line"),
        )
        .where("at = 0 OR line != ''")
        .withColumn("line_no", col("at") + 1)
        .repartition(*LINE_KEY)
    )
