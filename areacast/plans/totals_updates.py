"""Upsert newly delivered totals into the stored table of current totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from areacast.cleaning.totals import get_latest_releases
from areacast.columns import AREA_YEAR, TOTALS_FIELDS
from areacast.operators.rows import get_latest_records
from areacast.runtime import checkpoint
from areacast.sources import totals_files
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

MERGED_TOTALS_TABLE = "totals/merged"

# Every stored row keeps its lineage, so the result is independent of merge order. Rows from the
# initial load have a null file ID, so a delivered row with the same timestamp takes precedence.
_PRECEDENCE = ["released_at", *totals_files.LINE_KEY]


def start_table(raw_totals: DataFrame, regions: Regions, workspace: Workspace) -> None:
    """Overwrite the table with the latest release for each area and year in ``regions``."""
    initial_df = regions.keep(get_latest_releases(raw_totals)).selectExpr(
        *AREA_YEAR,
        *TOTALS_FIELDS,
        "released_at",
        "bigint(NULL) AS file_id",
        "int(NULL) AS line_no",
        "'kept' AS action",
    )
    workspace.write_keyed(MERGED_TOTALS_TABLE, initial_df, AREA_YEAR)


def merge_files(
    files_df: DataFrame, regions: Regions, workspace: Workspace
) -> DataFrame:
    """Upsert delivered records that are new or supersede stored rows; return the updated table.

    An update replaces the whole row. ``action`` describes each row relative to the initial load.
    """
    parsed_df = totals_files.ingest(files_df, workspace).select(
        *AREA_YEAR, *TOTALS_FIELDS, *_PRECEDENCE
    )
    incoming_df = checkpoint(
        regions.keep(get_latest_records(parsed_df, AREA_YEAR, _PRECEDENCE))
    )
    existing_df = workspace.read(MERGED_TOTALS_TABLE, touched_by=incoming_df).select(
        *AREA_YEAR, struct(*_PRECEDENCE).alias("held"), "action"
    )
    upserts_df = (
        incoming_df.join(existing_df, AREA_YEAR, "left")
        .where(col("held").isNull() | (struct(*_PRECEDENCE) > col("held")))
        .withColumn(
            "action", expr("if(action IN ('kept', 'updated'), 'updated', 'inserted')")
        )
        .drop("held")
    )
    workspace.upsert(MERGED_TOTALS_TABLE, upserts_df, AREA_YEAR)
    return workspace.read(MERGED_TOTALS_TABLE).drop(*totals_files.LINE_KEY)
