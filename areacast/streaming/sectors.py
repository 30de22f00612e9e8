"""Compute each area's establishment count and top sector from a stream of industry detail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from areacast.cleaning.detail import parse_sector_rows
from areacast.columns import AREA_YEAR
from areacast.operators.rows import union_all
from areacast.runtime import checkpoint
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace
from areacast.streaming.sinks import (
    deduplicate_numeric_stream,
    for_each_batch,
    in_bounded_tasks,
    lookup_by_keys,
)

# One row per area-year, with its ``sums`` by sector and the last ``batch`` merged into them.
SECTOR_SUMS_TABLE = "live/sums_by_sector"
SECTOR_TOTALS_TABLE = "live/sector_totals"


def start_sectors_stream(
    raw_detail_df: DataFrame,
    regions: Regions,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the row, sector and establishment counts and top sector of each listed area-year.

    Streaming state holds only the ids seen. New rows are pre-aggregated before the shuffle to
    avoid skew from hot areas, then merged into the stored sums of the affected area-years.
    Areas that no region lists are aggregated too, so an area added later has its full history.
    """
    columns = "row_id", *AREA_YEAR, "sector", "nvl(est, 0) AS est"
    deduplicated_df = deduplicate_numeric_stream(
        parse_sector_rows(raw_detail_df).selectExpr(*columns)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with in_bounded_tasks(batch_df, workspace, SECTOR_SUMS_TABLE) as new_df:
            sums_df = checkpoint(
                _aggregate_by_sector(new_df.withColumn("row_count", lit(1)))
            )
            if workspace.has(SECTOR_SUMS_TABLE):
                # Input split sizes come from the config of the session that opens the table.
                batch_workspace = Workspace(new_df.sparkSession, workspace.root)
                stored_df = lookup_by_keys(
                    batch_workspace, SECTOR_SUMS_TABLE, sums_df.select(AREA_YEAR)
                )
                sums_df = checkpoint(
                    _merge_sums_idempotently(sums_df, stored_df, batch_id)
                )
            workspace.upsert(
                SECTOR_SUMS_TABLE,
                sums_df.selectExpr("*", f"{batch_id}L AS batch"),
                AREA_YEAR,
            )
            workspace.upsert(
                SECTOR_TOTALS_TABLE, regions.keep(_roll_up_sectors(sums_df)), AREA_YEAR
            )

    return for_each_batch(
        deduplicated_df, upsert_batch, workspace, SECTOR_TOTALS_TABLE, trigger_interval
    )


def _aggregate_by_sector(df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "est"))
    sectors_df = df.groupBy(*AREA_YEAR, "sector").agg(*sum_exprs)
    return sectors_df.groupBy(AREA_YEAR).agg(
        expr("collect_list((sector, row_count, est)) AS sums")
    )


def _merge_sums_idempotently(
    new_df: DataFrame, stored_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add new sums to the stored ones without double-counting a batch replayed after a crash."""
    already_merged_expr = f"any_value(sums) FILTER (WHERE batch = {batch_id})"
    partial_sums = expr(
        f"coalesce({already_merged_expr}, flatten(collect_list(sums))) AS parts"
    )
    merged_df = union_all([new_df, stored_df]).groupBy(AREA_YEAR).agg(partial_sums)
    return _aggregate_by_sector(merged_df.selectExpr(*AREA_YEAR, "inline(parts)"))


def _roll_up_sectors(sums_df: DataFrame) -> DataFrame:
    total_expr = "aggregate(sums, 0L, (so_far, own) -> so_far + own.{0}) AS {0}".format
    top_sector_expr = "array_max(transform(sums, own -> (own.est AS est, -own.sector AS falling))) AS top"
    return sums_df.selectExpr(
        "*", total_expr("row_count"), total_expr("est"), top_sector_expr
    ).selectExpr(
        *AREA_YEAR,
        "row_count",
        "bigint(size(sums)) AS sectors",
        "est",
        "lpad(string(-top.falling), 2, '0') AS top_naics",
        "coalesce(try_divide(top.est, est), 0D) AS top_share",
    )
