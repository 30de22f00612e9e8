"""Current totals and yearly changes from a stream of releases with corrections and duplicates."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lag, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from areacast.cleaning.totals import RELEASE_ORDER, parse_totals
from areacast.columns import AREA_YEAR, BUSINESS_MEASURES
from areacast.operators.series import area_window_spec
from areacast.operators.summaries import Batches, ship_package
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace
from areacast.streaming.sinks import deduplicate_stream, for_each_batch

CURRENT_TOTALS_TABLE = "live/current_totals"
YEARLY_CHANGES_TABLE = "live/yearly_changes"

# Integer encoding of a release; a year's latest sorts last. Each area's state holds one per year.
_RELEASE_EXPRS = {
    "year": "bigint(year)",
    "released": "unix_micros(released_at)",
    "row_id": "row_id",
    "has_est": "bigint(est IS NOT NULL)",
    "est": "nvl(est, 0)",
}


def start_totals_stream(
    raw_totals_df: DataFrame,
    regions: Regions,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each listed area-year's latest release and its number of ``versions``.

    Changes are detected from streaming state, so a batch never reads the stored table. The state
    also covers areas that no region lists, so an area added later has its full history.
    """
    release = struct("row_id", "released_at", *BUSINESS_MEASURES)
    latest_release = max_by(release, struct(*RELEASE_ORDER))
    current_df = (
        deduplicate_stream(parse_totals(raw_totals_df, BUSINESS_MEASURES))
        .groupBy(*AREA_YEAR)
        .agg(latest_release.alias("newest"), count("*").alias("versions"))
        .select(*AREA_YEAR, "newest.*", "versions")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        workspace.upsert(CURRENT_TOTALS_TABLE, regions.keep(batch_df), AREA_YEAR)

    return for_each_batch(
        current_df, upsert_batch, workspace, CURRENT_TOTALS_TABLE, trigger_interval
    )


def start_changes_stream(
    raw_totals_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the yearly changes of the areas affected by each batch.

    A late or corrected year affects both its own change and that of the area's next year.
    Streaming state holds each area's latest releases, so a batch never reads the stored table.
    """
    ship_package(workspace.spark)
    select_exprs = (f"{expr} AS {name}" for name, expr in _RELEASE_EXPRS.items())
    releases_df = parse_totals(raw_totals_df, ["est"]).selectExpr("zip", *select_exprs)
    history_df = (
        releases_df.mapInArrow(_keep_latest_in_batch, releases_df.schema)
        .groupBy("zip")
        .applyInPandasWithState(
            _update_area_state,
            f"{releases_df.schema.toDDL()}, is_new boolean",
            "releases array<array<bigint>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "zip", "int(year) AS year", "if(has_est = 1, est, NULL) AS est", "is_new"
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lag_columns = {"lag_year": "year", "est_lag_1": "est", "follows_new": "is_new"}
        changes_df = (
            batch_df.withColumns(
                {
                    target: lag(source).over(area_window_spec())
                    for target, source in lag_columns.items()
                }
            )
            .where("is_new OR follows_new")
            .withColumn("change_in_est", col("est") - col("est_lag_1"))
        )
        workspace.upsert(
            YEARLY_CHANGES_TABLE, changes_df.drop("is_new", "follows_new"), AREA_YEAR
        )

    return for_each_batch(
        history_df, upsert_batch, workspace, YEARLY_CHANGES_TABLE, trigger_interval
    )


def yearly_changes(workspace: Workspace) -> DataFrame:
    """Read each area's changes from the previous available year, excluding its first year."""
    return workspace.read(YEARLY_CHANGES_TABLE).where("lag_year IS NOT NULL")


def _keep_latest_in_batch(batches: Batches) -> Batches:
    """Keep each Arrow batch's latest release per area-year so hot areas do not skew the shuffle."""
    for batch in batches:
        sorted_pdf = batch.to_pandas().sort_values(["released", "row_id"])
        yield batch.take(
            pa.array(sorted_pdf.drop_duplicates(AREA_YEAR, keep="last").index)
        )


def _update_area_state(
    key: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming releases into an area's state.

    If the state changes, emit the latest release for every year, flagging updates with ``is_new``.
    """
    previous = (
        {release[0]: list(release) for release in state.get[0]} if state.exists else {}
    )
    latest = dict(previous)
    for _, *release in (row for pdf in arrivals for row in pdf.to_numpy().tolist()):
        latest[release[0]] = max(release, latest.get(release[0], release))
    if latest != previous:
        state.update((list(latest.values()),))
        rows = [
            (*key, *release, release != previous.get(year))
            for year, release in latest.items()
        ]
        yield pd.DataFrame(rows, columns=["zip", *_RELEASE_EXPRS, "is_new"])
