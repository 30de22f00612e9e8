"""Point-in-time versions (vintages) of the totals, with the additions and corrections in each.

Backtesting on the current table introduces look-ahead bias, because it includes corrections that
were not available at the time. The revisions show how large those corrections are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from areacast.cleaning.totals import RELEASE_ORDER, parse_totals
from areacast.columns import AREA_YEAR, BUSINESS_MEASURES
from areacast.operators.rows import get_latest_records, union_all
from areacast.runtime import checkpoint
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

KNOWN_TOTALS_TABLE = "totals/as_known"
REVISIONS_TABLE = "totals/revisions"


def write_vintages(
    raw_totals: DataFrame,
    regions: Regions,
    workspace: Workspace,
    cutoff_years: Sequence[int],
) -> DataFrame:
    """Write a keyed table version as of the end of each cutoff year (UTC), then a current one.

    Returns a change log by ``vintage``, numbered from 1: each area and year in ``regions`` that was
    "added" or had a measure "corrected", with its measures before and after. A release with
    unchanged values is not a revision. The raw table is read once, and each vintage writes only
    its own releases.
    """
    cutoffs = sorted(set(cutoff_years))
    after_cutoff_exprs = (
        f"int(released_at >= TIMESTAMP '{year + 1}-01-01 00:00:00Z')"
        for year in cutoffs
    )
    releases_df = regions.keep_early(parse_totals(raw_totals, BUSINESS_MEASURES))
    versioned_df = releases_df.withColumn(
        "vintage", expr(" + ".join(["1", *after_cutoff_exprs]))
    )
    latest_df = checkpoint(
        regions.keep_late(
            get_latest_records(versioned_df, ["vintage", *AREA_YEAR], RELEASE_ORDER)
        )
    )

    revisions, previous_version = [], None
    for vintage in range(1, len(cutoffs) + 2):
        vintage_df = latest_df.where(col("vintage") == vintage).select(
            *AREA_YEAR, *BUSINESS_MEASURES
        )
        write = workspace.upsert if previous_version else workspace.write_keyed
        write(KNOWN_TOTALS_TABLE, vintage_df, AREA_YEAR)
        revisions.append(
            _build_change_log(
                vintage, workspace.changes(KNOWN_TOTALS_TABLE, since=previous_version)
            )
        )
        previous_version = workspace.version(KNOWN_TOTALS_TABLE)
    return workspace.write(REVISIONS_TABLE, union_all(revisions))


def _build_change_log(vintage: int, changes_df: DataFrame) -> DataFrame:
    return changes_df.selectExpr(
        f"{vintage} AS vintage",
        *AREA_YEAR,
        "if(previous IS NULL, 'added', 'corrected') AS change",
        *BUSINESS_MEASURES,
        *(f"previous.{name} AS previous_{name}" for name in BUSINESS_MEASURES),
    )
