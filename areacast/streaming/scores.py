"""Regional error metrics for published forecasts, updated as actuals arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from areacast.cleaning.totals import RELEASE_ORDER, parse_totals
from areacast.columns import AREA_YEAR
from areacast.forecasts.long_range import forecast_areas
from areacast.operators.rows import get_distinct_years, get_latest_records
from areacast.preparation.scenarios import LAST_YEAR, LONG, Scenario
from areacast.runtime import checkpoint
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace
from areacast.streaming.sinks import for_each_batch, lookup_by_keys

FORECASTS_TABLE = "live/published_forecasts"
FORECAST_ACTUALS_TABLE = "live/forecasts_beside_truths"
SCORES_TABLE = "live/forecast_scores"

# A large region's forecasts are salted into parts of about this many areas for lookups.
AREAS_PER_PART = 100_000

_REGION_YEAR_KEY = ["region_id", "year"]


def publish_forecasts(
    series_df: DataFrame,
    regions: Regions,
    workspace: Workspace,
    scenario: Scenario = LONG,
    last_year: int = LAST_YEAR,
) -> None:
    """Write pooled linear forecasts from the cutoff year on, once per region listing the area."""
    cutoff_year = range(scenario.cutoff, scenario.cutoff + 1)
    forecasts_df = forecast_areas(series_df, cutoff_year, last_year, [scenario])
    num_parts_expr = f"1 + size(zip_codes) DIV {AREAS_PER_PART} AS parts"
    listings = regions.listings(
        details=regions.configs.selectExpr("region_id", num_parts_expr)
    )
    region_forecasts_df = regions.by_area_year(forecasts_df, listings).selectExpr(
        "region_id",
        *AREA_YEAR,
        "est AS est_pred",
        "parts",
        "pmod(hash(zip), parts) AS part",
    )
    workspace.write_keyed(
        FORECASTS_TABLE, region_forecasts_df, [*AREA_YEAR, "region_id"], AREA_YEAR
    )


def start_scores_stream(
    raw_totals_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Join incoming actuals to their forecasts and rescore the affected region-years.

    A correction replaces the previous actual, or retracts it if the count is null. Actuals are
    kept in streaming state, and each batch looks up only its own keys in the stored tables.
    """
    releases_df = raw_totals_df.where(
        col("year").isin(get_distinct_years(workspace.read(FORECASTS_TABLE)))
    )
    actuals_df = get_latest_records(
        parse_totals(releases_df, ["est"]), AREA_YEAR, RELEASE_ORDER
    ).drop(*RELEASE_ORDER)

    def rescore_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        forecasts_df = lookup_by_keys(
            workspace, FORECASTS_TABLE, batch_df.select(AREA_YEAR)
        )
        joined_df = checkpoint(forecasts_df.join(batch_df, AREA_YEAR))
        workspace.upsert(
            FORECAST_ACTUALS_TABLE,
            joined_df,
            [*_REGION_YEAR_KEY, "zip"],
            [*_REGION_YEAR_KEY, "part"],
        )
        region_years_df = joined_df.select(*_REGION_YEAR_KEY, "parts").distinct()
        keys_df = region_years_df.selectExpr(
            *_REGION_YEAR_KEY, "explode(sequence(0, parts - 1)) AS part"
        )
        workspace.upsert(
            SCORES_TABLE,
            _scores(lookup_by_keys(workspace, FORECAST_ACTUALS_TABLE, keys_df)),
            _REGION_YEAR_KEY,
        )

    return for_each_batch(
        actuals_df, rescore_batch, workspace, SCORES_TABLE, trigger_interval
    )


def read_forecast_scores(workspace: Workspace) -> DataFrame:
    """Read the scores of region-years in which at least one forecast has an actual."""
    return workspace.read(SCORES_TABLE).where("areas > 0")


def _scores(forecast_actuals_df: DataFrame) -> DataFrame:
    """Compute error metrics per region-year.

    A region-year whose actuals are all retracted still gets a row, to overwrite its stale score.
    """
    return forecast_actuals_df.groupBy(*_REGION_YEAR_KEY).agg(
        count("est").alias("areas"),
        F.sum("est").alias("est_true"),
        expr("sum(est_pred) FILTER (WHERE est IS NOT NULL) AS est_pred"),
        expr("sqrt(avg(pow(est_pred - est, 2))) AS rmse"),
    )
