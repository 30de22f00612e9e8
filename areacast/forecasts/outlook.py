"""Long-range forecasts from the feedback network, with rollups and a backtest.

Each scenario has one network, loaded from the workspace or trained and saved if missing. Forecast
totals are plain sums of its area forecasts, so the area, region and panel levels always reconcile.
Actual totals use observed counts only: values imputed for the network's input are never published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size

from areacast.forecasts.long_range import HORIZON_YEAR, INPUT_YEARS
from areacast.models import neural
from areacast.operators.rows import create_small_df, union_all
from areacast.operators.series import MULTI_STEP_WINDOW
from areacast.preparation.scenarios import LAST_YEAR, SCENARIOS, Scenario
from areacast.runtime import checkpoint, run_concurrently
from areacast.sources.regions import Regions
from areacast.sources.workspace import Workspace

AREA_OUTLOOK = "forecasts/area_outlook"
LEVELS = ("area", "region", "panel")

_INPUT_WIDTH = MULTI_STEP_WINDOW.input_width
_TRAJECTORY_SCHEMA = (
    "zip bigint, counts array<bigint>, forecasts array<double>, origin int"
)
_ACTUALS_BY_YEAR = "map_from_entries(collect_list((year, est))) AS truth"


def build_outlook_by_level(
    master: DataFrame,
    regions: Regions,
    workspace: Workspace,
    first_year: int = INPUT_YEARS[0],
    through: int = HORIZON_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Build area forecasts and their region and panel totals, identified by ``level`` and ``id``.

    Forecasts start from two origins: the panel's third year and the scenario's cutoff. They cover
    areas with all three years ending at the origin; ``est_true`` sums those areas' observed counts.
    """
    actuals = master.groupBy("zip").agg(expr(_ACTUALS_BY_YEAR))

    def forecast_scenario(scenario: Scenario) -> DataFrame:
        trajectories = _forecast_from_both_origins(
            master, workspace, scenario, first_year, through
        )
        return checkpoint(trajectories.join(actuals, "zip"))

    def build_level_rows(
        trajectories: DataFrame, level: str, id_expr: str
    ) -> DataFrame:
        return _explode_by_year(trajectories).selectExpr(
            *(
                "scenario",
                "origin",
                f"'{level}' AS level",
                f"bigint({id_expr}) AS id",
                "year",
            ),
            *("1L AS areas", "truth[year] AS est_true", "est_pred"),
        )

    trajectories = union_all(
        run_concurrently(workspace.spark, forecast_scenario, scenarios).values()
    )
    region_rows = build_level_rows(regions.by_area(trajectories), "region", "region_id")
    rollup_rows = region_rows.union(build_level_rows(trajectories, "panel", "0"))
    sums = (F.sum(name).alias(name) for name in ("areas", "est_true", "est_pred"))
    totals = rollup_rows.groupBy("scenario", "origin", "level", "id", "year").agg(*sums)
    return build_level_rows(trajectories, "area", "zip").union(totals)


def write_outlook_by_level(outlook: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the stored outlook, partitioned by level, and read it back."""
    partitions = {level: outlook.where(col("level") == level) for level in LEVELS}
    return workspace.write_parts(AREA_OUTLOOK, "level", partitions)


def build_region_outlook(
    master: DataFrame,
    regions: Regions,
    workspace: Workspace,
    first_year: int = INPUT_YEARS[0],
    through: int = HORIZON_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Sum ``est`` by region and year: "actual" for the three input years, "forecast" afterwards.

    ``filled_areas`` counts areas with an imputed count: in that year for actual rows, and in any
    input year for forecast rows.
    """

    def compute_totals(scenario: Scenario) -> DataFrame:
        model = neural.train_or_load(workspace, neural.FEEDBACK, master, scenario)
        trajectories = regions.by_area(
            _forecast_trajectories(model, master, first_year, through)
        )
        is_actual = f"at < {_INPUT_WIDTH}"
        is_imputed = (
            f"if({is_actual}, est IS NULL, exists(counts, count -> count IS NULL))"
        )
        return (
            trajectories.selectExpr(
                "*", "posexplode(concat(counts, forecasts)) AS (at, est)"
            )
            .groupBy(
                lit(scenario.name).alias("scenario"),
                "region_id",
                (col("at") + first_year).alias("year"),
                expr(f"if({is_actual}, 'actual', 'forecast') AS kind"),
            )
            .agg(
                count("*").alias("areas"),
                F.sum("est").alias("est"),
                expr(f"count_if({is_imputed}) AS filled_areas"),
            )
        )

    return union_all(
        run_concurrently(workspace.spark, compute_totals, scenarios).values()
    )


def build_panel_outlook(
    master: DataFrame,
    workspace: Workspace,
    first_year: int = INPUT_YEARS[0],
    through: int = HORIZON_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Return yearly actual panel totals and totals for the areas forecast from the first origin."""
    inputs = master.where(
        col("year").between(first_year, first_year + _INPUT_WIDTH - 1)
    )
    num_areas = (
        inputs.groupBy("zip").count().where(col("count") == _INPUT_WIDTH).count()
    )
    calendar = workspace.spark.range(first_year, through + 1, 1, 1).selectExpr(
        "int(id) AS year"
    )
    actuals = master.where(col("year").between(first_year, through)).select(
        "year", "est"
    )

    def compute_totals(scenario: Scenario) -> DataFrame:
        model = neural.train_or_load(workspace, neural.FEEDBACK, master, scenario)
        predictions = _explode_by_year(
            _forecast_trajectories(model, master, first_year, through)
        )
        by_year = union_all(
            [calendar, actuals, predictions.select("year", "est_pred")]
        ).groupBy(
            lit(scenario.name).alias("scenario"), "year", expr(f"{num_areas}L AS areas")
        )
        return by_year.agg(
            count("est").alias("true_areas"),
            F.sum("est").alias("est_true"),
            F.sum("est_pred").alias("est_pred"),
        )

    return union_all(
        run_concurrently(workspace.spark, compute_totals, scenarios).values()
    )


def backtest_regions(
    master: DataFrame,
    regions: Regions,
    workspace: Workspace,
    first_year: int = INPUT_YEARS[0],
    last_year: int = LAST_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Compare region forecasts for the test years with actuals and a no-change baseline.

    Only areas with every year and no null measures are scored. Forecasts start from two origins:
    the panel's third year, as in the outlook, and the scenario's cutoff.
    """
    actuals = (
        neural.select_complete_areas(master)
        .where(col("year").between(first_year, last_year))
        .groupBy("zip")
        .agg(expr(_ACTUALS_BY_YEAR))
        .where(size("truth") == last_year - first_year + 1)
    )

    def forecast_test_years(scenario: Scenario) -> DataFrame:
        trajectories = _forecast_from_both_origins(
            master, workspace, scenario, first_year, last_year
        )
        return scenario.test(_explode_by_year(trajectories))

    predictions = union_all(
        run_concurrently(workspace.spark, forecast_test_years, scenarios).values()
    )
    return (
        regions.by_area(predictions.join(actuals, "zip"))
        .groupBy("scenario", "origin", "region_id", "year")
        .agg(
            count("*").alias("areas"),
            expr("sum(truth[year]) AS est_true"),
            F.sum("est_pred").alias("est_pred"),
            expr("sum(truth[origin]) AS est_baseline"),
        )
        .withColumn("error", col("est_pred") - col("est_true"))
        .withColumn("baseline_error", col("est_baseline") - col("est_true"))
    )


def _forecast_from_both_origins(
    master: DataFrame,
    workspace: Workspace,
    scenario: Scenario,
    first_year: int,
    through: int,
) -> DataFrame:
    model = neural.train_or_load(workspace, neural.FEEDBACK, master, scenario)
    start_years = {first_year, scenario.cutoff - _INPUT_WIDTH + 1}
    trajectories = union_all(
        _forecast_trajectories(model, master, year, through) for year in start_years
    )
    return trajectories.withColumn("scenario", lit(scenario.name))


def _forecast_trajectories(
    model: neural.NetworkModel | None, master: DataFrame, first_year: int, through: int
) -> DataFrame:
    """Forecast each area from its ``origin``.

    Returns no rows if there are no years to forecast or the model had no training windows.
    """
    origin = first_year + _INPUT_WIDTH - 1
    if model is None or not model.losses or through <= origin:
        return create_small_df(master.sparkSession, [], _TRAJECTORY_SCHEMA)
    return model.roll_forward(master, first_year, through).withColumn(
        "origin", lit(origin)
    )


def _explode_by_year(trajectories: DataFrame) -> DataFrame:
    exploded = trajectories.selectExpr("*", "posexplode(forecasts) AS (at, est_pred)")
    return exploded.withColumn("year", expr("origin + 1 + at")).drop(
        "counts", "forecasts", "at"
    )
