"""Long-range recursive forecasts that use each year's prediction as the next year's input."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, lit

from areacast.columns import MEASURES
from areacast.models import autoregression
from areacast.models.least_squares import Factor, least_norm
from areacast.operators.rows import create_small_df, drop_null_rows
from areacast.operators.series import stack_lags
from areacast.operators.summaries import Batches, summarize
from areacast.preparation.scenarios import SCENARIOS, Scenario, expand_by_scenario
from areacast.runtime import checkpoint
from areacast.sources.regions import Regions

INPUT_YEARS = range(2012, 2015)
HORIZON_YEAR = 2050


def forecast_areas(
    series: DataFrame,
    input_years: range = INPUT_YEARS,
    through: int = HORIZON_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Apply each scenario's pooled AR model recursively to areas that have all input years."""
    input_windows = _build_input_windows(series, input_years).withColumn(
        "areas", lit(1)
    )
    trajectories = _apply_linear_recurrence(
        input_windows, series, input_years, through, scenarios
    )
    return trajectories.where("step > 0").select(
        "scenario", "zip", "year", "step", "est"
    )


def forecast_regions(
    series: DataFrame,
    regions: Regions,
    input_years: range = INPUT_YEARS,
    through: int = HORIZON_YEAR,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Return the region totals of ``forecast_areas``, plus actual totals for the input years.

    The model is linear, so inputs are aggregated by region first and only the totals are forecast.
    """
    sums = array(*(F.sum(col("known")[i]) for i in range(len(input_years))))
    by_region = (
        regions.by_area(_build_input_windows(series, input_years))
        .groupBy("region_id")
        .agg(count("*").alias("areas"), sums.alias("known"))
    )
    trajectories = _apply_linear_recurrence(
        by_region, series, input_years, through, scenarios
    )
    kind_expr = "if(step > 0, 'forecast', 'actual') AS kind"
    return trajectories.selectExpr(
        "scenario", "region_id", "year", kind_expr, "areas", "est"
    )


def forecast_all_features(
    master: DataFrame,
    scenario: Scenario,
    output_cols: Sequence[str],
    start_year: int = INPUT_YEARS[-1],
    through: int = HORIZON_YEAR,
) -> DataFrame:
    """Forecast all measures recursively with a first-order vector autoregression.

    Each area starts from its actual ``start_year`` row. Only the measures in ``output_cols`` are
    returned.
    """
    num_measures = len(MEASURES)
    schema = ", ".join(
        ["zip bigint", "year int", *(f"{name} double" for name in output_cols)]
    )
    state_expr = f"array({', '.join(f'double({name})' for name in MEASURES)}) AS state"
    states = drop_null_rows(master, MEASURES).selectExpr("zip", "year", state_expr)
    lagged = stack_lags(scenario.train(states), [1]).where("NOT has_gap")
    pairs = checkpoint(lagged.selectExpr("concat(earlier.state, state) AS pair"))

    def factorize_batches(batches: Batches) -> Iterator[tuple[str, Factor]]:
        return (("pairs", Factor.of(_to_matrix(batch["pair"]))) for batch in batches)

    factor = summarize(pairs, factorize_batches, Factor.merge).get("pairs")
    if factor is None:
        return create_small_df(master.sparkSession, [], schema)
    scale = factor.scale[:num_measures]
    features, targets = np.hsplit(factor.centered, 2)
    transition = least_norm(features * scale, targets, factor.rows) * scale[:, None]
    feature_mean, target_mean = np.split(factor.mean, 2)

    def forecast_batches(batches: Batches) -> Batches:
        for batch in batches:
            state = _to_matrix(batch["state"])
            for year in range(start_year + 1, through + 1):
                state = target_mean + (state - feature_mean) @ transition
                keys = {
                    "zip": batch["zip"],
                    "year": np.full(len(batch), year, np.int32),
                }
                yield pa.record_batch(
                    keys | {n: state[:, MEASURES.index(n)] for n in output_cols}
                )

    return states.where(col("year") == start_year).mapInArrow(forecast_batches, schema)


def _build_input_windows(series: DataFrame, years: range) -> DataFrame:
    """Return areas that have a count for every input year, with the counts in ``known``."""
    counts = array(
        *(expr(f"max(if(year = {year}, double(est), NULL))") for year in years)
    )
    by_area = series.where(col("year").isin(*years)).groupBy("zip")
    windows = by_area.agg(counts.alias("known"), count("*").alias("found"))
    return windows.where(col("found") == len(years)).drop("found")


def _apply_linear_recurrence(
    input_windows: DataFrame,
    series: DataFrame,
    input_years: range,
    through: int,
    scenarios: Sequence[Scenario],
) -> DataFrame:
    """Compute ``est`` per window, scenario and year: actuals up to step 0, then AR forecasts."""
    models = autoregression.fit_ar_models(
        autoregression.build_year_pairs(series), scenarios=scenarios
    )
    year_expr = f"explode(sequence({input_years[0]}, {through})) AS year"
    model_years = models.where("slope IS NOT NULL").selectExpr("*", year_expr)
    # Safe to broadcast: one row per scenario and year, regardless of input size.
    coefficients = model_years.withColumn("step", col("year") - input_years[-1]).select(
        "scenario", "year", "step", *autoregression.multi_step_coefficients("step")
    )
    forecast_expr = "areas * offset + factor * element_at(known, -1)"
    est = expr(f"if(step > 0, {forecast_expr}, known[year - {input_years[0]}])")
    joined = expand_by_scenario(input_windows, scenarios).join(
        broadcast(coefficients), "scenario"
    )
    return joined.withColumn("est", est)


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
