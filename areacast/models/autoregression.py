"""AR(1) regression of each year's establishment count on the previous year's.

Both the coefficients and the error on any set of year pairs follow from five moments of those
pairs. Fitting and scoring therefore share one aggregation, with no join back to the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from areacast.operators.series import stack_lags
from areacast.preparation.scenarios import SCENARIOS, Scenario, split_by_year
from areacast.sources.regions import Regions


def build_year_pairs(series: DataFrame, max_horizon: int = 1) -> DataFrame:
    """Pair each area's starting ``level`` with its ``change`` by ``year``, ``horizon`` years later."""
    pairs = stack_lags(series, range(1, max_horizon + 1)).selectExpr(
        "zip",
        "year",
        "year - earlier.year AS horizon",
        "double(earlier.est) AS level",
        "double(est) - earlier.est AS change",
    )
    return pairs.where(f"horizon <= {max_horizon}")


def pairs_by_region(pairs: DataFrame, regions: Regions) -> DataFrame:
    """Return each pair once for every region that lists its area in both years."""
    is_listed = "array_contains(listed_years, year) AND array_contains(listed_years, year - horizon)"
    return regions.by_area(pairs).where(is_listed).drop("listed_years")


def fit_ar_models(
    pairs: DataFrame, by: Sequence[str] = (), scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Fit an OLS model per scenario and group, with train, test and no-change baseline RMSE.

    The coefficients are null if the training pairs have fewer than two distinct starting levels.
    """
    moments = (
        _moments(f"split = '{split}'").alias(split) for split in ("train", "test")
    )
    return (
        split_by_year(pairs, scenarios)
        .groupBy("scenario", *by)
        .agg(*moments)
        .select("*", *_ols_coefficients("train"))
        .select(
            "scenario",
            *by,
            col("train.pairs").alias("train_pairs"),
            col("test.pairs").alias("test_pairs"),
            "intercept",
            "slope",
            _rmse("train", "intercept", "slope").alias("train_rmse"),
            _rmse("test", "intercept", "slope").alias("test_rmse"),
            _rmse("test", "0", "1").alias("baseline_rmse"),
        )
    )


def multi_step_coefficients(steps: str) -> list[Column]:
    """Return the intercept (``offset``) and slope (``factor``) of a ``steps``-ahead forecast."""
    offset = f"aggregate(array_repeat(0, {steps}), 0D, (level, _) -> intercept + slope * level)"
    return [expr(f"{offset} AS offset"), expr(f"pow(slope, {steps}) AS factor")]


def rolling_backtest(series: DataFrame, origins: range, max_horizon: int) -> DataFrame:
    """Refit at every origin, and score the model and the no-change baseline at every horizon."""
    # Each pair is test data for the origin it starts from. One-year pairs are also training data,
    # tagged as horizon 0, for every origin at or after their end year.
    split_expr = f"""inline(concat(
        array((year - horizon AS origin, horizon AS role)),
        transform(
            filter(sequence({origins[0]}, {origins[-1]}), origin -> horizon = 1 AND year <= origin),
            origin -> (origin AS origin, 0 AS role))))"""
    train_moments = first(when(col("horizon") == 0, col("test")), True)
    models_expr = """inline(array(
        ('autoregression' AS model, offset AS a, factor AS b),
        ('baseline' AS model, 0D AS a, 1D AS b)))"""
    return (
        build_year_pairs(series, max_horizon)
        .selectExpr("level", "change", split_expr)
        .where(col("origin").isin(*origins))
        .groupBy("origin", col("role").alias("horizon"))
        .agg(_moments("true").alias("test"))
        .withColumn("train", train_moments.over(Window.partitionBy("origin")))
        .where("horizon > 0")
        .select("*", *_ols_coefficients("train"))
        .select("*", *multi_step_coefficients("horizon"))
        .selectExpr("*", models_expr)
        .where("b IS NOT NULL")
        .select(
            "model",
            "origin",
            "horizon",
            col("test.pairs").alias("areas"),
            _rmse("test", "a", "b").alias("rmse"),
            _bias("test", "a", "b").alias("bias"),
        )
    )


def _moments(condition: str) -> Column:
    """Aggregate the moments of level and change over rows matching ``condition``.

    Using the change avoids catastrophic cancellation between two nearly equal levels.
    """
    level, change = (
        expr(f"if({condition}, {name}, NULL)") for name in ("level", "change")
    )
    return struct(
        count(level).alias("pairs"),
        (F.max(level) > F.min(level)).alias("varies"),
        avg(level).alias("level"),
        avg(change).alias("change"),
        var_pop(level).alias("level_variance"),
        var_pop(change).alias("change_variance"),
        covar_pop(level, change).alias("covariance"),
    )


def _ols_coefficients(moments: str) -> list[Column]:
    growth = f"if({moments}.varies, try_divide({moments}.covariance, {moments}.level_variance), NULL)"
    intercept = expr(f"{moments}.change - {growth} * {moments}.level AS intercept")
    return [intercept, expr(f"1 + {growth} AS slope")]


def _bias(moments: str, intercept: str, slope: str) -> Column:
    return expr(f"{intercept} + ({slope} - 1) * {moments}.level - {moments}.change")


def _rmse(moments: str, intercept: str, slope: str) -> Column:
    variance = expr(
        f"pow({slope} - 1, 2) * {moments}.level_variance"
        f" - 2 * ({slope} - 1) * {moments}.covariance + {moments}.change_variance"
    )
    return sqrt(
        greatest(variance, lit(0.0)) + F.pow(_bias(moments, intercept, slope), 2)
    )
