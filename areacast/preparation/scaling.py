"""Z-score standardization using training statistics, and its inverse transform."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, expr, lit, when

from areacast.columns import AREA_YEAR, TARGET
from areacast.functions.statistics import sample_stddev
from areacast.operators.rows import (
    melt,
    get_numeric_features,
    union_all,
    append_null_row,
)
from areacast.preparation.scenarios import SCENARIOS, Scenario, split_by_year


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature using its mean and sample standard deviation."""

    mean: dict[str, float | None]
    std: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        return cls.of(_aggregate_statistics(melt(df, [], features)).collect())

    @classmethod
    def of(cls, statistics: Iterable[Row]) -> "Scaler":
        """Build a scaler from rows with ``feature``, ``mean`` and ``std``."""
        rows = list(statistics)
        return cls(
            {row.feature: row.mean for row in rows},
            {row.feature: row.std for row in rows},
        )

    def score(self, feature: str, constant_is_zero: bool = False) -> Column:
        """Return the z-score. A constant feature yields null, or 0 with ``constant_is_zero``."""
        if self.std.get(feature):
            return expr(
                f"(`{feature}` - {self.mean[feature]!r}D) / {self.std[feature]!r}D"
            )
        return when(col(feature).isNotNull() & constant_is_zero, 0.0)

    def vector(self, features: Sequence[str]) -> Column:
        """Return the features' z-scores as an array column, with 0 for constant features."""
        return array(
            *(self.score(feature, constant_is_zero=True) for feature in features)
        )

    def restore(self, feature: str, z_score: Column) -> Column:
        """Convert a z-score back to the feature's original scale."""
        return z_score * (self.std.get(feature) or 0.0) + lit(self.mean.get(feature))


def compute_train_statistics(
    panel_df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``std`` per numeric feature on each scenario's training years."""
    train_df = split_by_year(append_null_row(panel_df), scenarios).where(
        "split = 'train' OR year IS NULL"
    )
    return _aggregate_statistics(
        melt(train_df, ["scenario"], get_numeric_features(panel_df)), "scenario"
    )


def build_scalers(
    stats_df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> dict[Scenario, Scaler]:
    """Build a scaler for each scenario from the output of ``compute_train_statistics``."""
    rows = stats_df.collect()
    return {
        s: Scaler.of(row for row in rows if row.scenario == s.name) for s in scenarios
    }


def standardize(panel_df: DataFrame, scalers: dict[Scenario, Scaler]) -> DataFrame:
    """Scale numeric features into ``_z`` columns per scenario and add the inverse-scaled target."""
    features = get_numeric_features(panel_df)
    return union_all(
        split_by_year(panel_df, [scenario])
        .select(
            "scenario",
            *AREA_YEAR,
            "split",
            *(scaler.score(feature).alias(f"{feature}_z") for feature in features),
        )
        .withColumn(f"{TARGET}_restored", scaler.restore(TARGET, col(f"{TARGET}_z")))
        for scenario, scaler in scalers.items()
    )


def _aggregate_statistics(melted_df: DataFrame, *group_cols: str) -> DataFrame:
    return melted_df.groupBy(*group_cols, "feature").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        sample_stddev("value").alias("std"),
    )
