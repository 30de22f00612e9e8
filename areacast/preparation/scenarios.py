"""Holdout and cross-validation splits. Both split by year to avoid leaking future data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from areacast.operators.rows import get_distinct_years
from areacast.runtime import checkpoint


class Scenario(NamedTuple):
    """A holdout that trains on years up to and including ``cutoff`` and tests on later years."""

    name: str
    cutoff: int

    def train(self, df: DataFrame) -> DataFrame:
        return df.where(f"year <= {self.cutoff}")

    def test(self, df: DataFrame) -> DataFrame:
        return df.where(f"year > {self.cutoff}")


def build_holdout_scenarios(last_year: int) -> tuple[Scenario, Scenario]:
    """Return the one-year and three-year holdouts for data ending in ``last_year``."""
    return Scenario("short", last_year - 1), Scenario("long", last_year - 3)


LAST_YEAR = 2021
SCENARIOS = SHORT, LONG = build_holdout_scenarios(LAST_YEAR)


def expand_by_scenario(
    df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Replicate each row per scenario, adding ``scenario`` and ``cutoff`` columns."""
    structs = ", ".join(
        f"('{name}' AS scenario, {cutoff} AS cutoff)" for name, cutoff in scenarios
    )
    return df.selectExpr(f"inline(array({structs}))", "*")


def split_by_year(
    df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Apply ``expand_by_scenario`` and add ``split``: "train" through the cutoff, else "test"."""
    split_expr = "if(year <= cutoff, 'train', 'test') AS split"
    return expand_by_scenario(df, scenarios).selectExpr("*", split_expr)


def assign_folds(df: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS) -> DataFrame:
    """Replicate each training row for every expanding-window fold that uses it.

    Each fold tests on one year and trains on all earlier years.
    """
    df = checkpoint(df)
    test_years = lit(get_distinct_years(df)[1:]).cast("array<int>")
    return (
        expand_by_scenario(df, scenarios)
        .select("*", posexplode(test_years).alias("at", "test_year"))
        .where("year <= test_year AND test_year <= cutoff")
        .selectExpr(
            "scenario",
            "at + 1 AS fold",
            "test_year",
            "if(year = test_year, 'test', 'train') AS split",
            *df.columns,
        )
    )
