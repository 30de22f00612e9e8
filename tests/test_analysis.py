import numpy as np
import pytest

from areacast.analysis import correlations, distributions, queries
from areacast.columns import MEASURES, PANEL_NUMERIC_COLUMNS
from areacast.preparation.scaling import Scaler, compute_train_statistics
from areacast.runtime import checkpoint
from tests import made_up
from tests.support import assert_same_rows, run_sql


@pytest.mark.usefixtures("in_pieces")
def test_correlations_use_pairwise_complete_rows(spark):
    panel = made_up.edge_case_panel()
    # Varies only where emp is null, so it has zero variance when paired with that column.
    panel["naics_99_pct"] = panel["emp"].isna() * 0.3 + 0.1
    df = checkpoint(made_up.to_spark_panel(spark, panel).repartition(5))
    actual = correlations.compute_correlation_matrix(
        df, PANEL_NUMERIC_COLUMNS
    ).toPandas()

    for a, b, num_pairs, correlation in actual.itertuples(index=False):
        complete = panel[[a, b]].dropna().to_numpy(float)
        expected = (
            np.corrcoef(complete.T)[0, 1] if np.ptp(complete, axis=0).all() else np.nan
        )
        assert (num_pairs, correlation) == (
            len(complete),
            pytest.approx(expected, abs=1e-12, nan_ok=True),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, small_dir, small_master
):
    panel_by_year = dict(list(small_master.toPandas().groupby("year")))
    actual = queries.approx_yearly_quantiles(spark, small_dir).collect()
    assert len(actual) == len(panel_by_year) * len(MEASURES)
    for row in actual:
        values = np.sort(panel_by_year[row.year][row.feature].dropna())
        assert row.n == len(values)
        for name, probability in distributions.YEARLY_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert np.abs(ranks - probability * row.n).min() <= 0.01 * row.n + 1


def test_approx_industry_coverage_is_close_to_exact_distinct_count(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        "SELECT year, naics, max(est), count(DISTINCT zip::BIGINT) FROM industry_detail "
        "WHERE naics IS NOT NULL AND regexp_full_match(zip, '[0-9]{1,15}') GROUP BY ALL",
    ).fetchall()
    estimates = queries.approx_industry_reach(spark, awkward_dir).collect()
    actual = {row[:3]: row.areas for row in estimates}
    assert actual == {row[:3]: pytest.approx(row[3], rel=0.05) for row in exact}


def test_approx_industry_coverage_is_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "2012 AS year", "'23----' AS naics", "string(id % 100000) AS zip", "1L AS est"
    )
    assert distributions.estimate_industry_coverage(df).first().areas == pytest.approx(
        1e5, rel=0.03
    )


def test_feature_reports_include_every_feature_for_empty_panel(odd_master):
    empty_df = odd_master.limit(0)
    ranked = correlations.rank_by_correlation(empty_df, ["emp"], "est")
    assert_same_rows(ranked, [("emp", 0, None, None)])
    assert_same_rows(
        correlations.compute_correlation_matrix(empty_df, ["emp"]),
        [("emp", "emp", 0, None)],
    )
    quantiles = distributions.standardized_quantiles(empty_df, ["emp"])
    assert_same_rows(quantiles, [("emp", 0, *[None] * 5)])
    statistics = compute_train_statistics(empty_df.select("zip", "year"))
    assert_same_rows(
        statistics, [(name, "year", 0, None, None) for name in ("short", "long")]
    )


def test_scaler_round_trips_z_scores(spark):
    df = spark.range(1, 4).selectExpr("id AS est", "5 AS same")
    scaler = Scaler.fit(df, ["est", "same"])
    z_score = scaler.score("est")
    actual = df.select(
        "est",
        z_score,
        scaler.restore("est", z_score),
        scaler.score("same"),
        scaler.vector(["same"]),
    )
    assert_same_rows(
        actual, [(est, est - 2.0, float(est), None, [0.0]) for est in (1, 2, 3)]
    )
