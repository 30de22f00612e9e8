"""Test jobs on small synthetic datasets against hand-computed results."""

import pytest

from areacast.analysis import queries as analysis
from areacast.cleaning import queries as cleaning
from areacast.cleaning import reports
from areacast.cleaning.detail import profile_years
from areacast.models import queries as models
from areacast.operators.rows import create_small_df
from areacast.panel import queries as panel
from areacast.plans.models import compute_yearly_totals
from areacast.preparation.scenarios import LONG
from areacast.sources.tables import RAW_SCHEMAS, read_table
from tests import made_up
from tests.made_up import (
    make_detail_row,
    make_region_row,
    make_report_rows,
    make_totals_row,
)
from tests.support import assert_same_rows

# Area 1 has complete data for both years. Area 2 has no industry detail for 2018.
# Area 3 is missing from all reports, and area 4 does not belong to any region.
AREAS = ["ZCTA5 1", "ZCTA5 2"]
AGE_HEADERS = [
    reports.GEOGRAPHY_LABEL,
    *(reports.NEW_AGE_PREFIX + a for a in reports.AGE_BANDS.values()),
]


def build_reports_for_both_years(*lines):
    return [
        row for year in (2017, 2018) for row in make_report_rows(year, year, *lines)
    ]


INPUT_TABLES = {
    "region_configs": [
        make_region_row(1, [1, 2, 3, 1], [2017, 2018]),
        make_region_row(2, [1], [2018]),
    ],
    "business_totals": [
        make_totals_row(1, "00001", 2017, 99, released=2020),
        make_totals_row(2, "1", 2017, 10),
        make_totals_row(3, "1", 2018, 13),
        make_totals_row(4, "2", 2017, 5),
        make_totals_row(5, "2", 2018, 4),
        make_totals_row(6, "4", 2018, 7),
    ],
    "industry_detail": [
        *[make_detail_row(1, "1", 2017, "23----", 6, n_lt_5="4")] * 2,
        make_detail_row(2, "1", 2017, "44----", 4, n_lt_5="N", n5_9="1"),
        make_detail_row(3, "1", 2018, "23----", 3),
        make_detail_row(4, "1", 2018, "44----", 9, n_lt_5="3"),
        make_detail_row(5, "1", 2018, "441///", 9),
        make_detail_row(6, "2", 2017, "23----", 5),
        make_detail_row(7, "3", 2018, "44----", 2),
        make_detail_row(8, "4", 2018, "44----", 7),
        make_detail_row(9, "1", 2018, "11----", 1, n5_9="D"),
    ],
    "income_report": build_reports_for_both_years(
        ["", *(f"{area}!!Households!!Estimate" for area in AREAS)],
        [reports.INCOME_LABEL, "1", "2"],
    ),
    "population_report": build_reports_for_both_years(
        ["", *(f"{area}!!Estimate" for area in AREAS)],
        [reports.POPULATION_LABEL, "1,500", "20"],
    ),
    "age_report": build_reports_for_both_years(
        [], AGE_HEADERS, *([area, *"12345"] for area in AREAS)
    ),
    "unemployment_series": [
        {"region_id": 2, "obs_date": f"2018-0{month}-01", "rate_first": rate}
        for month, rate in [(1, 3.0), (1, 3.0), (2, 6.0), (3, None)]
    ],
}

# Each example is (job, columns to compare, expected rows).
EXAMPLES = [
    (
        panel.panel_coverage,
        "zip year has_totals has_detail has_income joined_years status",
        [
            (1, 2017, True, True, True, 2, "kept"),
            (1, 2018, True, True, True, 2, "kept"),
            (2, 2017, True, True, True, 1, "incomplete_area"),
            (2, 2018, True, False, True, 1, "missing_source"),
            (3, 2017, False, False, False, 0, "missing_source"),
            (3, 2018, False, True, False, 0, "missing_source"),
        ],
    ),
    (
        panel.reconcile_detail_totals,
        "zip year totals_est sector_est banded_est difference status",
        [
            (1, 2017, 10, 10, 5, 0, "equal"),
            (1, 2018, 13, 12, 3, 1, "different"),
            (2, 2017, 5, 5, 0, 0, "equal"),
            (2, 2018, 4, None, None, None, "no_detail"),
            (3, 2018, None, 2, 0, None, "no_totals"),
        ],
    ),
    (
        panel.build_master_panel,
        "zip year est naics_23_pct n1_4_pct total_population total_retirement",
        [(1, 2017, 10, 0.6, 0.4, 1500.0, 12), (1, 2018, 13, 0.25, 0.25, 1500.0, 12)],
    ),
    (
        panel.build_change_panel,
        "year change_in_est est_lag_1 naics_44_pct",
        [(2018, 3, 10, 0.4)],
    ),
    (
        panel.size_band_shares,
        "zip year n1_4_pct n5_9_pct",
        [
            (1, 2017, 0.4, 0.1),
            (1, 2018, 0.25, 0.0),
            (2, 2017, 0.0, 0.0),
            (3, 2018, 0.0, 0.0),
        ],
    ),
    (panel.multi_year_lags, "k zip est est_lag", [(1, 1, 13, 10), (1, 2, 4, 5)]),
    (
        analysis.region_sector_growth,
        "region_id year naics est change_in_est growth_rank",
        [
            (1, 2017, "23", 11, None, None),
            (1, 2017, "44", 4, None, None),
            (1, 2018, "23", 3, -8, 2),
            (1, 2018, "44", 11, 7, 1),
            (2, 2018, "23", 3, None, None),
            (2, 2018, "44", 9, None, None),
        ],
    ),
    (
        analysis.extended_panel,
        "region_id year est total_households unemployment_rate",
        [
            (1, 2017, 10, None, None),
            (1, 2018, 13, None, None),
            (2, 2018, 13, None, 4.5),
        ],
    ),
    (analysis.region_net_births, "region_id gained lost net_births", [(1, 3, 1, 2)]),
    (
        cleaning.load_unemployment,
        "region_id observations unemployment_rate",
        [(2, 2, 4.5)],
    ),
    (models.pooled_autoregression, "slope intercept", [(1.8, -5.0)] * 2),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name in RAW_SCHEMAS:
        raw_df = made_up.make_raw_table(spark, name, INPUT_TABLES.get(name, []))
        raw_df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_job_output_matches_hand_computed_rows(spark, folder, example):
    job, columns, expected_rows = example
    assert_same_rows(job(spark, folder).select(columns.split()), expected_rows)


def test_detail_profile_counts_raw_rows_including_duplicates(spark, folder):
    profile_df = profile_years(read_table(spark, folder, "industry_detail"))
    assert_same_rows(profile_df, [(2017, 4, 2, 2, 21, 8, 1), (2018, 6, 3, 4, 31, 3, 0)])


def test_models_with_different_area_coverage_share_anchor_total(spark):
    counts = [
        (1, 2018, 10),
        (2, 2018, 90),
        (3, 2018, None),
        (1, 2019, 11),
        (2, 2019, 95),
    ]
    master_df = create_small_df(spark, counts, "zip bigint, year int, est bigint")
    predictions_df = create_small_df(
        spark,
        [("wide", 1, 11, 12.0), ("wide", 2, 95, 91.0), ("narrow", 1, 11, 14.0)],
        "model string, zip bigint, est_true bigint, est_pred double",
    ).selectExpr("*", "2019 AS year", "'long' AS scenario", "'test' AS split")
    assert_same_rows(
        compute_yearly_totals(predictions_df, master_df, LONG, ["wide", "narrow"]),
        [
            ("actual", 2018, False, 2, 100.0, 100, 100.0),
            ("actual", 2019, False, 2, 106.0, 106, 106.0),
            ("wide", 2018, True, 2, 100.0, 100, 100.0),
            ("wide", 2019, False, 2, 103.0, 106, 103.0),
            ("narrow", 2018, True, 2, 100.0, 100, 100.0),
            ("narrow", 2019, False, 1, 14.0, 11, 104.0),
        ],
    )
