from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from areacast.cleaning.datasets import Loader
from areacast.definitions import build_definition_sql
from areacast.panel.master import lagged_panel, master_panel, panel_table
from areacast.plans import data, features, new_year, queries, totals_updates
from areacast.sources import totals_files
from areacast.sources.regions import Regions
from areacast.sources.workspace import MissingOutputError
from tests import brute_force, made_up
from tests.made_up import make_totals_row, make_totals_file, make_totals_content
from tests.support import assert_same_rows, run_sql

INPUT_BATCHES = [
    [
        make_totals_file(
            1,
            "19totals.txt",
            make_totals_content((1, 10), (2, 20), (2, 21), (9, 9), (4, "n/a")),
        ),
        make_totals_file(
            3, "19totals.txt", make_totals_content((3, 30), (5, 50)), released=2020
        ),
    ],
    [make_totals_file(2, "19totals.txt", make_totals_content((1, ""), (5, 51)))],
]


@pytest.mark.parametrize(
    "order", [INPUT_BATCHES, INPUT_BATCHES[::-1]], ids=["forward", "backward"]
)
def test_merges_are_order_independent_and_idempotent(spark, workspace, order):
    regions = made_up.regions(spark, ([1, 2, 3, 4, 5], [2019]))
    initial_rows = [
        make_totals_row(area, str(area), 2019, area, emp=7) for area in (1, 2, 3, 4)
    ]
    raw_totals_df = made_up.make_raw_table(spark, "business_totals", initial_rows)
    totals_updates.start_table(raw_totals_df, regions, workspace)
    for batch in (*order, order[0]):
        files_df = made_up.make_raw_table(spark, "totals_files", batch)
        merged_df = totals_updates.merge_files(files_df, regions, workspace)

    assert_same_rows(
        merged_df.select("zip", "emp", "est", "action"),
        [
            (1, None, None, "updated"),
            (2, None, 21, "updated"),
            (3, 7, 3, "kept"),
            (4, 7, 4, "kept"),
            (5, None, 51, "inserted"),
        ],
    )
    assert_same_rows(
        workspace.read(totals_files.QUARANTINE_TABLE).select("file_id", "line_no"),
        [(1, 6)],
    )


def test_merging_all_files_matches_sequential_replay(spark, awkward_dir):
    configured_keys = {
        row[:2]
        for row in run_sql(
            awkward_dir, build_definition_sql("listed_area_years")
        ).fetchall()
    }
    latest_releases = run_sql(
        awkward_dir, f"SELECT r FROM ({build_definition_sql('newest_releases')}) AS r"
    )
    releases = [release for (release,) in latest_releases.fetchall()]
    initial_by_key = {
        (row["zip"], row["year"]): row | {"action": "kept"} for row in releases
    }
    merged_by_key = dict(initial_by_key)
    files = pq.read_table(f"{awkward_dir}/totals_files.parquet").to_pylist()
    for file in sorted(files, key=itemgetter("released_at", "file_id")):
        (year, lines), released_at = (
            brute_force.parse_totals_file(file),
            file["released_at"],
        )
        for line in filter(None, lines.values()):
            key = (line["zip"], year)
            if (
                key not in merged_by_key
                or merged_by_key[key]["released_at"] <= released_at
            ):
                action = "updated" if key in initial_by_key else "inserted"
                merged_by_key[key] = line | {
                    "year": year,
                    "released_at": released_at,
                    "action": action,
                }

    result_df = queries.upsert_totals_files(spark, awkward_dir)
    expected = (
        list(map(merged_by_key[key].get, result_df.columns))
        for key in configured_keys.intersection(merged_by_key)
    )
    assert_same_rows(result_df, expected)


def test_upserting_year_can_restore_excluded_area_to_panel(spark, tiny_dir, workspace):
    source_loader = Loader.from_tables(spark, tiny_dir)
    existing_zip, added_zip = (
        row.zip
        for row in master_panel(source_loader)
        .select("zip")
        .distinct()
        .limit(2)
        .collect()
    )
    regions = made_up.regions(
        spark, ([existing_zip], [2019, 2020]), ([added_zip], [2020, 2021])
    )
    data.run_data(Loader(source_loader.raw, regions.through(2020)), workspace)
    features.run_features(workspace)
    before_df = workspace.read(panel_table("master"))

    def read_new_year_rows(name):
        df = source_loader.raw(name)
        return df.where(col("year") == 2021) if "year" in df.columns else df

    for _ in range(2):
        after_df = new_year.upsert_year(
            Loader(read_new_year_rows, regions), workspace, 2021
        )
    rebuilt_df = master_panel(Loader(source_loader.raw, Regions(regions.configs)))
    assert_same_rows(after_df, rebuilt_df.collect())
    assert_same_rows(
        workspace.read(panel_table("lagged")), lagged_panel(rebuilt_df).collect()
    )
    report_df = new_year.compare_panels(before_df, after_df, 2021).drop("est_2021")
    assert_same_rows(
        report_df, [(existing_zip, 2, 2, "unchanged"), (added_zip, 0, 2, "added")]
    )


def test_upserting_year_requires_existing_panel(spark, tiny_dir, workspace):
    with pytest.raises(MissingOutputError, match="no panel"):
        new_year.upsert_year(Loader.from_tables(spark, tiny_dir), workspace, 2021)
