"""Tests for refreshing forecasts from late-arriving totals files."""

import pandas as pd
import pytest
from numpy.testing import assert_allclose

from areacast.cleaning.datasets import Loader
from areacast.columns import AREA_YEAR, TOTALS_FIELDS
from areacast.models import saving
from areacast.models.design import select_complete_rows
from areacast.operators.rows import create_small_df
from areacast.panel.master import (
    PANEL_DATASETS,
    balance_panel,
    with_year_count,
    join_datasets,
    lagged_panel,
    panel_table,
)
from areacast.plans import queries, refresh, totals_updates
from areacast.preparation.scenarios import LONG, SCENARIOS, SHORT
from areacast.sources.workspace import Workspace
from tests import brute_force, made_up
from tests.support import assert_same_rows, to_sorted_pandas


def test_fingerprint_depends_on_values_not_row_or_column_order(spark):
    def hash_rows(*rows, columns=("a", "b")):
        return saving.fingerprint(
            create_small_df(spark, rows, "a long, b long").select(*columns)
        )

    assert hash_rows((1, 2), (3, None)) == hash_rows(
        (3, None), (1, 2), columns=("b", "a")
    )
    variants = [
        (),
        [(1, None)],
        [(None, 1)],
        [(1, None)] * 2,
        [(1, 2), (3, 4)],
        [(1, 4), (3, 2)],
    ]
    assert len({hash_rows(*rows) for rows in variants}) == len(variants)


def test_revisions_match_full_rebuild_and_refit(spark, tiny_dir, workspace):
    loader = Loader.from_tables(spark, tiny_dir)
    scratch = Workspace.scratch(spark)
    totals_updates.start_table(loader.raw("business_totals"), loader.regions, scratch)
    datasets = {name: loader.load(name).checkpoint() for name in PANEL_DATASETS}
    panels = []
    for path_pattern in ("nothing", r"(19|2\d)totals", "."):
        files = loader.raw("totals_files").where(f"path RLIKE r'{path_pattern}'")
        totals = totals_updates.merge_files(files, loader.regions, scratch)
        datasets["business_totals"] = totals.select(*AREA_YEAR, *TOTALS_FIELDS)
        lagged_df = lagged_panel(
            balance_panel(with_year_count(join_datasets(datasets.get)).checkpoint())
        )
        panels.append(to_sorted_pandas(select_complete_rows(lagged_df), *AREA_YEAR))

    actual = to_sorted_pandas(
        queries.refresh_after_corrections(spark, tiny_dir, workspace), *AREA_YEAR
    )
    assert_same_rows(workspace.read(panel_table("lagged")), lagged_df.collect())
    assert (
        actual.groupby(["delivery", "scenario"])["stale"].all().tolist()
        == [False] + [True] * 3
    )
    for (delivery, name), rows in actual.groupby(["delivery", "scenario"]):
        cutoff, snapshots = dict(SCENARIOS)[name], panels[delivery - 1 : delivery + 1]
        changed = (
            pd.concat(snapshots).query("year <= @cutoff").drop_duplicates(keep=False)
        )
        assert set(rows["changed_rows"]) == {len(changed.drop_duplicates(AREA_YEAR))}
        before, after = (
            brute_force.area_intercept_predictions(panel, cutoff) for panel in snapshots
        )
        expected = before.merge(after, "outer", AREA_YEAR).query("year > @cutoff")
        expected = expected.assign(
            revision=expected["est_pred_y"] - expected["est_pred_x"]
        )
        assert_allclose(
            rows[[*AREA_YEAR, "est_true", "previous_pred", "est_pred", "revision"]],
            expected[[*AREA_YEAR, "est_y", "est_pred_x", "est_pred_y", "revision"]],
            atol=1e-6,
        )
    refits = (
        workspace.superseded(saving.model_table_name(refresh.MODEL, s))
        for s in (SHORT, LONG)
    )
    assert list(map(len, refits)) == [2, 1]


def test_apply_delivery_recovers_from_crash_and_is_idempotent(
    spark, tiny_dir, workspace, monkeypatch
):
    loader = Loader.from_tables(spark, tiny_dir)
    refresh.start(loader, workspace)
    area = workspace.read(refresh.FORECASTS_TABLE).where("year = 2021").first().zip
    # This synthetic correction has no employment value, so the area's 2021 row is dropped.
    file = made_up.make_totals_file(
        1, "20totals.txt", made_up.make_totals_content((area, 999)), released=2030
    )
    files = made_up.make_raw_table(spark, "totals_files", [file])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "_publish", lambda *_: 1 / 0)
        refresh.apply_delivery(1, files, loader.regions, workspace)
    monkeypatch.setattr(saving, "save_model", pytest.fail)
    revisions_df = refresh.apply_delivery(
        1, files, loader.regions, Workspace(spark, workspace.root)
    )
    counts = revisions_df.select("scenario", "changed_rows", "stale").distinct()
    assert_same_rows(counts, [("short", 1, True), ("long", 0, False)])
    dropped_df = revisions_df.where(
        "est_pred IS NULL AND revision IS NULL AND previous_pred IS NOT NULL"
    )
    assert_same_rows(dropped_df.select(AREA_YEAR), [(area, 2021)] * 2)

    versions = workspace.superseded(refresh.FORECASTS_TABLE)
    assert_same_rows(
        refresh.apply_delivery(1, files, loader.regions, workspace),
        revisions_df.collect(),
    )
    assert workspace.superseded(refresh.FORECASTS_TABLE) == versions
