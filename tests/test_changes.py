"""Test change data capture between keyed table versions and totals revisions by vintage."""

import random
from pathlib import Path

import pytest

from areacast.operators.rows import create_small_df
from areacast.plans import vintages
from areacast.sources import keyed
from areacast.sources.regions import Regions
from areacast.sources.workspace import MissingOutputError
from tests import made_up
from tests.made_up import make_totals_row
from tests.support import assert_same_rows


def upsert(workspace, counts):
    df = create_small_df(workspace.spark, counts.items(), "zip bigint, est bigint")
    workspace.upsert("t", df, ["zip"])
    return workspace.version("t")


@pytest.mark.parametrize(
    "limit, value", [("MAX_LAYERS", 1), ("PARTITION_BYTES", 1_500)]
)
def test_changes_match_snapshot_diff(workspace, monkeypatch, limit, value):
    monkeypatch.setattr(keyed, limit, value)
    rng = random.Random(0)
    current = {}
    snapshots = {None: {}}
    for _ in range(3):
        batch = {area: rng.choice([None, 1, 2]) for area in rng.sample(range(60), 30)}
        snapshots[upsert(workspace, batch)] = current = current | batch
    assert workspace.version("t") > 3
    for version, previous in snapshots.items():
        changed = current.items() - previous.items()
        expected = (
            (area, est, (area, previous[area]) if area in previous else None)
            for area, est in changed
        )
        assert_same_rows(workspace.changes("t", version), expected)


def test_changes_for_small_batch_read_only_affected_partition(workspace):
    base_version = upsert(workspace, dict.fromkeys(range(500), 1))
    upsert(workspace, {7: 2})
    changes = workspace.changes("t", base_version)
    assert len({Path(file).parent.name for file in changes.inputFiles()}) == 1
    assert_same_rows(changes, [(7, 2, (7, 1))])
    with pytest.raises(MissingOutputError, match="no keyed version 9"):
        workspace.changes("t", 9)


def test_vintage_lists_only_added_or_corrected_rows(spark, workspace):
    releases = [
        make_totals_row(1, "1", 2015, 10, released=2017),
        make_totals_row(2, "01", 2015, 11, released=2018),
        make_totals_row(3, "1", 2015, 11, released=2019),
        make_totals_row(4, "1", 2015, None, released=2022),
        *[make_totals_row(5, "2", 2015, None, released=2019)] * 2,
        make_totals_row(6, "2", 2015, 20, released=2022),
        make_totals_row(7, "9", 2015, 90, released=2019),
    ]
    raw_df = made_up.make_raw_table(spark, "business_totals", releases)
    regions = Regions(
        made_up.regions(spark, ([1, 2], [2015])).configs, broadcast_pairs=0
    )
    actual = vintages.write_vintages(raw_df, regions, workspace, [2020, 2000, 2018])
    expected = [
        (2, 1, "added", None, 11),
        (3, 2, "added", None, None),
        (4, 1, "corrected", 11, None),
        (4, 2, "corrected", None, 20),
    ]
    assert_same_rows(
        actual.select("vintage", "zip", "change", "previous_est", "est"), expected
    )
    known_totals = workspace.read(vintages.KNOWN_TOTALS_TABLE)
    assert_same_rows(known_totals.select("zip", "est"), [(1, None), (2, 20)])
