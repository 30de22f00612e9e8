from pathlib import Path
from unittest.mock import Mock

import pytest

from areacast import runtime
from areacast.operators.rows import create_small_df
from areacast.sources import keyed
from areacast.sources.workspace import BUCKETS_CONF_KEY, MissingOutputError, Workspace
from tests.support import assert_same_rows


def table(spark, *rows):
    return create_small_df(spark, rows, "year int, zip bigint, est bigint")


def test_write_overwrites_table_and_preserves_schema(spark, workspace):
    workspace.write("t", table(spark, (2012, 1, 1)))
    stored_df = workspace.write(
        "t", table(spark, (2013, 2, None)), ["year"], {"note": 1}
    )
    assert_same_rows(stored_df, [(2013, 2, None)])
    assert workspace.attributes("t") == {"note": 1}
    assert workspace.write("t", table(spark), ["year"]).dtypes == table(spark).dtypes
    assert [Path(version_dir).name for version_dir in workspace.superseded("t")] == [
        "000001",
        "000002",
    ]


def test_uncommitted_write_is_not_visible_to_readers(spark, workspace):
    table(spark, (2012, 1, 0)).write.parquet(f"{workspace.path('t')}/000001")
    assert not workspace.has("t")
    with pytest.raises(MissingOutputError, match="no finished 't'"):
        workspace.read("t")

    workspace.write("t", table(spark, (2012, 1, 1)))
    table(spark, (2012, 1, 2)).write.parquet(f"{workspace.path('t')}/000003")
    assert_same_rows(workspace.read("t"), [(2012, 1, 1)])


def test_write_year_overwrites_only_target_year(spark, workspace):
    workspace.write("t", table(spark, (2012, 1, 1), (2013, 1, 2), (2013, 2, 3)))
    for _ in range(2):
        year_df = workspace.write_year(
            "t", table(spark, (2013, 1, 9), (2014, 1, 9)), 2013
        )
    assert_same_rows(year_df, [(2013, 1, 9)])
    assert_same_rows(workspace.read("t"), [(2012, 1, 1), (2013, 1, 9)])


def test_upserts_replace_by_key_across_compactions(spark, workspace, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    workspace.write("t", table(spark, (2012, 0, 0), (2012, 9, 9)))
    for step in range(1, 6):
        workspace.upsert(
            "t", table(spark, (2012, 0, step), (2012, step, None)), ["zip", "year"]
        )
    expected = [
        (2012, 0, 5),
        (2012, 9, 9),
        *((2012, step, None) for step in range(1, 6)),
    ]
    assert_same_rows(workspace.read("t"), expected)
    active_versions = {
        Path(file).parts[-3] for file in workspace.read("t").inputFiles()
    }
    all_versions = {
        version_dir.name for version_dir in Path(workspace.path("t")).iterdir()
    }
    assert (
        {Path(version_dir).name for version_dir in workspace.superseded("t")}
        == all_versions - active_versions
        != set()
    )


def create_large_areas_df(spark):
    return spark.range(200_000).selectExpr(
        "2012 AS year", "id AS zip", "xxhash64(id) AS est"
    )


def list_parquet_files(workspace):
    return set(Path(workspace.root).rglob("*.parquet"))


def test_batches_read_and_rewrite_only_affected_partition(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    workspace.write_keyed("t", create_large_areas_df(spark), ["zip"])
    initial_files = list_parquet_files(workspace)
    for step in range(4):
        workspace.upsert("t", table(spark, (2012, 7, step)), ["zip"])

    added_files = list_parquet_files(workspace) - initial_files
    assert len(added_files) > 4 and len({file.parent.name for file in added_files}) == 1
    assert sum(f.stat().st_size for f in added_files) < 0.1 * min(
        f.stat().st_size for f in initial_files
    )
    pruned_df = workspace.read(
        "t", touched_by=spark.range(7, 8).selectExpr("int(id) AS zip")
    )
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        added_files.pop().parent.name
    }
    assert_same_rows(pruned_df.where("zip = 7"), [(2012, 7, 3)])
    assert workspace.read("t").count() == 200_000


def test_partition_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "PARTITION_BYTES", 250_000)
    workspace = Workspace(spark, f"{tmp_path}/it's a=b")
    workspace.upsert("t", table(spark, (2012, -1, 1), (2012, 7, 1)), ["zip"])
    workspace.upsert("t", create_large_areas_df(spark), ["zip"])
    workspace.upsert("t", table(spark, (2012, 7, 2)), ["zip"])
    pruned_df = workspace.read("t", touched_by=table(spark, (2012, 7, 0)))
    assert pruned_df.count() < 200_000 / 20 and workspace.read("t").count() == 200_001
    assert_same_rows(pruned_df.where("zip = 7"), [(2012, 7, 2)])


@pytest.mark.parametrize("finished_writes", [0, 1], ids=["upsert", "merge"])
def test_crash_during_upsert_causes_no_data_loss(
    spark, workspace, monkeypatch, finished_writes
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 1)
    workspace.upsert("t", table(spark, (2012, 1, 0), (2012, 2, 0)), ["zip"])
    remaining_commits = [workspace._finish] * finished_writes
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            workspace, "_finish", lambda *args: remaining_commits.pop()(*args)
        )
        workspace.upsert("t", table(spark, (2012, 1, 1)), ["zip"])
    assert_same_rows(workspace.read("t"), [(2012, 1, finished_writes), (2012, 2, 0)])
    workspace.upsert("t", table(spark, (2012, 1, 1)), ["zip"])
    assert_same_rows(workspace.read("t"), [(2012, 1, 1), (2012, 2, 0)])


@pytest.mark.parametrize("buckets", [0, 3])
def test_bucketed_writes_preserve_rows_and_leave_catalog_unchanged(
    spark, tmp_path, setting, buckets
):
    setting(BUCKETS_CONF_KEY, str(buckets))
    workspace = Workspace(spark, f"{tmp_path}/it's a=b")
    assert (
        workspace.write("t", table(spark), bucket_by="zip").dtypes
        == table(spark).dtypes
    )
    workspace.write(
        "t", table(spark, (2012, 1, 1), (2013, None, None)), bucket_by="zip"
    )
    workspace.write_year("t", table(spark, (2012, 2, 2)), 2012)
    assert_same_rows(workspace.read("t"), [(2012, 2, 2), (2013, None, None)])
    assert spark.catalog.listTables() == []


def test_cleared_table_is_treated_as_never_written(spark, workspace):
    workspace.write("t", table(spark, (2012, 1, 1)))
    workspace.clear("t")
    assert not workspace.has("t")
    workspace.upsert("t", table(spark, (2012, 2, 2)), ["zip"])
    assert_same_rows(workspace.read("t"), [(2012, 2, 2)])


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_path(spark)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_write_parts_matches_partitioned_write(spark, workspace):
    df = spark.range(9).selectExpr("if(id < 7, 'area', 'panel') AS level", "id")
    partitions = {
        level: df.where(f"level = '{level}'") for level in ("area", "region", "panel")
    }
    expected_df = workspace.write("whole", df, ["level"])
    result_df = workspace.write_parts("parts", "level", partitions)
    assert result_df.schema == expected_df.schema
    assert_same_rows(result_df, expected_df.collect())

    failing_partitions = partitions | {
        "panel": partitions["panel"].where("raise_error('stopped') IS NULL")
    }
    with pytest.raises(Exception, match="stopped"):
        workspace.write_parts("parts", "level", failing_partitions)
    assert_same_rows(workspace.read("parts"), expected_df.collect())
    assert (
        workspace.write_parts(
            "parts", "level", {"region": partitions["region"]}
        ).count()
        == 0
    )
