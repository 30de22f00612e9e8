"""Test streaming jobs with a restart before each delivery and injected mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from areacast.cleaning.totals import read_establishment_series
from areacast.definitions import build_definition_sql
from areacast.operators.rows import create_small_df
from areacast.sources.regions import Regions
from areacast.sources.tables import read_table, stream_table
from areacast.sources.totals_files import select_invalid_lines
from areacast.streaming import deliveries, scores, sectors, sinks
from areacast.streaming import totals as live_totals
from areacast.streaming.sinks import lookup_by_keys
from tests import brute_force, made_up
from tests.made_up import make_detail_row, make_totals_row
from tests.support import assert_matches_sql, assert_same_rows


class StreamingJobHarness:
    """Append rows to a streaming job's source and run the job until they are processed."""

    def __init__(self, workspace, table, start):
        self.workspace = workspace
        self.table = table
        self.start = start
        self.inbox = f"{workspace.root}-inbox"

    def deliver(self, *rows):
        batch_df = made_up.make_raw_table(self.workspace.spark, self.table, rows)
        batch_df.coalesce(2).write.mode("append").parquet(self.inbox)
        self.run()

    def deliver_with_crash(self, *rows):
        """Deliver rows, fail after the batch's first upsert, then restart to replay the batch."""
        original_upsert = self.workspace.upsert

        def upsert_then_fail(*args):
            original_upsert(*args)
            raise RuntimeError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(self.workspace, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.deliver(*rows)
        self.run()

    def run(self):
        self.start(
            stream_table(self.workspace.spark, self.inbox, self.table)
        ).awaitTermination()


def test_every_line_is_stored_or_quarantined_once(workspace):
    harness = StreamingJobHarness(
        workspace, "totals_files", lambda df: deliveries.ingest_files(df, workspace)
    )
    files = made_up.edge_case_files()
    harness.deliver(*files[4:])
    harness.deliver(*files[:4])
    harness.run()

    assert_same_rows(
        deliveries.summarize_deliveries(workspace), map(brute_force.receipt, files)
    )
    assert (
        select_invalid_lines(deliveries.read_delivered_lines(workspace))
        .where("reason IS NULL")
        .isEmpty()
    )


def test_older_release_does_not_overwrite_newer_release(spark, workspace):
    regions = made_up.regions(spark, ([1, 2], [2019]))
    harness = StreamingJobHarness(
        workspace,
        "business_totals",
        lambda df: live_totals.start_totals_stream(df, regions, workspace),
    )
    latest_row = make_totals_row(5, "00001", 2019, None, released=2024)
    harness.deliver(
        latest_row,
        latest_row,
        make_totals_row(6, "2", 2019, 20),
        make_totals_row(7, "3", 2019, 30),
    )
    harness.deliver_with_crash(
        latest_row, make_totals_row(9, "1", 2019, 11), make_totals_row(8, "2", 2019, 21)
    )

    stored_df = workspace.read(live_totals.CURRENT_TOTALS_TABLE).select(
        "zip", "row_id", "est", "versions"
    )
    assert_same_rows(stored_df, [(1, 5, None, 2), (2, 8, 21, 2)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("broadcast_pairs", [0, 100])
def test_area_added_after_restart_has_full_history(spark, workspace, broadcast_pairs):
    def start(df):
        regions = Regions(
            made_up.regions(spark, (configured_areas, [2019])).configs, broadcast_pairs
        )
        return live_totals.start_totals_stream(df, regions, workspace)

    configured_areas = [1]
    harness = StreamingJobHarness(workspace, "business_totals", start)
    harness.deliver(make_totals_row(5, "2", 2019, 200, released=2024))
    assert workspace.read(live_totals.CURRENT_TOTALS_TABLE).isEmpty()
    configured_areas.append(2)
    harness.deliver(make_totals_row(6, "2", 2019, 100))
    stored_df = workspace.read(live_totals.CURRENT_TOTALS_TABLE).select(
        "zip", "est", "versions"
    )
    assert_same_rows(stored_df, [(2, 200, 2)])


def test_changes_batch_does_not_read_stored_tables(workspace):
    harness = StreamingJobHarness(
        workspace,
        "business_totals",
        lambda df: live_totals.start_changes_stream(df, workspace),
    )
    harness.deliver(make_totals_row(1, "1", 2012, 10), make_totals_row(2, "2", 2012, 1))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "read", None)
        harness.deliver(make_totals_row(3, "1", 2013, 12))
    assert_same_rows(
        live_totals.yearly_changes(workspace), [(1, 2013, 12, 2012, 10, 2)]
    )


def test_single_key_lookup_avoids_full_table_scan(spark, workspace, setting):
    setting("spark.sql.adaptive.enabled", "false")
    unsorted_df = spark.range(0, 1_000_000, 1, 2).selectExpr(
        "id * 7919 % 1000000 AS zip"
    )
    workspace.upsert("large", unsorted_df, ["zip"])
    result_df = lookup_by_keys(
        workspace, "large", create_small_df(spark, [[654_321]], "zip bigint")
    )
    assert_same_rows(result_df, [[654_321]])
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


def test_late_arriving_year_updates_change_for_following_year(workspace):
    harness = StreamingJobHarness(
        workspace,
        "business_totals",
        lambda df: live_totals.start_changes_stream(df, workspace),
    )
    harness.deliver(
        make_totals_row(1, "1", 2012, 10),
        make_totals_row(2, "1", 2015, 16),
        make_totals_row(3, "2", 2012, 1),
    )
    assert_same_rows(
        live_totals.yearly_changes(workspace), [(1, 2015, 16, 2012, 10, 6)]
    )

    harness.deliver_with_crash(
        make_totals_row(4, "1", 2014, 13),
        make_totals_row(5, "1", 2015, 99, released=2016),
        make_totals_row(6, "1", 2012, None),
    )
    assert_same_rows(
        live_totals.yearly_changes(workspace),
        [(1, 2014, 13, 2012, None, None), (1, 2015, 16, 2014, 13, 3)],
    )


def test_deduplicates_detail_rows_and_breaks_ties_by_lowest_sector_code(
    spark, workspace
):
    regions = made_up.regions(spark, ([1, 2], [2016]))
    harness = StreamingJobHarness(
        workspace,
        "industry_detail",
        lambda df: sectors.start_sectors_stream(df, regions, workspace),
    )
    retail_row = make_detail_row(1, "1", 2016, "44----", 3)
    harness.deliver(
        retail_row,
        make_detail_row(2, "1", 2016, "05----", 1),
        make_detail_row(3, "2", 2016, "99", None),
    )
    harness.deliver_with_crash(
        retail_row,
        make_detail_row(4, "1", 2016, "05----", 2),
        make_detail_row(5, "1", 2016, "11----", 9, n5_9="D"),
        make_detail_row(6, "1", 2015, "11----", 9),
    )
    assert_same_rows(
        workspace.read(sectors.SECTOR_TOTALS_TABLE),
        [(1, 2016, 3, 2, 6, "05", 0.5), (2, 2016, 1, 1, 0, "99", 0.0)],
    )


def test_sectors_state_store_has_one_entry_per_id_block(spark, workspace):
    def start(df):
        started_queries.append(sectors.start_sectors_stream(df, regions, workspace))
        return started_queries[-1]

    started_queries = []
    regions = made_up.regions(spark, ([1], [2016]))
    ids = [-(2**63), *range(-1000, 1000), 2**63 - 2, 2**63 - 1]
    rows = [make_detail_row(row_id, "1", 2016, "44----", 2) for row_id in ids]
    harness = StreamingJobHarness(workspace, "industry_detail", start)
    harness.deliver(*rows[::2])
    harness.deliver(*rows)
    expected_row = (1, 2016, len(ids), 1, 2 * len(ids), "44", 1.0)
    assert_same_rows(workspace.read(sectors.SECTOR_TOTALS_TABLE), [expected_row])
    assert [
        state.numRowsUpdated
        for state in started_queries[-1].lastProgress.stateOperators
    ] == [4]


def test_large_batch_uses_more_tasks_than_state_partitions(
    spark, workspace, monkeypatch
):
    def upsert_spy(name, rows, key):
        task_counts.append(rows.rdd.getNumPartitions())
        original_upsert(name, rows, key)

    original_upsert = workspace.upsert
    task_counts = []
    input_dir = f"{workspace.root}-inbox"
    monkeypatch.setattr(workspace, "upsert", upsert_spy)
    for limit_name in ("ROWS_PER_TASK", "PUSHED_KEYS"):
        monkeypatch.setattr(sinks, limit_name, 2, raising=False)
    for ids in (range(24), range(20, 28)):
        rows = [
            make_detail_row(row_id, str(row_id % 4), 2016, "44----", 2)
            for row_id in ids
        ]
        made_up.make_raw_table(spark, "industry_detail", rows).coalesce(
            1
        ).write.parquet(input_dir, "append")
    detail_stream = stream_table(
        spark, input_dir, "industry_detail", maxFilesPerTrigger="1"
    )
    regions = made_up.regions(spark, ([0, 1, 2, 3], [2016]))
    (
        query := sectors.start_sectors_stream(detail_stream, regions, workspace)
    ).awaitTermination()

    assert task_counts == [12, 12, 8, 8]
    assert [
        state.numShufflePartitions for state in query.lastProgress.stateOperators
    ] == [8]
    expected = [(area, 2016, 7, 1, 14, "44", 1.0) for area in range(4)]
    assert_same_rows(workspace.read(sectors.SECTOR_TOTALS_TABLE), expected)


def test_corrections_update_and_retract_actuals(spark, workspace):
    doubling_rows = [(1, 2017, 1), (1, 2018, 2), (2, 2017, 2), (2, 2018, 4)]
    series_df = create_small_df(
        spark, doubling_rows, "zip bigint, year int, est bigint"
    )
    regions = made_up.regions(spark, ([1, 2], [2019, 2020]), ([2], [2019]))
    scores.publish_forecasts(series_df, regions, workspace)
    harness = StreamingJobHarness(
        workspace,
        "business_totals",
        lambda df: scores.start_scores_stream(df, workspace),
    )

    harness.deliver(
        make_totals_row(1, "1", 2019, 4),
        make_totals_row(2, "2", 2019, 9),
        make_totals_row(3, "1", 2020, 8),
    )
    assert scores.read_forecast_scores(workspace).count() == 3
    harness.deliver_with_crash(
        make_totals_row(4, "1", 2019, 11), make_totals_row(5, "1", 2020, None)
    )
    assert_same_rows(
        scores.read_forecast_scores(workspace),
        [(1, 2019, 2, 20, 12.0, 5.0), (2, 2019, 1, 9, 8.0, 1.0)],
    )


def test_streaming_full_tables_matches_sql_definitions(
    spark, awkward_dir, workspace, tmp_path
):
    def stream_in_batches(name):
        read_table(spark, awkward_dir, name).repartition(2).write.parquet(
            f"{tmp_path}/{name}"
        )
        return stream_table(spark, f"{tmp_path}/{name}", name, maxFilesPerTrigger="1")

    totals_stream = stream_in_batches("business_totals")
    detail_stream = stream_in_batches("industry_detail")
    # The tests above have few enough areas to broadcast; force the non-broadcast path here.
    regions = Regions(
        read_table(spark, awkward_dir, "region_configs"), broadcast_pairs=0
    )
    scores.publish_forecasts(
        read_establishment_series(spark, awkward_dir), regions, workspace
    )
    active_queries = [
        live_totals.start_totals_stream(totals_stream, regions, workspace),
        live_totals.start_changes_stream(totals_stream, workspace),
        scores.start_scores_stream(totals_stream, workspace),
        sectors.start_sectors_stream(detail_stream, regions, workspace),
    ]
    for query in active_queries:
        query.awaitTermination()

    results = {
        "totals_with_versions": workspace.read(live_totals.CURRENT_TOTALS_TABLE),
        "yearly_changes": live_totals.yearly_changes(workspace),
        "regional_forecast_scores": scores.read_forecast_scores(workspace),
        "leading_sectors": workspace.read(sectors.SECTOR_TOTALS_TABLE),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, awkward_dir, build_definition_sql(name))
