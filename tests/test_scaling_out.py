"""Scalability tests for large, skewed data: scan pruning, balanced partitions and safe retries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from areacast.cleaning import detail, reports
from areacast.cleaning.datasets import DATASETS, Loader, store_dataset
from areacast.cleaning.totals import read_establishment_series
from areacast.columns import PREDICTORS, SIZE_BANDS
from areacast.forecasts import queries as forecasts
from areacast.models import queries as models
from areacast.models.forest import ForestSettings, fit_forest
from areacast.operators import bloom
from areacast.panel.master import (
    PANEL_DATASETS,
    with_year_count,
    lagged_panel,
    master_panel,
    panel_table,
)
from areacast.plans import data, features
from areacast.preparation import queries as preparation
from areacast.preparation.encoding import encode_areas
from areacast.sources import totals_files
from areacast.sources.buckets import allow_bucketed_joins
from areacast.sources.regions import Regions
from areacast.sources.tables import parquet_tables
from areacast.sources.workspace import Workspace
from tests import made_up
from tests.support import assert_same_rows, measure_shuffle


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_establishment_series_prunes_unused_columns(spark, tiny_dir):
    read_schema = (
        "struct<row_id:bigint,year:int,released_at:timestamp,zip:string,est:bigint>"
    )
    assert f"ReadSchema: {read_schema}" in get_executed_plan(
        read_establishment_series(spark, tiny_dir)
    )


@pytest.mark.parametrize("dataset", PANEL_DATASETS)
def test_unlisted_areas_are_filtered_before_shuffle(spark, tiny_dir, dataset, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    loader = Loader(
        parquet_tables(spark, tiny_dir), made_up.regions(spark, ([7], [2015, 2016]))
    )
    plan = get_executed_plan(loader.clean(dataset))
    pre_shuffle_plan = plan.split("Exchange hashpartitioning")[1]
    assert "BroadcastHashJoin" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan
    if dataset in ("industry_detail", "business_totals"):
        assert plan.count("Exchange hashpartitioning") == 1
        assert "GreaterThanOrEqual(year,2015), LessThanOrEqual(year,2016)" in plan


@pytest.mark.parametrize(
    "max_blocks, most_others", [(bloom.MAX_BLOCKS, 300), (256, 100_000)]
)
def test_bloom_filter_matches_all_keys_with_few_false_positives(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    bloom_filter = bloom.BloomFilter.of(spark.range(0, 128_000, 4).toDF("zip"), 32_000)
    df = spark.range(128_000).selectExpr("int(id) AS zip", "id % 4 = 0 AS listed")
    match_counts = dict(bloom_filter.keep(df).groupBy("listed").count().collect())
    assert match_counts[True] == 32_000 and match_counts[False] < most_others
    assert bloom_filter.drop(df).groupBy("listed").count().collect() == [
        (False, 96_000 - match_counts[False])
    ]
    flag_counts = (
        bloom_filter.flag(df, "kept")
        .groupBy("listed")
        .agg(count_if("kept"), F.count("*"))
    )
    assert_same_rows(
        flag_counts, [(True, 32_000, 32_000), (False, match_counts[False], 96_000)]
    )
    assert bloom_filter.blocks.count() <= max_blocks


@pytest.mark.parametrize("dataset", ["industry_detail", "business_totals"])
def test_regions_above_broadcast_limit_still_reduce_first_shuffle(
    spark, small_dir, dataset
):
    raw = parquet_tables(spark, small_dir)
    small_configs = raw("region_configs").where("size(zip_codes) < 6")
    bloom_loader, broadcast_loader = (
        Loader(raw, Regions(small_configs, limit)) for limit in (0, 1_000_000)
    )
    baseline = measure_shuffle(spark, DATASETS[dataset].clean(raw(dataset)).collect)
    assert (
        0
        < measure_shuffle(spark, bloom_loader.clean(dataset).collect).rows
        < 0.2 * baseline.rows
    )
    assert_same_rows(
        bloom_loader.load(dataset), broadcast_loader.load(dataset).collect()
    )


def test_bucketed_tables_are_joined_counted_and_lagged_without_shuffle(
    spark, tiny_dir, workspace
):
    loader = Loader.from_tables(spark, tiny_dir)
    data.run_data(loader, workspace, PANEL_DATASETS)
    features.run_features(workspace)
    reopened = Workspace(spark, workspace.root)
    with allow_bucketed_joins(spark):
        plan = get_executed_plan(
            lagged_panel(with_year_count(features.join_stored_datasets(reopened)))
        )
    assert plan.count("Bucketed: true") == 5 and "Exchange" not in plan

    def rebuild():
        features.rebuild_master_panel(reopened)
        features.write_derived_panels(reopened)

    # Only each task's maximum year count is shuffled.
    assert measure_shuffle(spark, rebuild).rows <= spark.sparkContext.defaultParallelism
    expected = lagged_panel(master_panel(loader)).collect()
    assert_same_rows(reopened.read(panel_table("lagged")), expected)


def test_forest_shuffle_scales_with_nodes_not_rows(spark):
    def measure_fit_shuffle(num_rows):
        feature_exprs = (
            f"double(pmod(xxhash64(id, '{name}'), 40)) AS {name}"
            for name in PREDICTORS[1:]
        )
        df = spark.range(0, num_rows, 1, 2).selectExpr(
            "id AS zip", "2015 AS year", *feature_exprs
        )
        df = df.withColumn("est", expr("bigint(emp + ap + est_lag_1)"))
        settings = ForestSettings(trees=4, max_depth=3, gathered_draws=100)
        return measure_shuffle(spark, lambda: fit_forest(df, settings))

    small_run = measure_fit_shuffle(40_000)
    large_run = measure_fit_shuffle(160_000)
    assert (
        large_run.rows == small_run.rows < 200
        and large_run.bytes < 1.3 * small_run.bytes
    )


def test_detail_and_quarantine_share_one_scan(spark, tiny_dir, workspace):
    raw = parquet_tables(spark, tiny_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    detail_df = raw("industry_detail")
    regions = Regions(raw("region_configs"))
    loader = Loader(
        lambda _: detail_df.mapInArrow(count_rows, detail_df.schema), regions
    )
    store_dataset(loader, workspace, "industry_detail")
    assert rows_read.value == detail_df.count()


@pytest.mark.parametrize(
    "job",
    [
        preparation.one_hot_areas,
        preparation.expanding_folds,
        models.persistence_forecast,
        models.rolling_origin_backtest,
        forecasts.recursive_area_forecast,
        forecasts.horizon_rollup,
    ],
)
def test_global_values_need_no_cross_join_or_single_partition(spark, tiny_dir, job):
    plan = get_executed_plan(job(spark, tiny_dir))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.usefixtures("in_pieces")
def test_skewed_area_in_detail_is_spread_across_partitions(spark):
    band_exprs = (f"'1' AS {band}" for band in [*SIZE_BANDS, "n_lt_5"])
    raw_df = spark.range(300_000).selectExpr(
        "id AS row_id",
        "2016 AS year",
        "'7' AS zip",
        "'23----' AS naics",
        "1L AS est",
        *band_exprs,
    )
    regions = Regions(made_up.regions(spark, ([7], [2016])).configs, broadcast_pairs=0)
    assert (
        get_max_partition_fraction(regions.keep_skewed(detail.sector_rows(raw_df)))
        < 0.25
    )


@pytest.mark.usefixtures("in_pieces")
def test_area_shared_by_all_regions_is_spread_across_partitions(spark):
    configs = spark.range(300_000).selectExpr(
        "id AS region_id", "array(2016) AS years", "array(7L, 7L) AS zip_codes"
    )
    facts = spark.range(6, 8).selectExpr("id AS zip", "2016 AS year")
    regions = Regions(configs, broadcast_pairs=0)
    for joined_df in (regions.by_area(facts), regions.by_area_year(facts)):
        assert (
            joined_df.select("region_id").distinct().count()
            == joined_df.count()
            == 300_000
        )
        assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.usefixtures("in_pieces")
def test_large_report_file_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(reports, "CELLS_PER_BLOCK", 30)
    lines = made_up.make_report_rows(
        1, 2016, ["", "ZCTA5 7!!Estimate"], *[["label", "1"]] * 2000
    )
    report = made_up.make_raw_table(spark, "income_report", lines)
    assert get_max_partition_fraction(reports.unpivot_wide_report(report)) < 0.25


@pytest.mark.usefixtures("in_pieces")
def test_large_totals_file_or_region_is_spread_across_partitions(spark):
    text = made_up.make_totals_content(*((area, 1) for area in range(2000)))
    files = made_up.make_raw_table(
        spark, "totals_files", [made_up.make_totals_file(1, "19totals.txt", text)]
    )
    assert get_max_partition_fraction(totals_files.classify_lines(files)) < 0.25
    regions = made_up.regions(spark, (list(range(2000)), made_up.YEARS))
    assert get_max_partition_fraction(regions.listings()) < 0.25


def test_results_are_reproducible_after_shuffle_output_loss(
    spark, odd_master, odd_rows
):
    deep_forest = fit_forest(odd_rows, ForestSettings(trees=4, max_depth=40))
    results = [deep_forest.predict(odd_rows), encode_areas(odd_master)]
    expected = [result.collect() for result in results]

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    for result, rows in zip(results, expected, strict=True):
        assert_same_rows(result, rows)


@pytest.mark.parametrize("broadcast_pairs", [0, 5])
def test_regions_above_broadcast_limit_scan_detail_once(
    spark, workspace, broadcast_pairs
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    band_exprs = (f"if(id < 4, '?', '1') AS {band}" for band in [*SIZE_BANDS, "n_lt_5"])
    key_exprs = (
        "id AS row_id",
        "int(2015 + id % 2) AS year",
        "string(7 + id DIV 2 % 2) AS zip",
    )
    detail_df = spark.range(4_000).selectExpr(
        *key_exprs, "'23----' AS naics", "1L AS est", *band_exprs
    )
    configs = made_up.regions(spark, ([1, 2, 7], [2015, 2016]), ([8], [2016])).configs
    regions = Regions(configs, broadcast_pairs)
    loader = Loader(
        lambda _: detail_df.mapInArrow(count_rows, detail_df.schema), regions
    )
    shuffle = measure_shuffle(
        spark, lambda: store_dataset(loader, workspace, "industry_detail")
    )
    assert rows_read.value == 4_000 and shuffle.rows // 4_000 == (
        1 if broadcast_pairs else 2
    )
    for folder, count in ("processed", 999), ("quarantine", 1):
        actual = (
            workspace.read(f"{folder}/industry_detail").groupBy("zip", "year").count()
        )
        assert_same_rows(actual, [(7, 2015, count), (7, 2016, count), (8, 2016, count)])
