import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, spark_partition_id

from areacast.operators.ordering import exact_quantile, with_position
from areacast.operators.rows import (
    get_latest_records,
    get_numeric_features,
    create_small_df,
    union_all,
)
from areacast.operators.series import (
    MULTI_STEP_WINDOW,
    SINGLE_STEP_WINDOW,
    build_sliding_windows,
    lag_features,
)
from areacast.operators.summaries import FAN_IN, summarize
from areacast.preparation.selector import ColumnSelector
from tests.support import assert_same_rows


def test_latest_records_keep_whole_row_and_order_nulls_first(spark):
    df = create_small_df(
        spark, [(1, None, "old"), (1, 0, None)], "key int, rank int, value string"
    )
    assert_same_rows(get_latest_records(df, ["key"], ["rank"]), [(1, 0, None)])


def test_union_fills_missing_columns_and_numeric_features_exclude_flags(spark):
    first_df = create_small_df(
        spark, [(1, "G", 2)], "zip bigint, flag string, est bigint"
    )
    second_df = create_small_df(spark, [(3, 4)], "est bigint, zip bigint")
    assert_same_rows(union_all([first_df, second_df]), [(1, "G", 2), (4, None, 3)])
    assert get_numeric_features(first_df) == ["est"]


def test_lags_are_partitioned_by_area_and_preserve_nulls(spark):
    panel = create_small_df(
        spark,
        [(1, 2012, 10, None), (1, 2013, 12, 2), (1, 2016, 15, 3), (2, 2012, 7, 9)],
        "zip bigint, year int, est bigint, emp bigint",
    )
    assert_same_rows(
        lag_features(panel, ["est"]), [(1, 2013, 12, None, 10), (1, 2016, 15, 2, 12)]
    )
    lag_2_df = lag_features(panel, ["est"], rows_back=2, suffix="_before")
    assert lag_2_df.columns == ["zip", "year", "est", "emp_before", "est_lag_2"]
    assert_same_rows(lag_2_df, [(1, 2016, 15, None, 10)])


def test_incomplete_sliding_windows_are_dropped(spark):
    rows = [*((1, year, year * 10) for year in range(1, 8)), (2, 1, 5)]
    panel = create_small_df(spark, rows, "zip bigint, year int, est bigint")
    windows = build_sliding_windows(panel, col("est"), [MULTI_STEP_WINDOW]).select(
        "is_first", "inputs", "labels"
    )
    assert_same_rows(
        windows,
        [(True, [10, 20, 30], [40, 50, 60]), (False, [20, 30, 40], [50, 60, 70])],
    )
    assert build_sliding_windows(
        panel.where("zip = 2"), col("est"), [SINGLE_STEP_WINDOW]
    ).isEmpty()


@pytest.mark.usefixtures("in_pieces")
def test_quantiles_are_exact_when_ties_span_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 2 AS kind", "if(id % 3 = 0, 7, id % 101) AS v"
    )
    ranked_df = with_position(df, by=["kind"], order=["v", "id"])
    probabilities = [0.0, 0.1234, 0.5, 0.9, 1.0]
    actual = ranked_df.groupBy("kind").agg(
        *(exact_quantile("v", p) for p in probabilities)
    )

    ranked_pdf = ranked_df.withColumn("task", spark_partition_id()).toPandas()
    assert ranked_pdf["task"].value_counts().max() < len(ranked_pdf) / 4
    expected = []
    for kind, group in ranked_pdf.sort_values(["v", "id"]).groupby("kind"):
        assert group["position"].tolist() == list(range(len(group)))
        expected.append((int(kind), *np.quantile(group["v"], probabilities).tolist()))
    assert_same_rows(actual, expected)


def test_summaries_are_tree_reduced_in_partition_order(spark):
    df = spark.range(200, numPartitions=2 * FAN_IN + 3)
    merged = summarize(
        df,
        lambda batches: (("ids", batch["id"].to_pylist()) for batch in batches),
        lambda left, right: left + right,
    )
    assert merged == {"ids": list(range(200))}


def test_saved_pipeline_selects_columns_by_pattern(odd_master, tmp_path):
    selector = ColumnSelector(["^zip$", r"^naics_2\d"])
    Pipeline(stages=[selector]).fit(odd_master).save(f"{tmp_path}/pipeline")
    selected_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(odd_master)
    assert selected_df.columns == [
        "zip",
        "naics_21_pct",
        "naics_22_pct",
        "naics_23_pct",
    ]
    assert selector.transform(odd_master, {selector.patterns: ["^est"]}).columns == [
        "est"
    ]
