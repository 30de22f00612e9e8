"""Check that operators avoid unnecessary shuffles and Python UDFs, and are safe to retry."""

import pytest
from pyspark.sql.functions import col

from areacast.llm import chat, personal_data, queries
from areacast.llm.conversation_repair import plan_repairs
from areacast.llm.hard_negatives import mine_hard_negatives
from areacast.llm.tables import read_corpus_table, stored
from tests.support import assert_same_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.token_counts, queries.benchmark_leaks]
)
def test_filter_prunes_columns_and_runs_one_udf_without_shuffle(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "query", [queries.pseudonymised_documents, queries.chat_perspectives]
)
def test_pseudonymisation_and_chat_formatting_use_no_python_udfs(
    spark, tiny_dir, query, monkeypatch
):
    recorded_dfs = []

    def record_and_store(df):
        recorded_dfs.append(df)
        return stored(df)

    monkeypatch.setattr(personal_data, "stored", record_and_store)
    monkeypatch.setattr(chat, "stored", record_and_store)
    recorded_dfs.append(query(spark, tiny_dir))
    forbidden_nodes = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert not any(
        node in get_executed_plan(df) for df in recorded_dfs for node in forbidden_nodes
    )


def triplets(spark, data_dir):
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings_df, col("vec_id") % 20 == 0)


def repairs(spark, data_dir):
    return plan_repairs(read_corpus_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.packed_sequences,
        queries.document_shards,
        queries.source_mix,
        triplets,
        repairs,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_same_rows(result_df, expected)
