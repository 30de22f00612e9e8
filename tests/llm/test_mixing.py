import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from areacast.llm import mixing, queries
from areacast.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    expand_mix,
    word_count,
)
from areacast.llm.tables import read_corpus_table
from areacast.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

BUDGETS = (0.1, 0.8, 1.5, 5.0)


def make_sized_documents(spark, rows):
    return create_small_df(
        spark, rows, "doc_id bigint, source string, size bigint"
    ).repartition(3)


def words_in(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while weights:
        rate = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups, {
        source: sum(row.size or 0 for row in group) for source, group in groups.items()
    }


@pytest.mark.parametrize("bucket_bits, broadcast", [(12, 1000), (3, 0)])
def test_mix_matches_sorting_each_source_by_hash(
    spark, monkeypatch, bucket_bits, broadcast
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    monkeypatch.setattr(mixing, "BROADCAST_THRESHOLDS", broadcast)
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", "", "é", "\uffff", "🙂", None]
    docs_df = make_sized_documents(
        spark,
        [(doc_id, rng.choice(sources), rng.randint(1, 300)) for doc_id in range(3000)],
    )
    sample_hash = shiftrightunsigned(
        xxhash64(lit(0), col("doc_id").cast("string"), "size"), 4
    )
    mixed_df = mix_sources(
        docs_df.withColumn("draw", sample_hash),
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        BUDGETS,
    )
    groups, sizes = group_by_source(mixed_df.orderBy("draw").collect())

    for budget_idx, budget in enumerate(BUDGETS):
        for source, target in reference_targets(sizes, budget).items():
            two_epochs = groups[source] * 2
            prefix_sums = [0, *accumulate(row.size for row in two_epochs)]
            cutoff = min(
                reversed(range(len(prefix_sums))),
                key=lambda n: abs(prefix_sums[n] - target),
            )
            copies = Counter(row.doc_id for row in two_epochs[:cutoff])
            for row in groups[source]:
                assert (row.copies[budget_idx], row.source_size) == (
                    copies[row.doc_id],
                    sizes[source],
                )
                assert row.targets[budget_idx] == pytest.approx(target)
                assert row.copies == sorted(row.copies)


def test_filters_rows_without_shuffle_or_sort(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "5 AS size"
    )
    weights_df = create_small_df(
        spark, [("0", 3), ("1", 1), ("gone", 9)], "source string, weight int"
    )
    expanded_df = expand_mix(mix_sources(docs_df, weights_df, [0.8]))
    plan = expanded_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Sort|Exchange|Python", plan[: plan.index("Range")])
    assert dict(expanded_df.groupBy("source").count().collect()) == {
        "0": 3000,
        "1": 1000,
    }
    assert expanded_df.select("doc_id", "epoch").distinct().count() == 4000


def test_mix_handles_edge_case_rows_and_empty_input(spark):
    docs = [(None, "a", 10), (None, "a", 20), (1, "a", 5), (1, "a", 5), (2, "a", None)]
    docs = make_sized_documents(spark, [*docs, (3, "empty", 0), (4, None, 60)])
    clashing_df = with_clashing_columns(
        docs.withColumnRenamed("size", "own"), "hash", "tokens", "copies"
    )
    mixed_df = mix_sources(
        clashing_df.withColumn("size", col("own")),
        assign_cyclic_weights(docs, [1]),
        [1.5],
    )
    actual = collect_sorted_by_id(mixed_df)
    assert [row.targets[0] for row in actual] == [75, 75, 75, 0, 75, 75, 75]
    assert actual[0].copies == actual[1].copies and actual[4].copies == [1]
    assert clashing_columns_preserved(
        mixed_df.withColumn("size", lit("mine")).collect()
    )

    empty_df = make_sized_documents(spark, [])
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_word_count_matches_regex_reference(spark):
    texts = [*EDGE_CASE_TEXTS, " padded\tword \n", " " * 200_000]
    actual = collect_sorted_by_id(
        make_documents(spark, texts).withColumn("size", word_count())
    )
    assert [row.size for row in actual] == list(map(words_in, texts))


def test_corpus_mix_approximates_targets_and_is_deterministic(spark, small_dir):
    actual = collect_sorted_by_id(queries.source_mix(spark, small_dir))
    docs = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    assert [row.size for row in actual] == [words_in(row.text) for row in docs]
    groups, sizes = group_by_source(actual)
    for source, target in reference_targets(sizes, 1.5).items():
        group = groups[source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    assert collect_sorted_by_id(queries.source_mix(spark, small_dir)) == actual
