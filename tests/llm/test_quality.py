import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, expr, when

from areacast.llm import queries
from areacast.llm.quality_classifier import (
    fit_discriminant,
    with_quality_score,
    with_statistics,
)
from areacast.llm.quality_rules import (
    PROSE_COMPRESSION_BANDS,
    QualityRules,
    drop_low_quality,
    with_quality_verdict,
)
from areacast.llm.tables import read_corpus_table, stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    random_chars,
    random_prose,
    with_clashing_columns,
    words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_base_counts_match_reference(spark, tiny_dir):
    docs_df = read_corpus_table(spark, tiny_dir, "documents").select("doc_id", "text")
    for row in with_quality_verdict(
        docs_df.union(make_documents(spark, EDGE_CASE_TEXTS))
    ).collect():
        expected = base_counts(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def compression_ratio_and_side(content):
    """Return the compression ratio and -1, 0 or 1 for below, within or above its length's band."""
    size = max(len(content), 1)
    ratio = len(zstandard.compress(content, 3)) / size
    size = min(max(size, PROSE_COMPRESSION_BANDS[0][0]), PROSE_COMPRESSION_BANDS[-1][0])
    left, right = next(
        pair for pair in pairwise(PROSE_COMPRESSION_BANDS) if size <= pair[1][0]
    )
    weight = math.log(size / left[0]) / math.log(right[0] / left[0])
    low, high = (
        left[bound] + weight * (right[bound] - left[bound]) for bound in (1, 2)
    )
    return ratio, (ratio > high) - (ratio < low)


def test_compression_ratios_chunk_counts_and_verdicts_match_reference(spark):
    # Deliberately corrupt the texts with increasing proportions of noise and numbered lines.
    lines = [
        f"request {number} was served without any trouble\n" for number in range(400)
    ]
    texts = [
        random_prose(600, n) + random_chars(500 * n, n) + "".join(lines[: n * n])
        for n in range(20)
    ]
    texts += [
        random_prose(3 * n, n) + noise
        for n in range(40)
        for noise in (random_chars(300, n), *lines[:1])
    ]
    texts += [
        random_prose(1000, 1)[:size] for size in (2048, 2049, 4096)
    ] + EDGE_CASE_TEXTS
    for row in with_quality_verdict(make_documents(spark, texts)).collect():
        content = (row.text or "").encode()
        chunk_ends = (
            range(2048, len(content) + 2048, 2048) if len(content) > 2048 else []
        )
        sides = [
            compression_ratio_and_side(content[:end][-2048:])[1] for end in chunk_ends
        ]
        ratio, side = compression_ratio_and_side(content)
        assert row[-4:] == (
            pytest.approx(ratio),
            len(sides),
            sides.count(-1),
            sides.count(1),
        )
        passes_compression = side == 0 and sum(map(abs, sides)) <= 0.3 * len(sides)
        assert row.kept == (passes_compression and not row.base_failed)


def test_compression_band_bounds_are_inclusive():
    for size, low, high in PROSE_COMPRESSION_BANDS:
        ratios = np.array([low - 1e-9, low, high, high + 1e-9])
        assert QualityRules().side_of_band(size, ratios).tolist() == [-1, 0, 0, 1]


def test_each_rule_reports_its_rejection_reason(spark):
    # Deliberately low-quality input. The numbered lines contain no repeated word 8-gram.
    log = "".join(
        f"request {number} was served without any trouble\n" for number in range(300)
    )
    reasons = {
        random_prose(20, 1): None,
        random_prose(300, 2): None,
        random_prose(30_000, 3): None,
        random_prose(19, 4): "too_short",
        "buy now " * 50: "repeated_words",
        log: "repetitive",
        random_chars(6000, 5): "incompressible",
        random_chars(len(log), 6) + log: "odd_chunks",
    }
    rows = collect_sorted_by_id(
        with_quality_verdict(make_documents(spark, list(reasons)))
    )
    assert [row.reason for row in rows] == list(reasons.values())
    assert [row.kept for row in rows] == [reason is None for reason in reasons.values()]


def test_compression_bands_accept_documents_labelled_good(spark, small_dir):
    good_labels_df = read_corpus_table(spark, small_dir, "labels").where("quality = 1")
    verdicts_df = queries.quality_verdicts(spark, small_dir).join(
        good_labels_df, "doc_id"
    )
    assert verdicts_df.where("NOT base_failed AND NOT kept").count() == 0


def test_rules_handle_duplicates_null_ids_clashing_columns_and_empty_input(spark):
    texts = [random_prose(50, 1), random_prose(50, 1), random_prose(50, 2), None]
    ids = [1, 1, None, 2]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, ids), "kept", "N_WORDS"
    )
    rows = collect_sorted_by_id(with_quality_verdict(docs_df))
    assert [(row.kept, row.n_words) for row in rows] == [(True, 50)] * 2 + [
        (False, 0),
        (True, 50),
    ]
    assert clashing_columns_preserved(rows)
    assert [row.kept for row in drop_low_quality(docs_df).collect()] == ["mine"] * 3
    assert with_quality_verdict(docs_df.limit(0)).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    good_texts = [random_prose(20 + 7 * seed, seed) for seed in range(40)]
    bad_texts = [
        sep.join(words(30 + seed, seed))
        for seed in range(10)
        for sep in (" | ", "$$$ ")
    ]
    label = when(col("doc_id") < 40, 1).when(col("doc_id") < 60, 0)
    docs_df = make_documents(
        spark, good_texts + bad_texts + EDGE_CASE_TEXTS
    ).withColumn("good", label)
    return stored(
        with_statistics(with_clashing_columns(docs_df, "statistics", "score", "label"))
    )


def test_statistics_match_reference(labelled):
    for row in labelled.collect():
        text = row.text or ""
        counts, content = base_counts(text), text.encode()
        n_words, n_lines = counts["n_words"], sum(
            bool(WORD.search(line)) for line in text.split("\n")
        )
        char_counts = (
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "[.!?]")
        )
        fractions = [
            (n_words, len(content)),
            *((n, counts["word_chars"]) for n in char_counts),
            *(
                (n, n_words)
                for n in (len({*WORD.findall(text)}), counts["n_repeat_words"], n_lines)
            ),
            (counts["n_dup_lines"], n_lines),
        ]
        rates = (
            numerator / max(denominator, 1) for numerator, denominator in fractions
        )
        odds = [(rate + 0.02) / (1.02 - rate) for rate in rates]
        ratio = len(zstandard.compress(content, 1)) / (len(content) + 9)
        assert row.statistics == pytest.approx(np.log([n_words + 1, ratio, *odds]))


@pytest.mark.parametrize("ids", [[], [1, 1, None, 2]])
def test_scoring_handles_duplicates_null_ids_and_empty_input(spark, tmp_path, ids):
    docs_df = make_documents(
        spark, [None if doc_id == 2 else random_prose(40, 1) for doc_id in ids], ids
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(doc_id = 1) quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert [row.predicted for row in rows] == [1, 1, 0, 1][: len(ids)]
    assert [row.held_out is None for row in rows] == [
        row.doc_id is None for row in rows
    ]


def test_scores_match_dense_gaussian_densities(labelled):
    model = fit_discriminant(labelled, "good", pooling=0.3, shrinkage=0.6)
    rows = collect_sorted_by_id(with_quality_score(labelled, model))
    features = np.array([row.statistics for row in rows])
    class_features = [features[40:60], features[:40]]
    class_covs = [np.cov(samples.T, bias=True) for samples in class_features]
    pooled_cov = (20 * class_covs[0] + 40 * class_covs[1]) / 60
    log_densities = []
    for samples, class_cov in zip(class_features, class_covs, strict=True):
        shrinkage_target = np.diag(np.maximum(np.diag(pooled_cov), 1e-6))
        shrunk_cov = 0.4 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.6 * shrinkage_target
        deviations = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        log_densities.append(
            -(np.linalg.slogdet(shrunk_cov)[1] + squared_distances) / 2
        )
    for gaussian, expected in zip(model.classes, log_densities, strict=True):
        assert gaussian.log_density(features) == pytest.approx(expected, rel=1e-6)
    log_odds = np.clip(log_densities[1] - log_densities[0] + np.log(41 / 21), -700, 700)
    assert [row.score for row in rows] == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-6
    )
    assert clashing_columns_preserved(rows)


def test_scoring_handles_few_or_no_training_labels(labelled):
    def fit_and_score(train_filter):
        model = fit_discriminant(labelled.where(train_filter), "good")
        return [
            row.score
            for row in collect_sorted_by_id(with_quality_score(labelled, model))
        ]

    assert set(fit_and_score("false")) == {0.5}
    assert fit_and_score("doc_id < 3")[-1] == pytest.approx(0.8)
    one_shot_scores = fit_and_score("doc_id IN (0, 40)")
    assert one_shot_scores[0] > 0.99 > 0.01 > one_shot_scores[40] and all(
        0 <= s <= 1 for s in one_shot_scores
    )
    assert (
        with_quality_score(
            labelled.limit(0), fit_discriminant(labelled, "good")
        ).count()
        == 0
    )


def test_held_out_recall_is_high_without_label_leakage(spark, small_dir, tmp_path):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    scores_df = queries.quality_scores(spark, small_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_rows = collect_sorted_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in collect_sorted_by_id(scores_df)]
    )
