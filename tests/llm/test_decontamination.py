import math
import random
from collections import Counter

import numpy as np
import pytest

from areacast.llm import decontamination, queries
from areacast.llm.decontamination import drop_contaminated, with_leaks
from areacast.llm.item_search import hash_normalized_words
from areacast.llm.simhash import HammingIndex, compute_fingerprints
from areacast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    replace_words,
    random_prose,
    with_clashing_columns,
)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).toDF("item_id", "text")


def simhash(hashes):
    bit_counts = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_similarities(text, items):
    """Scan every sliding window and return the maximum similarity for each leaked item."""

    def count_shingles(hashes):
        return Counter(
            tuple(hashes[i : i + 3].tolist()) for i in range(len(hashes) - 2)
        )

    word_hashes, *items = (
        hash_normalized_words([raw.encode()]).hashes for raw in [text, *items]
    )
    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    max_similarity = {}
    for item_idx, item in enumerate(items):
        item_shingles, fingerprint = count_shingles(item), simhash(item)
        weights = {
            shingle: 1 / (1 + math.log(doc_freq[shingle])) for shingle in item_shingles
        }
        for start in range(max(len(word_hashes) - len(item), 0) + 1):
            window = word_hashes[start : start + len(item)]
            if (simhash(window) ^ fingerprint).bit_count() <= 14:
                multisets = (
                    count_shingles(window) & item_shingles,
                    count_shingles(window) | item_shingles,
                )
                intersection, union = (
                    sum(weights.get(s, 1) * n for s, n in c.items()) for c in multisets
                )
                if intersection >= 0.5 * union - 1e-9:
                    max_similarity[item_idx] = max(
                        max_similarity.get(item_idx, 0), intersection / union
                    )
    return max_similarity


def test_window_fingerprints_match_reference_simhash():
    rng = np.random.default_rng(1)
    word_hashes = rng.integers(0, 2**64, 90_000, np.uint64)
    starts = rng.integers(0, 89_000, 300)
    ends = starts + rng.integers(1, 1000, 300)
    expected = [
        simhash(word_hashes[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    assert compute_fingerprints(word_hashes, starts, ends).tolist() == expected


@pytest.mark.parametrize("radius", [0, 4, 9, 14, 15])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 200, np.uint64)
    classes = rng.integers(1, 3, 200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 18]) for n in range(2000)
    ]
    probes = np.tile(entries, 10) ^ np.array(flip_masks, np.uint64)
    probe_classes = rng.integers(1, 3, 2000)
    is_match = (np.bitwise_count(probes[:, None] ^ entries) <= radius) & (
        probe_classes[:, None] == classes
    )
    actual = HammingIndex(entries, classes, radius).search(probes, probe_classes)
    assert np.array_equal(actual, np.nonzero(is_match))


def test_leaks_match_brute_force_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 4)
    template = random_prose(12, 50)
    items = [f"{template} {random_prose(8 + 11 * seed, seed)}" for seed in range(6)] + [
        "la di da " * 9
    ]
    texts = [
        f"{random_prose(20, 100 + n_edits)} {replace_words(item, n_edits, seed)} {random_prose(n_edits * 9, 200)}"
        for seed, item in enumerate(items)
        for n_edits in range(3)
    ]
    texts += [
        items[5][:-50],
        items[5][:200],
        items[5][200:],
        template,
        f"{items[1]} {items[2]}",
    ]
    rows = collect_sorted_by_id(
        with_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    )
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force_similarities(text, items)
        assert (row.contaminated, row.n_items) == (bool(expected), len(expected))
        assert row.similarity == pytest.approx(max(expected.values(), default=None))
    assert sum(row.contaminated and row.similarity < 1 for row in rows) >= 4


def test_flags_exactly_the_corpus_documents_containing_a_benchmark_item(
    spark, small_dir
):
    items = [
        row.text for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]
    docs = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    flagged = [
        row.contaminated
        for row in collect_sorted_by_id(queries.benchmark_leaks(spark, small_dir))
    ]
    assert any(flagged)
    assert flagged == [any(item in doc.text for item in items) for doc in docs]


def test_detects_benchmark_items_with_one_word_replaced_inserted_or_deleted(
    spark, small_dir
):
    items_df = read_corpus_table(spark, small_dir, "benchmark")
    rng = random.Random(1)
    texts = []
    for words in (row.text.split() for row in items_df.collect()):
        for inserted, n_deleted in [(["edit"], 1), (["edit"], 0), ([], 1)]:
            pos = rng.randrange(len(words))
            edited = [*words[:pos], *inserted, *words[pos + n_deleted :]]
            texts.append(
                " ".join([random_prose(30, pos), *edited, random_prose(30, -pos)])
            )
    flagged = [
        row.contaminated
        for row in collect_sorted_by_id(
            with_leaks(make_documents(spark, texts), items_df)
        )
    ]
    assert np.reshape(flagged, (-1, 3)).mean(axis=0).min() >= 0.95


def test_handles_case_punctuation_short_items_and_long_texts(spark):
    item = "Où est la gare, s'il vous plaît? Tout droit."
    items_df = make_benchmark(
        spark, [item, item.upper(), "forty two", None, "?!"], [7, 3, None, 1, 2]
    )
    uppercase_variant = "«OÙ EST LA GARE» S’IL VOUS PLAÎT — TOUT DROIT"
    texts = [
        uppercase_variant,
        f"{EDGE_CASE_TEXTS[-1]} {item}",
        "it is Forty-Two",
        "forty",
        "two",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(with_leaks(make_documents(spark, texts), items_df))
    actual = [
        (row.n_items, row.item_id, row.start_word) for row in rows if row.contaminated
    ]
    assert actual == [(1, 3, 0), (1, 3, 30_000), (1, None, 2)]


def test_handles_duplicate_rows_null_ids_clashing_columns_and_empty_input(spark):
    leaked_text = random_prose(30, 1)
    clean_text = random_prose(30, 2)
    docs_df = make_documents(
        spark,
        [leaked_text, leaked_text, clean_text, leaked_text, clean_text],
        [1, 1, 1, None, None],
    )
    docs_df = with_clashing_columns(docs_df, "item_id")
    items_df = with_clashing_columns(make_benchmark(spark, [leaked_text]))
    rows = with_leaks(docs_df, items_df).collect()
    assert len(rows) == 5 and all(
        row.n_items == (row.text == leaked_text) for row in rows
    )
    assert clashing_columns_preserved(rows)
    clean_rows = drop_contaminated(docs_df, items_df).collect()
    assert [(row.text, row.item_id) for row in clean_rows] == [(clean_text, "mine")] * 2
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
    assert with_leaks(docs_df.limit(0), items_df).collect() == []
