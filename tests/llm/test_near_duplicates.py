import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from areacast.llm import minhash as sketching
from areacast.llm import near_duplicates, queries
from areacast.llm.components import connected_components
from areacast.llm.minhash import MinHash, symmetric_difference_lower_bound
from areacast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from areacast.llm.tables import read_corpus_table
from areacast.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    replace_words,
    measure_peak_memory,
    random_prose,
    with_clashing_columns,
    words,
)


def shingles(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_clusters(texts):
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            new_root, old_root = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                new_root if root == old_root else root for root in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in enumerate(component_ids)
    ]


def test_corpus_clusters_match_brute_force(spark, tiny_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus_table(spark, tiny_dir, "documents"))
    ]
    assert collect_sorted_by_id(
        queries.near_duplicates(spark, tiny_dir)
    ) == brute_force_clusters(texts)


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, in_pieces, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    chain = [
        " ".join(words(400, 1)[start : start + 104]) for start in range(0, 290, 14)
    ]
    dense_cluster = [
        replace_words(random_prose(150, 2), 1 + seed % 6, seed) for seed in range(150)
    ]
    near_threshold = [
        replace_words(random_prose(150, 3), 3, seed) for seed in range(60)
    ]
    borderline = [
        random_prose(104, 4),
        random_prose(79, 4),
        random_prose(104, 5),
        random_prose(78, 5),
    ]
    templated = [
        f"{random_prose(100, 6)} {random_prose(14 + seed % 9, 100 + seed)}"
        for seed in range(80)
    ]
    texts = chain + dense_cluster + near_threshold + borderline + templated
    texts += ["same"] * 50 + EDGE_CASE_TEXTS * 2
    random.Random(1).shuffle(texts)
    assert collect_sorted_by_id(
        find_near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_templated_pages_are_partitioned_by_rare_shingles_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 24)
    rng = random.Random(3)
    phrases = [random_prose(6, 200 + seed) for seed in range(30)]
    texts = [
        " ".join([random_prose(100, 1), *rng.sample(phrases, rng.randint(4, 6))])
        for _ in range(500)
    ]
    original_unsettled = near_duplicates._unsettled
    work_per_call = []

    def spy_unsettled(members):
        work_per_call.append((remaining := original_unsettled(members)).work)
        return remaining

    monkeypatch.setattr(near_duplicates, "_unsettled", spy_unsettled)
    actual = collect_sorted_by_id(
        find_near_duplicate_groups(make_documents(spark, texts))
    )
    assert (
        actual == brute_force_clusters(texts)
        and 100 < sum(row.kept for row in actual) < 480
    )
    assert work_per_call[1] < work_per_call[0] / 2


@pytest.mark.parametrize("at_once", [16, 1 << 18])
def test_pair_verification_is_exact_for_any_shingle_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(sketching, "_SHINGLES_AT_ONCE", at_once)
    minhash = MinHash()
    texts = [
        *(random_prose(n_words, 1) for n_words in (104, 79, 78)),
        *EDGE_CASE_TEXTS[1:-1],
    ]
    for pair in combinations(texts * 2, 2):
        linked = minhash.are_linked(*(minhash.shingles(text.encode()) for text in pair))
        assert linked == (not brute_force_clusters(pair)[1][-1])


def test_comparing_long_texts_has_bounded_peak_memory():
    minhash = MinHash()
    original = f"{random_prose(43_000, 1)} ".encode() * 20
    variant = original.upper() + b"more"
    linked, peak_bytes = measure_peak_memory(
        lambda: minhash.are_linked(*map(minhash.shingles, (original, variant)))
    )
    assert linked and peak_bytes < 6 * len(original + variant)


def test_handles_duplicate_rows_null_ids_clashing_columns_and_empty_input(spark):
    text_a = random_prose(60, 1)
    text_b = random_prose(60, 2)
    text_c = random_prose(60, 3)
    texts = [text_a, text_a, text_a.upper(), text_b, text_c, None, ""]
    ids = [4, 4, None, 4, None, 8, 9]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, ids), "kept", "component_id"
    )
    groups = sorted(map(tuple, find_near_duplicate_groups(docs_df).collect()), key=str)
    rows_with_ids = [
        (4, 56, 4, True),
        (4, 56, 4, True),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]
    assert groups == [*rows_with_ids, (None, 56, 4, False), (None, 56, None, True)]
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert sorted(map(str, (row.text for row in deduplicated))) == sorted(
        [text_a, text_b, text_c, "None", ""]
    )
    assert clashing_columns_preserved(deduplicated)
    assert find_near_duplicate_groups(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 150])
def test_jaccard_estimates_are_unbiased_and_within_theoretical_error(bits, shared):
    minhash = MinHash(bits=bits)
    similarity = shared / 200
    full_texts = [random_prose(204, seed).encode() for seed in range(300)]
    partial_texts = [
        random_prose(shared + 4, seed if shared else -1).encode() for seed in range(300)
    ]
    left, right = (
        np.array(
            [
                np.frombuffer(s.as_py(), np.uint64)
                for s in minhash.sketch(texts)["signature"]
            ]
        )
        for texts in (full_texts, partial_texts)
    )
    estimates = minhash.estimate(left, right)
    collision_prob = 0.5**bits
    match_prob = similarity + (1 - similarity) * collision_prob
    assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    assert estimates.std() < 1.2 * (match_prob * (1 - match_prob) / 256) ** 0.5 / (
        1 - collision_prob
    )


def test_parity_lower_bound_holds_and_is_tight_for_small_differences():
    minhash = MinHash()
    texts = [
        replace_words(random_prose(230 + seed, 1), seed % 7, seed) for seed in range(60)
    ] + ["one", "two"]
    left, right = np.triu_indices(len(texts))
    shingle_sets = list(map(shingles, texts))
    exact = np.array(
        [
            len(shingle_sets[a] ^ shingle_sets[b])
            for a, b in zip(left, right, strict=True)
        ]
    )
    lower_bounds = symmetric_difference_lower_bound(
        pa.array(minhash.parities([t.encode() for t in texts])), left, right
    )
    assert (lower_bounds <= exact).all()
    assert lower_bounds[right < 60].sum() > 0.95 * exact[right < 60].sum()


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 150)),
    ]
    edges += [(300, 300), (None, 5), edges[0]]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
