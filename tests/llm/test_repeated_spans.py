import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areacast.llm import queries, repeated_spans
from areacast.llm.anchors import compute_anchor_runs
from areacast.llm.difference_cover import build_suffix_array
from areacast.llm.repeated_spans import remove_repeated_spans
from areacast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    random_prose,
    with_clashing_columns,
)


def reference_span_removal(texts, width):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + width] for t in encoded for i in range(len(t) - width + 1)
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def assert_matches_reference(spark, texts, width):
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), width)
    )
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == list(reference_span_removal(texts, width))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 9))
def test_suffix_array_sorts_all_suffixes(period, repeats):
    symbols = period * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.from_regex(rb"[ab]{0,40}", fullmatch=True)), st.integers(1, 8))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, n_candidates
):
    text_indices, runs = compute_anchor_runs(texts, 8, n_candidates)
    positions, anchors = [], {}
    for text_index, anchor, start, size, may_repeat in zip(
        text_indices, *runs.values(), strict=True
    ):
        starts = range(start, start + size - 7)
        windows = {texts[text_index][offset : offset + 8] for offset in starts}
        assert len(starts) <= n_candidates and (
            may_repeat or len(windows) == len(starts)
        )
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        positions += [(text_index, offset) for offset in starts]
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 7)
    ]


def test_span_removal_matches_reference_on_sample_corpus(spark, tiny_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus_table(spark, tiny_dir, "documents"))
    ]
    sizes = [len(text.encode()) for text in texts]
    assert collect_sorted_by_id(queries.repeated_passages(spark, tiny_dir)) == [
        (
            i,
            sizes[i],
            sizes[i] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, (spans, kept_bytes) in enumerate(reference_span_removal(texts, 200))
    ]


def test_handles_overlaps_boundaries_and_edge_case_texts(spark):
    passage = random_prose(100, 1)[:200]
    short_passage = random_prose(100, 2)[:199]
    full_text = random_prose(100, 3)[:300]
    texts = [
        f"<{passage}>",
        f"é{passage}é",
        f"è{passage}è",
        f"({short_passage})",
        f"[{short_passage}]",
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        full_text,
        full_text[:150],
        full_text[150:],
        random_prose(80, 4) * 2,
    ]
    assert_matches_reference(
        spark, texts + EDGE_CASE_TEXTS + [EDGE_CASE_TEXTS[-1][30_000:70_000]], 200
    )


@pytest.mark.parametrize("width", [1, 12, 60])
def test_splitting_skewed_buckets_preserves_results(
    spark, in_pieces, monkeypatch, width
):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 4 * width)
    rng = random.Random(width)
    shared_text = random_prose(width // 6 + 1, 1)
    texts = [
        f"{random_prose(12, seed)} {shared_text} {random_prose(12, -seed - 99)}"
        for seed in range(40)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_reference(
        spark, texts + ["na " * count for count in range(30)], width
    )


def test_handles_duplicates_null_ids_clashing_columns_and_empty_input(spark):
    duplicate_text = random_prose(60, 1)
    unique_text = random_prose(60, 2)
    docs_df = make_documents(
        spark,
        [duplicate_text, duplicate_text, unique_text, duplicate_text + "!"],
        [1, 1, 1, None],
    )
    rows = remove_repeated_spans(with_clashing_columns(docs_df, "kept_bytes")).collect()
    assert sorted(row.kept_bytes for row in rows) == [
        b"",
        b"",
        b"!",
        unique_text.encode(),
    ]
    assert clashing_columns_preserved(rows)
    assert remove_repeated_spans(docs_df.limit(0)).collect() == []
