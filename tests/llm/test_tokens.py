import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from areacast.llm import blocks, queries, token_ids, word_cache
from areacast.llm.packing import best_fit_decreasing, pack_pieces
from areacast.llm.tables import read_corpus_table
from areacast.llm.token_counts import PieceAutomaton, read_pieces, with_token_counts
from areacast.llm.token_ids import tokenize_into_pieces
from areacast.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    random_chars,
    measure_peak_memory,
    random_prose,
    with_clashing_columns,
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def greedy_count(word, vocab):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                n
                for n in range(min(len(remaining), 130), 0, -1)
                if remaining[:n] in vocab
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.from_regex(rb" ?[abc]{0,4}", fullmatch=True), min_size=4, max_size=25),
    st.from_regex(rb"[abc]{1,12}", fullmatch=True),
)
def test_automaton_count_matches_greedy_reference(vocab, word):
    assert PieceAutomaton(vocab).pieces_in(word) == greedy_count(word, vocab)


def test_token_counts_match_reference_with_real_vocabulary(spark, tiny_dir):
    vocab = set(read_pieces(tokenizer_path(queries.COUNTING_VOCABULARY)))
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus_table(spark, tiny_dir, "documents"))
    ]
    rows = collect_sorted_by_id(queries.token_counts(spark, tiny_dir))
    rows += collect_sorted_by_id(
        with_token_counts(make_documents(spark, EDGE_CASE_TEXTS), vocab)
    )
    for row, text in zip(rows, texts + EDGE_CASE_TEXTS, strict=True):
        counts = [greedy_count(word, vocab) for word in (text or "").encode().split()]
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(counts),
            sum(counts),
            0,
        )


def test_wordpiece_counts_handle_unknown_words_and_edge_cases(spark, tmp_path):
    model = {
        "continuing_subword_prefix": "##",
        "vocab": {"un": 0, "##do": 1, "##ne": 2, "do": 3},
    }
    (tmp_path / "pieces.json").write_text(json.dumps({"model": model}))
    vocab = read_pieces(str(tmp_path / "pieces.json"))
    docs_df = make_documents(
        spark, ["undone do ne", "undone do ne", None], [1, 1, None]
    )
    rows = collect_sorted_by_id(
        with_token_counts(with_clashing_columns(docs_df, "n_tokens"), vocab)
    )
    assert [(r.n_words, r.n_tokens, r.n_unknown) for r in rows] == [(3, 5, 1)] * 2 + [
        (0, 0, 0)
    ]
    assert clashing_columns_preserved(rows)
    assert with_token_counts(docs_df.limit(0), vocab).collect() == []


@pytest.mark.parametrize("by_word", [False, True])
def test_concatenated_pieces_match_tokenizer_ids(spark, by_word):
    path = tokenizer_path(queries.TRAINING_TOKENIZER)
    symbols = "abİΣé'sd.,1 \n\N{EM SPACE}\N{COMBINING TILDE}"
    mixed_text = "".join(random.Random(1).choices(symbols, k=9999))
    tokenizer = Tokenizer.from_file(path)
    texts = [*EDGE_CASE_TEXTS, random_chars(9000, 1), mixed_text, "a " * 63]
    ids_by_doc = defaultdict(list)
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, texts)), path, 64, 1, by_word
    )
    for row in sorted(pieces_df.collect()):
        assert (row.start, len(ids_by_doc[row.doc_id])) == (64 * row.piece, row.start)
        assert 0 < row.length == len(row.ids) // 4 <= 64
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert list(ids_by_doc.values()) == expected


def make_encoder():
    return token_ids._Encoder(
        Path(tokenizer_path(queries.TRAINING_TOKENIZER)).read_text()
    )


def test_full_word_cache_and_small_blocks_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_WORDS", 64)
    monkeypatch.setattr(word_cache, "MAX_IDS", 200)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20)
    encoder, rng = make_encoder(), random.Random(2)
    symbols = [
        *"abZéÉß×÷İΣ漢'sd..,,;!?@[`1\0     \n",
        "<|endoftext|>",
        "\N{COMBINING TILDE}",
    ]
    for _ in range(3000):
        texts = [
            "".join(rng.choices(symbols, k=rng.randrange(60))).encode()
            for _ in range(3)
        ]
        actual, expected = encoder.by_word(texts), encoder.whole(texts)
        assert [ids.tolist() for ids in actual] == [ids.tolist() for ids in expected]


def test_encoding_30mb_text_has_bounded_peak_memory():
    encoder = make_encoder()
    chunk = f"{random_prose(43_000, 1)} ".encode()
    text = chunk * 100
    (ids,), peak_bytes = measure_peak_memory(lambda: encoder.by_word([text]))
    assert np.array_equal(ids, np.tile(encoder.whole([chunk])[0], 100))
    assert len(text) > 30e6 and peak_bytes < 3 * len(text)


def reference_bin_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [i for i, load in enumerate(loads) if load + size <= capacity]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return sorted(loads)


def contiguous_bin_loads(placements):
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)), st.integers(32, 70))
def test_packing_plan_matches_best_fit_reference(histogram, capacity):
    placements = [
        (p.first_sequence + sequence, p.first_offset + slot * p.size, p.size)
        for p in best_fit_decreasing(histogram, capacity)
        for sequence, slot in (
            divmod(n, p.per_sequence) for n in range(p.end - p.first)
        )
    ]
    assert contiguous_bin_loads(placements) == reference_bin_loads(
        Counter(histogram).elements(), capacity
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {size: rng.randrange(1, 10**12 // size) for size in range(1, 4097)}
    plan = list(best_fit_decreasing(histogram, 4096))
    assert sum(p.end - p.first for p in plan) == sum(histogram.values())
    assert len(plan) <= 4096 * 27


def test_packed_sequences_match_reference_checksums_and_bin_loads(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = []
    for doc in collect_sorted_by_id(read_corpus_table(spark, tiny_dir, "documents")):
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc.doc_id, piece, 4096 * piece, len(chunk), zlib.crc32(chunk))
            )
    rows = sorted(queries.packed_sequences(spark, tiny_dir).collect())
    assert [row[:5] for row in rows] == expected
    loads = contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_bin_loads([row.length for row in rows], 4096)


def test_packing_handles_ties_duplicates_nulls_clashing_columns_and_empty_input(
    spark, in_pieces
):
    records = [(7, 0, 3)] * 100 + [
        (None, None, 7),
        (1, 0, 10),
        (2, 0, None),
        (3, 0, 0),
        (4, 0, 11),
    ]
    pieces_df = create_small_df(
        spark, records, "doc_id bigint, piece int, length bigint"
    )
    rows = pack_pieces(
        with_clashing_columns(pieces_df, "offset", "per_sequence"), 10
    ).collect()
    assert sorted(row.doc_id for row in rows if row.sequence_id is None) == [2, 3, 4]
    placements = [
        (r.sequence_id, r.offset, r.length) for r in rows if r.sequence_id is not None
    ]
    assert contiguous_bin_loads(placements) == reference_bin_loads(
        [3] * 100 + [7, 10], 10
    )
    assert clashing_columns_preserved(rows)
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []
