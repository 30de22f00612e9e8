import zlib

import numpy as np

from areacast.llm import queries
from areacast.llm.sharding import (
    assign_shards,
    jump_hash,
    get_rows_to_move,
    write_shards,
)
from areacast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import to_sorted_pandas


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_vectorised_jump_hash_matches_scalar_reference():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    for n_shards in (1, 2, 40, 2**31 - 1):
        assert jump_hash(keys, n_shards).tolist() == [
            reference_jump_hash(k, n_shards) for k in keys.tolist()
        ]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = get_rows_to_move(spark.range(41_000), 40, 41, key="id").toPandas()
    assert set(moved_rows.new_shard) == {40}
    assert set(moved_rows.shard) == set(range(40))
    assert 880 < len(moved_rows) < 1120


def test_documents_get_contiguous_slots_within_each_shard(spark, small_dir, in_pieces):
    shards = to_sorted_pandas(queries.document_shards(spark, small_dir), "doc_id")
    texts = [
        row.text.encode()
        for row in collect_sorted_by_id(
            read_corpus_table(spark, small_dir, "documents")
        )
    ]
    assert list(shards["size"]) == [len(text) + 16 for text in texts]
    assert list(shards.text_crc32) == [zlib.crc32(text) for text in texts]
    assert set(shards.shard) == set(range(40))
    assert ((shards.grown_shard == shards.shard) | (shards.grown_shard == 40)).all()
    for _, slots in shards.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_handles_hot_and_null_keys_clashing_columns_and_empty_input(spark, in_pieces):
    ids = [5] * 60 + [None] * len(EDGE_CASE_TEXTS)
    docs_df = with_clashing_columns(
        make_documents(spark, ["same"] * 60 + EDGE_CASE_TEXTS, ids), "shard", "slot"
    )
    rows = assign_shards(docs_df, 1000).collect()
    assert len({(row.doc_id, row.shard) for row in rows}) == 2
    assert sorted(row.slot for row in rows if row.doc_id == 5) == list(range(60))
    assert clashing_columns_preserved(rows)
    assert assign_shards(docs_df.limit(0), 3).collect() == []


def test_written_shards_match_assignment_regardless_of_key_type(spark, tmp_path):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    write_shards(
        docs_df.selectExpr("int(doc_id) AS doc_id", "text"), f"{tmp_path}/shards", 4
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "shard", "slot"
    )
    assert collect_sorted_by_id(written_df) == collect_sorted_by_id(
        assign_shards(docs_df, 4)
    )
