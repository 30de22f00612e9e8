import zlib

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from areacast.llm.tables import CORPUS_SCHEMAS, read_corpus_table, stored
from areacast.operators.rows import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    random_prose,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_prose(30, 1)

# Synthetic data, including the email address. The spam document has no high-quality duplicate.
TEXTS = [
    random_prose(200, 2),
    replace_words(random_prose(200, 2), 2, seed=1),
    "spam " * 100,
    f"{random_prose(100, 3)} {BENCHMARK_ITEM}",
    f"{random_prose(100, 4)} write to someone@example.com",
    None,
    random_prose(3000, 5),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    records = [
        (doc_id, text, None, "test", len(text or ""))
        for doc_id, text in enumerate(TEXTS)
    ]
    for name, rows in {
        "documents": records + records[:1],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        create_small_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = read_corpus_table(spark, folder, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert ids_by_stage == [[0, 0, 1, 3, 4, 6], [0, 3, 4, 6], [0, 4, 6], [0, 4, 6]]
    assert [row.text == TEXTS[row.doc_id] for row in collect_sorted_by_id(docs_df)] == [
        True,
        False,
        True,
    ]
    assert docs_df.where(length("text") != col("n_chars")).count() == 0

    packed = sorted(corpus_pipeline.run(spark, folder).collect())
    assert packed == sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    )
    assert {row.doc_id for row in packed} == {0, 4, 6}
    assert max(row.offset + row.length for row in packed) == 4096


def test_written_sequences_contain_every_piece_at_its_offset(spark, folder, tmp_path):
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences.parquet")
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        p.length for p in pieces
    )
    output_docs = collect_sorted_by_id(
        read_corpus_table(spark, str(tmp_path), "documents")
    )
    assert [row.doc_id for row in output_docs] == [
        0,
        4,
        6,
    ] and "someone@" not in output_docs[1].text


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 4),
        ("near_duplicates", 11),
        ("decontamination", 14),
        ("personal_data", 14),
        ("packing", 14),
    ],
)
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs_df = make_documents(spark, EDGE_CASE_TEXTS + [random_prose(40, 7)] * 3, ids)
    docs_df = with_clashing_columns(docs_df, "kept", "n_replaced", "n_chars")
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        assert result_df.where("piece = 0").count() == kept
    else:
        assert (result_df.count(), result_df.columns) == (kept, docs_df.columns)
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_cluster_without_secret_does_not_use_example_secret(spark, folder, monkeypatch):
    docs_df = read_corpus_table(spark, folder, "documents").where("doc_id = 4")
    local_text = corpus_pipeline.pseudonymise(spark, docs_df, folder).first().text
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    cluster_text = corpus_pipeline.pseudonymise(spark, docs_df, folder).first().text
    assert cluster_text not in (TEXTS[4], local_text) and len(cluster_text) == len(
        TEXTS[4]
    )
