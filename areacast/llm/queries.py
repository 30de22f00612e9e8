"""Queries that run each operator with production settings on the corpus tables in a directory."""

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from areacast.llm.chat import rotate_perspectives
from areacast.llm.decontamination import with_leaks
from areacast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from areacast.llm.near_duplicates import find_near_duplicate_groups
from areacast.llm.packing import pack_pieces, assemble_sequences
from areacast.llm.personal_data import replace_personal_data
from areacast.llm.quality_classifier import (
    fit_discriminant,
    with_quality_score,
    with_statistics,
)
from areacast.llm.quality_rules import with_quality_verdict
from areacast.llm.repeated_spans import remove_repeated_spans
from areacast.llm.sharding import assign_shards, shard_id_column
from areacast.llm.tables import read_corpus_table, stored, text_bytes
from areacast.llm.token_counts import read_pieces, with_token_counts
from areacast.llm.token_ids import tokenize_into_pieces

logger = logging.getLogger(__name__)

MIN_GOOD_SCORE = 0.7
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (5, 2, 1)
# In multiples of the corpus size: two mixes for trial runs, and the full mix that contains both.
MIX_BUDGETS = (0.15, 0.5, 1.5)
MAX_PASSES = 2

# Anyone with the secret can verify guesses of the real values, so set your own for real data.
SECRET_CONFIG_KEY = "spark.areacast.surrogate.secret"
EXAMPLE_SECRET = "example secret, for trial runs only"
_RANDOM_SECRET = secrets.token_hex(32)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 25% from training.

    Rows with a null id are also scored, but have no label and a null ``held_out``.
    """
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    featurized = with_statistics(_read_documents(spark, data_dir))
    features = stored(
        featurized.select("doc_id", held_out.alias("held_out"), "statistics")
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_discriminant(
        features.where("NOT held_out").join(labels, "doc_id"), "quality"
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return with_quality_score(features, model).select(
        "doc_id", "held_out", "score", predicted
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match tokens in each document."""
    vocabulary = read_pieces(_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY))
    counts = with_token_counts(_read_documents(spark, data_dir), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, compression ratios and whether it passes the quality rules."""
    return with_quality_verdict(_read_documents(spark, data_dir)).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per conversation and participant."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced by surrogates."""
    return replace_personal_data(
        _read_documents(spark, data_dir), get_surrogate_secret(spark)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the closest matching item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_leaks(_read_documents(spark, data_dir), benchmark).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is duplicated in the corpus, and hash the remainder."""
    n_bytes = length(text_bytes()).cast("bigint")
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_id_column(spark, "doc_id", SHARDS + 1)
    return assign_shards(digests, SHARDS).withColumn("grown_shard", shard_after_resize)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for the weighted mix and each nested smaller mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = stored(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_BUDGETS,
        MAX_PASSES,
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "element_at(targets, -1) AS target",
        "element_at(copies, -1) * size AS taken",
        "source",
        "transform(copies, times -> times * size) AS taken_by_budget",
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, sequences_path: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, returning a checksum in place of each piece's token ids.

    If ``sequences_path`` is given, the packed sequences are written there as a new Parquet table.
    """
    tokenizer_path = _tokenizer_path(tokenizer_dir, TRAINING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if sequences_path is None:
        return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    assemble_sequences(packed).write.parquet(sequences_path)
    return packed.drop("ids")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the configured secret, falling back to the public example only in local mode.

    On a cluster, the fallback is a random secret that lasts for the lifetime of this process.
    """
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    if not spark.sparkContext.master.startswith("local"):
        logger.warning(
            "%s is not set, so surrogates use a random secret and will differ in the next run.",
            SECRET_CONFIG_KEY,
        )
        return _RANDOM_SECRET
    logger.warning(
        "%s is not set, so surrogates use a public example secret.", SECRET_CONFIG_KEY
    )
    return EXAMPLE_SECRET


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
