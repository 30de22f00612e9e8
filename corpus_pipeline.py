"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output and processes texts without truncation. All
stages but the last preserve their input columns, regardless of name. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from areacast.llm.decontamination import drop_contaminated
from areacast.llm.near_duplicates import drop_near_duplicates
from areacast.llm.personal_data import replace_personal_data
from areacast.llm.quality_rules import drop_low_quality
from areacast.llm.queries import build_packing_manifest, get_surrogate_secret
from areacast.llm.tables import read_corpus_table, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, incompressible, short, empty or null.

    Rows are evaluated independently, so duplicates get the same result and ids may be null.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Texts without words never match.

    The smallest id is kept (nulls last), with ties broken by text hash. Identical rows count once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null and empty texts are kept.

    Rows are evaluated independently, so duplicates get the same result and ids may be null.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with surrogates and recompute ``n_chars``.

    All rows are kept, and null and empty texts are unchanged. Duplicates get the same replacements.
    """
    pseudonymised_df = replace_personal_data(
        docs, get_surrogate_secret(spark), count_as=None
    )
    return pseudonymised_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text is one EOS token.

    Duplicate rows and null ids get their own positions, and ties in length are broken by id hash.
    Only ``doc_id`` and ``text`` are packed. See ``run`` for ``output``.
    """
    if output is None:
        return build_packing_manifest(docs)
    docs.write.parquet(f"{output}/documents.parquet")
    return build_packing_manifest(docs, sequences_path=f"{output}/sequences.parquet")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Returns the packing manifest. If ``output`` names a directory, the retained documents and
    their token id sequences are written there as new ``documents`` and ``sequences`` tables.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    for _, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return stored(pack(spark, docs, sf_dir, output))
