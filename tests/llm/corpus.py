"""Small test corpora and helpers. All text is synthetic."""

import random
import string
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from areacast.operators.rows import create_small_df

# Column names that operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row row_id row_hash group position sort_key size first end start spans edits names node root "
    "digest rank kind value anchor item message conversation _range"
).split()


def words(n_words: int, seed: int) -> list[str]:
    """Generate pronounceable words that rarely repeat and compress about as well as prose."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "dlmnrst" for vowel in "aeio"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_prose(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def random_chars(length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(string.printable[:94] + "   ", k=length))


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two\N{NO-BREAK SPACE}words\x1cstill\x00one",
    "Éclair İstanbul STRASSE straße 漢字かな 🙂🙂 e\N{COMBINING ACUTE ACCENT} it's. <|endoftext|>",
    "line\nline\n \n \nline\r\nline",
    "x" * 5000,
    "ab " * 400,
    random_prose(30_000, seed=99),
]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, all set to "mine"."""
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_NAMES, *extra_names)}
    )


def clashing_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
