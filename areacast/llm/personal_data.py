"""Replacing personal data by surrogates, in SQL functions only.

A placeholder such as ``<EMAIL>`` makes text unnatural and merges everybody into one person. Here
each entity gets a keyed stand-in that looks like it. All mentions of an entity get the same one,
different entities get different ones, and no stand-in is itself a real entity of the corpus.

Identifiers are entities across the whole corpus. A name points to a person only within its
document, so that is where names are kept apart. Names are settled first, and an e-mail address
that spells a name is then built from that name's stand-in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from areacast.llm import entities
from areacast.llm.surrogates import (
    interleave_text,
    keyed_seed,
    match_mention_format,
    surrogate,
)
from areacast.llm.tables import (
    ROW_KEY,
    disable_broadcast,
    build_row_bloom_filter,
    row_key,
    stored,
    row_struct,
)
from areacast.operators.rows import union_all

_ENTITY_KEY = ["scope", "value"]
_FORMAT_KEY = ["scope", "format"]
_RETRY_FACTOR = 8
_MAX_ATTEMPTS = 1 << 40

# A format is full once its values have come up this often on average, and all of them were taken.
# A free value is then overlooked once in 500 million times.
_DRAWS_PER_VALUE = 20


def replace_personal_data(
    docs: DataFrame, secret: str, count_as: str | None = "n_replaced"
) -> DataFrame:
    """Rewrite ``text``, and add or replace the column ``count_as`` with the number of mentions.

    It finds e-mail, IP and MAC addresses, phone, card, bank account and social security numbers,
    credentials, and people's names. An IPv6 address written with and without its zeros counts as
    two. The same corpus and ``secret`` always give the same result.

    A text without personal data, null and empty ones included, stays as it is. Texts of any length
    are read whole. Rows with null or repeated ids are treated like all others, and other columns
    are carried along. No rows give no rows.

    The working tables in the shared folder hold the real values; protect them like the corpus.
    """
    if not secret:
        raise ValueError("Surrogates need a secret.")
    mentions = stored(_extract_mentions(docs.select(*row_key(), "text")))
    assigned = mentions.join(
        disable_broadcast(_generate_surrogates(mentions, secret)), _ENTITY_KEY, "left"
    )
    spelled = match_mention_format(col("surrogate"), col("body"), col("kind"))
    replacement = concat("prefix", coalesce(spelled, "body")).alias("replacement")
    edits = stored(
        assigned.groupBy(ROW_KEY).agg(
            sort_array(collect_set(struct("place", replacement))).alias("edits"),
            F.max("names").alias("names"),
            size(collect_set(when(spelled.isNotNull(), col("place")))).alias(
                "replaced"
            ),
        )
    )

    rows = (docs.drop(count_as) if count_as else docs).select(*row_key(), row_struct())
    suspects = build_row_bloom_filter(edits)
    gaps = split("row.text", entities.build_mention_pattern(col("names")))
    rewritten = when(
        col("edits").isNotNull(), interleave_text(gaps, col("edits.replacement"))
    )
    new_row = col("row").withField("text", coalesce(rewritten, "row.text")).alias("row")
    edited = suspects.keep(rows).join(disable_broadcast(edits), ROW_KEY, "left")
    counted = [coalesce("replaced", lit(0)).alias(count_as)] if count_as else []
    both = union_all(
        [suspects.drop(rows).select("row"), edited.select(new_row, "replaced")]
    )
    return both.select("row.*", *counted)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Every match in order, with its entity if it has a kind. A text's first has its ``names``."""
    named = texts.withColumn("names", entities.extract_names(col("text")))
    matches = regexp_extract_all(
        "text", entities.build_mention_pattern(col("names.name")), 0
    )
    found = named.select(
        *ROW_KEY, "names", posexplode(matches).alias("place", "mention")
    )

    mention, kind = col("mention"), col("kind")
    as_name = get(
        F.filter("names", lambda known: upper(known["name"]) == upper(mention)), 0
    )
    in_document = when(col("gender").isNotNull(), _document_key())
    return (
        found.withColumn("gender", as_name.gender)
        .withColumn(
            "kind", coalesce(as_name.kind, entities.classify_identifier(mention))
        )
        .withColumn("prefix", entities.extract_preserved_prefix(mention, kind))
        .withColumn("body", substr(mention, length("prefix") + 1))
        .withColumn(
            "value",
            coalesce(as_name["name"], entities.normalize_identifier(col("body"), kind)),
        )
        .withColumn("scope", coalesce(in_document, kind))
        .withColumn("names", when(col("place") == 0, col("names.name")))
        .drop("mention")
    )


def _document_key() -> Column:
    return concat_ws(":", *ROW_KEY)


def _generate_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """The ``surrogate`` of each entity."""
    real = stored(
        mentions.where("kind IS NOT NULL")
        .select(*_ENTITY_KEY, "kind", "gender")
        .distinct()
    )
    plain = real.withColumn("mailbox_names", lit(None).cast("array<string>"))
    drawn = surrogate()
    if real.where("gender IS NOT NULL").isEmpty():
        return _assign_unique_surrogates(plain, secret, drawn)
    names = _assign_unique_surrogates(plain.where("gender IS NOT NULL"), secret, drawn)
    mailboxes = disable_broadcast(_map_mailbox_names(mentions, names))
    identifiers = stored(
        real.where("gender IS NULL").join(mailboxes, _ENTITY_KEY, "left")
    )
    return names.union(_assign_unique_surrogates(identifiers, secret, drawn))


def _map_mailbox_names(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """For each word of an address's mailbox, the stand-in of the name that it spells, if any."""
    pairs = expr(
        "collect_list((lower(value) AS real, lower(surrogate) AS made_up)) AS people"
    )
    by_document = disable_broadcast(
        names.groupBy(col("scope").alias("document")).agg(pairs)
    )
    words = regexp_extract_all(substring_index("value", "@", 1), lit(r"\p{L}+"), 0)

    def stand_in(word: Column) -> Column:
        return array_min(F.filter("people", lambda name: name.real == word)).made_up

    addresses = mentions.where("kind = 'email'").withColumn("document", _document_key())
    named = addresses.join(by_document, "document").withColumn(
        "own", transform(words, stand_in)
    )
    fullest = expr("max((size(array_compact(own)), own)).own AS mailbox_names")
    return named.groupBy(_ENTITY_KEY).agg(fullest)


def _assign_unique_surrogates(real: DataFrame, secret: str, drawn: Column) -> DataFrame:
    """A ``surrogate`` for each entity that is neither a real value nor another's in its scope.

    Of the entities that draw the same free value the earliest attempt gets it, then the smallest.
    The others draw again, and more often. They leave their format only once it has proved full.

    Each round has a wider ``span`` of attempts, of which only the first ``tries`` are made: later
    ones can't win a value that has come up already. So a round's work follows the format's size.
    """
    first_round = "0L AS attempt", "1L AS span", "1L AS tries"
    waiting = real.selectExpr("*", *first_round, "0 AS growth", "value AS format")
    taken, settled = real.selectExpr("scope", "value AS surrogate"), []

    def still_free(offers: DataFrame) -> DataFrame:
        return offers.join(
            disable_broadcast(taken), ["scope", "surrogate"], "left_anti"
        )

    while True:
        each_try = expr("explode(sequence(attempt, attempt + tries - 1))")
        seeded = waiting.withColumn("attempt", each_try).withColumn(
            "seed", keyed_seed(secret)
        )
        offers = stored(
            seeded.select(*_ENTITY_KEY, "attempt", "format", drawn.alias("surrogate"))
        )
        first_claim = F.min(struct("attempt", "value")).alias("by")
        claims = still_free(offers).groupBy("scope", "surrogate").agg(first_claim)
        earliest = min_by("surrogate", "by.attempt").alias("surrogate")
        settled.append(stored(claims.groupBy("scope", "by.value").agg(earliest)))
        waiting = stored(
            waiting.join(disable_broadcast(settled[-1]), _ENTITY_KEY, "left_anti")
        )
        if waiting.isEmpty():
            return union_all(settled)
        taken = taken.union(settled[-1].select("scope", "surrogate"))
        waiting = stored(
            _plan_retries(
                waiting, _compute_format_coverage(offers, still_free(offers)), drawn
            )
        )


def _compute_format_coverage(offers: DataFrame, free: DataFrame) -> DataFrame:
    """How often each format's values have come up on average, and whether it has proved full."""
    coverage = count("*") / count_distinct("surrogate")
    with_room = disable_broadcast(
        free.select(_FORMAT_KEY).distinct().withColumn("room", lit(True))
    )
    return (
        offers.groupBy(_FORMAT_KEY)
        .agg(coverage.alias("coverage"))
        .join(with_room, _FORMAT_KEY, "left")
        .withColumn("is_full", expr(f"room IS NULL AND coverage >= {_DRAWS_PER_VALUE}"))
    )


def _plan_retries(waiting: DataFrame, formats: DataFrame, drawn: Column) -> DataFrame:
    """Entities share a ``format`` if one fixed seed gives them the same stand-in."""
    enough = f"least(tries, ceil(tries * {_DRAWS_PER_VALUE} / coverage))"
    steps = {
        "attempt": expr("attempt + span"),
        "span": expr(f"least({_RETRY_FACTOR} * if(is_full, 1, span), {_MAX_ATTEMPTS})"),
        "tries": expr(f"{_RETRY_FACTOR} * if(is_full, 1, {enough})"),
        "growth": expr("growth + if(is_full, 1, 0)"),
        "seed": lit(""),
    }
    moved = waiting.join(
        disable_broadcast(stored(formats)), _FORMAT_KEY, "left"
    ).withColumns(steps)
    return moved.withColumn("format", drawn).select(waiting.columns)
