"""Mixing sources to target weights by thresholds on a hash, in SQL functions only.

A source's target is some whole passes over it and a rest. The rest is made up of the rows whose
hash lies below a threshold. A histogram of tokens by hash bucket tells the bucket in which the
threshold lies, and only that bucket is split into a finer histogram, until one hash is left. No
step sorts the rows. All budgets use one hash, so a smaller mix lies wholly inside a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from areacast.llm.tables import (
    disable_broadcast,
    rank_within_groups,
    stored,
    row_struct,
)
from areacast.operators.rows import union_all

HASH_BITS = 60
BUCKET_BITS = 12

# At most this many thresholds are broadcast. More are joined by source and bucket.
BROADCAST_THRESHOLDS = 200_000


def word_count(text: str = "text") -> Column:
    """The runs of anything but ASCII white space, counted without listing them. Null has none."""
    trimmed = btrim(text, lit(" \t\n\v\f\r"))
    marks = regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return coalesce(octet_length(marks), lit(0)).cast("bigint")


def assign_cyclic_weights(rows: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight`` from the repeating cycle, by code point and null last."""
    source = col("source")
    placed = rank_within_groups(
        rows.select(source).distinct(), lit(0), source.isNull(), source
    )
    weight = lit([float(weight) for weight in cycle])[col("position") % len(cycle)]
    return placed.select("row.source", weight.alias("weight"))


def mix_sources(
    rows: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each mix takes each row of ``doc_id``, ``source`` and ``size`` in tokens.

    A budget is a multiple of all sizes, which the sources share by their rows of ``weights``. No
    target exceeds ``max_passes`` times its source's size; the excess goes to the other sources.
    Each source misses its target by at most half the size of the row at its threshold.

    Adds or replaces ``source_size``, and ``targets`` and ``copies`` with an entry per budget. Other
    columns are carried along. Null is a source like any other, and one without a positive weight
    gets nothing. A null or negative size is 0. Rows that are equal in source, id and size, null ids
    included, are taken together as one. No rows give no rows. ``rows`` is read several times, so
    store it first if its sizes are costly.
    """
    if not budgets or min(*budgets, max_passes) < 0:
        raise ValueError(
            "Give at least one budget, and no negative budget or max_passes."
        )
    size = greatest(col("size").cast("bigint"), lit(0))
    draw = xxhash64(lit(seed), col("doc_id").cast("string"), size)
    hashed = rows.drop("source_size", "targets", "copies").select(
        row_struct(),
        _source_key(),
        size.alias("tokens"),
        shiftrightunsigned(draw, 64 - HASH_BITS).alias("hash"),
    )
    hashed = hashed.withColumn("bucket", shiftright("hash", HASH_BITS - BUCKET_BITS))
    histogram = stored(_build_histogram(hashed, "source", "bucket"))
    sources = stored(_aggregate_sources(histogram, weights))
    few = sources.count() * len(budgets) <= BROADCAST_THRESHOLDS

    quotas = _compute_quotas(sources, budgets, max_passes)
    rules = (
        union_all(
            [quotas, *_compute_sampling_thresholds(hashed, histogram, quotas, few)]
        )
        .groupBy("source", "budget")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("source_size", "target", "passes", "below")
            )
        )
        .groupBy("source", "source_size")
        .agg(expr("sort_array(collect_list((budget, target, passes, below))) AS rules"))
    )
    if few:
        ruled = hashed.join(broadcast(rules), "source")
    else:
        per_bucket = histogram.select("source", "bucket").join(
            disable_broadcast(rules), "source"
        )
        ruled = hashed.join(disable_broadcast(per_bucket), ["source", "bucket"])
    copies = (
        "transform(rules, rule -> rule.passes + if(hash < rule.below, 1, 0)) AS copies"
    )
    return ruled.selectExpr("row.*", "source_size", "rules.target AS targets", copies)


def expand_mix(mixed: DataFrame, budget: int = 0) -> DataFrame:
    """The mix for the budget at that place: each row once per time it is taken, as ``epoch``."""
    copies = col("copies")[budget]
    taken = mixed.where(copies > 0).withColumn(
        "epoch", explode(sequence(lit(1), copies))
    )
    return taken.drop("source_size", "targets", "copies")


def _source_key() -> Column:
    """A key of fixed size for a source. Null has one too, so that joins match it."""
    digest = unhex(md5(col("source").cast("string")))
    return coalesce(digest, lit(b"")).alias("source")


def _build_histogram(hashed: DataFrame, *cell: str | Column) -> DataFrame:
    return hashed.groupBy(*cell).agg(
        F.sum("tokens").alias("tokens"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )


def _aggregate_sources(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    weighted = weights.select(_source_key(), col("weight").cast("double"))
    both = union_all([histogram.select("source", "tokens"), weighted]).groupBy("source")
    weight = greatest(F.max("weight"), lit(0.0)).alias("weight")
    return both.agg(F.sum("tokens").alias("source_size"), weight).where(
        "source_size IS NOT NULL"
    )


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Per source and ``budget``: the ``target``, as whole ``passes`` and a ``rest``."""
    weight = col("weight")
    most = col("source_size") * float(max_passes)
    total = sources.agg(F.sum("source_size")).first()[0] or 0

    def reshared(budget: float, rate: float) -> Column:
        """Tokens per unit of weight, once the sources that are full at ``rate`` are set aside."""
        is_full = weight * rate > most
        left = budget * total - F.sum(when(is_full, most).otherwise(0.0))
        return greatest(try_divide(left, F.sum(when(~is_full, weight))), lit(rate))

    before, rates = None, [0.0] * len(budgets)
    while rates != before:
        before = rates
        rates = list(sources.agg(*map(reshared, budgets, rates)).first())
    return (
        sources.select("*", posexplode(lit(rates)).alias("budget", "rate"))
        .withColumn("target", least(weight * col("rate"), most))
        .withColumn("passes", expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .withColumn("rest", expr("target - passes * source_size"))
    )


def _compute_sampling_thresholds(
    hashed: DataFrame, histogram: DataFrame, quotas: DataFrame, few: bool
) -> list[DataFrame]:
    """Per source and budget with a rest, the hash ``below`` which rows are taken once more."""
    rests = quotas.where("rest > 0").select("source", "budget", "rest")
    cells = histogram.join(disable_broadcast(rests), "source")
    found = []
    through = F.sum("tokens").over(
        Window.partitionBy("source", "budget").orderBy("low")
    )
    finer_bits = HASH_BITS - BUCKET_BITS
    while True:
        inside = cells.withColumn("rest", col("rest") - (through - col("tokens")))
        boundaries = stored(inside.where("rest > 0 AND rest <= tokens"))
        nearest = "low + if(2 * rest >= tokens, 1, 0) AS below"
        found.append(
            boundaries.where("low = high").selectExpr("source", "budget", nearest)
        )
        unsettled = boundaries.where("low < high").drop("tokens")
        if unsettled.isEmpty():
            return found
        unsettled = broadcast(unsettled) if few else disable_broadcast(unsettled)
        members = hashed.join(unsettled, ["source", "bucket"]).where(
            "hash BETWEEN low AND high"
        )
        finer_bits = max(finer_bits - BUCKET_BITS, 0)
        finer = shiftright("hash", finer_bits).alias("finer")
        cells = _build_histogram(
            members, "source", "bucket", "budget", "rest", finer
        ).drop("finer")
