"""Row positions and exact quantiles, computed without shuffling a whole group to one task."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from areacast.operators.rows import create_small_df
from areacast.runtime import checkpoint


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Rows are range-partitioned, sorted and numbered within each partition; only one summary row per
    group and partition is collected. ``by`` must be low-cardinality and non-null. ``order`` must be
    unique within a group, which also lets tied values span several partitions. ``materialize``
    persists the numbered rows, which are read twice.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order).withColumns(index_cols))
    partition_stats = (
        sorted_df.groupBy(*by, "_range").agg(F.min("_number"), count("*")).collect()
    )
    group_sizes, offsets = Counter(), []
    for *group, partition_id, first_id, row_count in sorted(
        partition_stats, key=lambda row: row["_range"]
    ):
        offsets.append(
            (tuple(group), partition_id, group_sizes[tuple(group)] - first_id)
        )
        group_sizes[tuple(group)] += row_count
    key_fields = [
        f"{name} {dtype}" for name, dtype in sorted_df.select(*by, "_range").dtypes
    ]
    offsets_df = create_small_df(
        df.sparkSession,
        (
            (*group, partition_id, offset, group_sizes[group])
            for group, partition_id, offset in offsets
        ),
        ", ".join([*key_fields, "_offset bigint", "group_size bigint"]),
    )
    joined_df = sorted_df.join(broadcast(offsets_df), [*by, "_range"])
    return joined_df.select(
        *df.columns, expr("_number + _offset AS position"), "group_size"
    )


def exact_quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile over ``with_position`` output."""
    weight = f"1 - abs(position - {probability!r}D * (group_size - 1))"
    return expr(f"sum(if({weight} > 0, ({weight}) * `{value_col}`, 0D))")
