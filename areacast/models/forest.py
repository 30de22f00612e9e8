"""A histogram-based random forest, trained level by level and stored as a table of splits.

Spark ML's forest collects every node on the driver, which rules out deep trees on large datasets.
Here each row is binned and stored once for all trees, and stays in its partition. At each level,
tasks compute partial histograms per node and Spark merges them; see ``levels``.

The rows of a small node are instead shuffled to a single task, once, and split locally by the same
rule. Shuffle volume therefore scales with the number of nodes. This only affects the execution
plan: the splits are identical for any ``gathered_draws``, partitioning and batch size.

Large nodes form the *tree top*, and small nodes form its *branches*. Branches are trained in waves
of a few trees, and each wave's shuffle data is released before the next wave starts.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from areacast.columns import AREA_YEAR, TARGET
from areacast.models import levels, trial_votes
from areacast.models.binning import BinScale, bin_matrix, bin_features, fit_scales
from areacast.models.branches import (
    LABEL_SCHEMA,
    LABELS,
    ROUTING_COLUMNS,
    is_top_split,
    pack_branches,
)
from areacast.models.design import INDICATOR_PREFIX
from areacast.models.splits import SPLIT_SCHEMA
from areacast.models.trees import (
    AREA,
    SPLIT_SORT_KEYS,
    NO_AREA,
    ForestSettings,
    group_by_tree,
    mean_votes,
)
from areacast.operators.rows import create_small_df, union_all
from areacast.operators.summaries import FAN_IN, Batches, ship_package
from areacast.operators.working_tables import (
    Materializer,
    lasting_table,
    working_tables,
)
from areacast.runtime import checkpoint

# Maximum number of splits per broadcast (about 60 MB).
BROADCAST_SPLITS = 1_000_000

# Target number of rows and samples shuffled per wave, subject to a minimum of ``WAVE_TREES`` trees.
WAVE_SAMPLES = 20_000_000
WAVE_TREES = 5

DEFAULT_FOREST = ForestSettings()

_NODE = ["tree", "node"]
_ROWS_PER_TASK = 2_000_000
_SAMPLES_PER_TASK = 500_000


@dataclass(frozen=True)
class Forest:
    """A fitted forest: feature bins, a ``SPLIT_SCHEMA`` row per split, and the indicator areas."""

    settings: ForestSettings
    scales: list[BinScale]
    splits: DataFrame
    areas: DataFrame | None = None

    def predict(self, rows: DataFrame, anonymous: bool = False) -> DataFrame:
        """Return ``zip``, ``year``, ``est_true`` and ``est_pred`` (tree mean) for each model row.

        ``anonymous`` sets all area indicators to 0, as for an area not seen in training.
        """
        predictions_df = self.predict_as(rows, [self.settings], anonymous)
        return predictions_df.selectExpr(*LABELS, "means[0] AS est_pred")

    def predict_as(
        self,
        rows: DataFrame,
        smaller: Sequence[ForestSettings],
        anonymous: bool = False,
    ) -> DataFrame:
        """Predict ``means`` with the forest truncated to each setting's tree count and depth."""
        return self._means(rows, smaller, _area_column(self.settings, anonymous))

    def out_of_bag(
        self, train_df: DataFrame, smaller: Sequence[ForestSettings]
    ) -> DataFrame:
        """Like ``predict_as``, using only out-of-bag trees; null if every tree sampled the row."""
        return self._means(
            train_df,
            smaller,
            _area_column(self.settings),
            bootstrap_seed(self.settings),
        )

    def importances(self) -> DataFrame:
        """Return the mean and std of each feature's gain share across trees, highest mean first."""
        names = [scale.feature for scale in self.scales]
        splits_df = self.splits.where("gain > 0")
        gain_by_tree = dict(splits_df.groupBy("tree").sum("gain").collect())
        tree_gains = lit(
            [gain_by_tree.get(tree, 0.0) for tree in range(self.settings.trees)]
        )
        indicator = when(col("feature") == AREA, _indicator_name("last_left"))
        feature = coalesce(indicator, get(lit(names), col("feature").cast("int")))
        shares_df = splits_df.groupBy("tree", feature.alias("feature")).agg(
            (F.sum("gain") / tree_gains[col("tree").cast("int")]).alias("share")
        )
        feature_dfs = [
            create_small_df(splits_df.sparkSession, zip(names), "feature string")
        ]
        if self.areas is not None:
            feature_dfs.append(
                self.areas.select(_indicator_name("zip").alias("feature"))
            )
        # Trees that don't use a feature contribute a share of 0.
        usage_rate = f"(count(share) / {max(len(gain_by_tree), 1)})"
        variance = (
            f"{usage_rate} * (var_pop(share) + (1 - {usage_rate}) * pow(avg(share), 2))"
        )
        return (
            union_all([shares_df, *feature_dfs])
            .groupBy("feature")
            .agg(
                expr(f"{usage_rate} * avg(share) AS importance"),
                expr(f"sqrt({variance}) spread"),
            )
            .fillna(0.0)
            .orderBy(desc("importance"), "feature")
        )

    def to_saved(self) -> tuple[DataFrame, dict]:
        model_df = (
            self.splits if self.areas is None else union_all([self.splits, self.areas])
        )
        return model_df, {"settings": asdict(self.settings), "scales": self.scales}

    @classmethod
    def from_saved(cls, model_df: DataFrame, attributes: dict) -> "Forest":
        scales = [BinScale(*scale) for scale in attributes["scales"]]
        forest = cls(ForestSettings(**attributes["settings"]), scales, model_df)
        if not forest.settings.area_indicators:
            return forest
        areas_df = model_df.where("zip IS NOT NULL").select("zip")
        return replace(
            forest, splits=model_df.where("zip IS NULL").drop("zip"), areas=areas_df
        )

    def _means(
        self, rows: DataFrame, smaller: Sequence[ForestSettings], *details: Column
    ) -> DataFrame:
        inputs = _prepare_scoring_rows(rows, self.scales, *details)
        ship_package(rows.sparkSession)
        predict_fn = (
            _predict_broadcast
            if self.splits.count() <= BROADCAST_SPLITS
            else _predict_by_branch
        )
        return predict_fn(inputs, self.splits, smaller)


def fit_forest(
    rows: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> Forest | None:
    """Fit a forest on model rows, or return None if the input is empty."""
    with working_tables(rows.sparkSession) as materialize:
        tree_top = _fit_tree_top(rows, settings, materialize)
        return _finished(tree_top) if tree_top else None


def fit_and_predict(
    train: DataFrame,
    rows: DataFrame,
    grid: Sequence[ForestSettings],
    out_of_bag: bool = False,
) -> DataFrame | None:
    """Run ``fit_forest`` with the grid's last settings, then ``predict_as``, discarding the forest.

    A deep forest is many times larger than its training data, so large forests predict during
    training. With ``out_of_bag``, each row appears a second time with the ``Forest.out_of_bag``
    means, flagged by the ``out_of_bag`` column. Returns None if there are no training rows.
    """
    with working_tables(rows.sparkSession) as materialize:
        tree_top = _fit_tree_top(train, grid[-1], materialize)
        if tree_top is None:
            return None
        if tree_top.size <= BROADCAST_SPLITS < tree_top.small_draws:
            return _grow_and_predict(tree_top, rows, grid, out_of_bag, materialize)
        forest = _finished(tree_top)
    predict_fns = {False: forest.predict_as} | (
        {True: forest.out_of_bag} if out_of_bag else {}
    )
    return union_all(
        predict_fns[oob](rows, grid).withColumn("out_of_bag", lit(oob))
        for oob in predict_fns
    )


def bootstrap_seed(settings: ForestSettings) -> Column:
    """Return the ``seed`` column that determines each row's bootstrap draws in every tree."""
    return xxhash64(xxhash64(*AREA_YEAR, lit(settings.seed))).alias("seed")


@dataclass(frozen=True)
class _Rows:
    """Checkpointed training rows and the pending splits (``made``) that tasks apply on read."""

    stored: DataFrame
    settings: ForestSettings
    made: pa.Table = field(default_factory=lambda: pa.table({"tree": [], "node": []}))

    def map(self, func: Callable[..., Batches], schema: str) -> DataFrame:
        settings = self.settings
        splits_bc = self.stored.sparkSession.sparkContext.broadcast(self.made)
        return self.stored.mapInArrow(
            lambda batches: func(settings, splits_bc.value, batches), schema
        )

    def after(self, splits: DataFrame, count: int) -> "_Rows":
        """Add a level's splits, checkpointing node assignments to stay within the broadcast cap."""
        rows = self
        num_chunks = math.ceil(count / BROADCAST_SPLITS)
        splits = splits.drop("gain", "left_mean", "right_mean", "cells")
        for chunk_id in range(num_chunks):
            chunk = splits.where(
                f"pmod(hash(tree, node), {num_chunks}) = {chunk_id}"
            ).toArrow()
            if len(rows.made) + len(chunk) > BROADCAST_SPLITS:
                assigned_df = checkpoint(
                    rows.map(levels.placed_rows, levels.ASSIGNED_ROW_SCHEMA)
                )
                rows = _Rows(assigned_df, self.settings)
            pending_splits = (
                pa.concat_tables([rows.made, chunk]) if len(rows.made) else chunk
            )
            rows = replace(rows, made=pending_splits.sort_by(SPLIT_SORT_KEYS))
        return rows


class _TreeTop(NamedTuple):
    """Large-node splits, their count, and the total bootstrap draws in the small nodes below."""

    scales: list[BinScale]
    areas: DataFrame | None
    rows: _Rows
    splits: DataFrame
    size: int
    small_draws: int


def _fit_tree_top(
    rows: DataFrame, settings: ForestSettings, materialize: Materializer
) -> _TreeTop | None:
    scales = fit_scales(rows)
    if not scales:
        return None
    ship_package(rows.sparkSession)
    binned_df = rows.select(
        "zip", bootstrap_seed(settings), TARGET, bin_features(scales)
    )
    if settings.area_indicators:
        binned_df = binned_df.repartition("zip").sortWithinPartitions("zip")
    binned_df = checkpoint(binned_df)
    areas_df = binned_df.select("zip").distinct() if settings.area_indicators else None
    return _TreeTop(
        scales, areas_df, *_split_large_nodes(_Rows(binned_df, settings), materialize)
    )


def _split_large_nodes(
    rows: _Rows, materialize: Materializer
) -> tuple[_Rows, DataFrame, int, int]:
    """Split the large nodes, level by level."""
    settings = rows.settings
    cores = rows.stored.sparkSession.sparkContext.defaultParallelism
    has_large_child = f"greatest(left_draws, right_draws) > {settings.gathered_draws}"
    small_draw_exprs = (
        f"if({c} > {settings.gathered_draws}, 0, {c})"
        for c in ("left_draws", "right_draws")
    )
    agg_exprs = (
        "sum(left_draws + right_draws)",
        f"sum({' + '.join(small_draw_exprs)})",
        f"any({has_large_child})",
    )

    level_dfs = []
    parents = []
    total_splits = 0
    small_draws = 0
    for depth in range(1, settings.max_depth + 1):
        level_df = materialize(_split_level(rows, depth, parents))
        level_dfs.append(level_df.drop("cells"))
        splits_df = level_df.where("gain > 0")
        num_splits, draws, new_small_draws, has_next_level = splits_df.selectExpr(
            "count(*)", *agg_exprs
        ).first()
        total_splits += num_splits
        if not num_splits or depth == settings.max_depth:
            break
        if depth == 1:
            num_partitions = max(math.ceil(draws / num_splits / _ROWS_PER_TASK), cores)
            rows = replace(rows, stored=rows.stored.coalesce(num_partitions))
        rows = rows.after(splits_df, num_splits)
        small_draws = small_draws + new_small_draws
        if not has_next_level:
            break
        parents = [
            splits_df.where(has_large_child).selectExpr(
                *_NODE, "cells", "node AS family"
            )
        ]
    return (
        rows,
        union_all(level_dfs).where("gain > 0 OR node = 1"),
        total_splits,
        small_draws,
    )


def _split_level(rows: _Rows, depth: int, parents: Sequence[DataFrame]) -> DataFrame:
    """Find each large node's split, using a salted two-stage merge if there are many partitions."""
    partials_df = rows.map(partial(levels.level_parts, depth), levels.PART_SCHEMA)
    if (num_partitions := rows.stored.rdd.getNumPartitions()) > FAN_IN:
        salted_df = partials_df.withColumn(
            "salt", spark_partition_id() % math.isqrt(num_partitions)
        )
        sorted_df = salted_df.repartition(*_NODE, "salt").sortWithinPartitions(_NODE)
        partials_df = sorted_df.mapInArrow(levels.merged_parts, levels.PART_SCHEMA)
    families_df = union_all(
        [partials_df.withColumn("family", expr("node DIV 2")), *parents]
    )
    sorted_df = families_df.repartition("tree", "family").sortWithinPartitions(
        "tree", "family", "node"
    )
    return sorted_df.mapInArrow(
        partial(levels.level_splits, rows.settings), levels.LEVEL_SCHEMA
    )


def _finished(tree_top: _TreeTop) -> Forest:
    settings, branch_dfs = tree_top.rows.settings, []
    for trees, num_partitions in _plan_waves(
        tree_top.splits.sparkSession, settings.trees, tree_top.small_draws
    ):
        nodes_df = _partition_round_robin(
            _small_nodes(tree_top.rows, trees), num_partitions
        ).sortWithinPartitions(_NODE)
        grow_subtrees = partial(levels.finished_subtrees, settings)
        branch_dfs.append(nodes_df.mapInArrow(grow_subtrees, SPLIT_SCHEMA))
    split_dfs = union_all([tree_top.splits, *branch_dfs[:1]]), *branch_dfs[1:]
    return Forest(
        settings,
        tree_top.scales,
        union_all(map(lasting_table, split_dfs)),
        tree_top.areas,
    )


def _grow_and_predict(
    tree_top: _TreeTop,
    rows: DataFrame,
    grid: Sequence[ForestSettings],
    out_of_bag: bool,
    materialize: Materializer,
) -> DataFrame:
    settings = tree_top.rows.settings
    seed_cols = [bootstrap_seed(settings)] if out_of_bag else []
    branches = _Branches(
        tree_top.small_draws,
        lambda trees, _: _small_nodes(tree_top.rows, trees).withColumnRenamed(
            "samples", "branch"
        ),
        partial(trial_votes.growing_ballots, settings),
    )
    inputs = _prepare_scoring_rows(
        rows, tree_top.scales, _area_column(settings), *seed_cols
    )
    return _predict_in_waves(
        inputs, tree_top.splits, branches, grid, {False, out_of_bag}, materialize
    )


class _Branches(NamedTuple):
    """The sample or split count below a tree top, and functions to pack and score its branches."""

    size: int
    packed: Callable[[Sequence[int], Broadcast], DataFrame]
    ballots: Callable[[Sequence[int], Batches], Batches]


def _predict_in_waves(
    inputs: DataFrame,
    top_splits_df: DataFrame,
    branches: _Branches,
    grid: Sequence[ForestSettings],
    out_of_bag: set[bool],
    materialize: Materializer,
) -> DataFrame:
    """Return the ``LABELS`` and ``means`` of every row, once for each value of ``out_of_bag``."""
    spark = inputs.sparkSession
    tree_counts = sorted({s.trees for s in grid})
    depths = sorted({s.max_depth for s in grid})
    scoring_df = materialize(inputs.withColumn("row", monotonically_increasing_id()))
    top_splits = (
        top_splits_df.select(ROUTING_COLUMNS).toArrow().sort_by(SPLIT_SORT_KEYS)
    )

    def aggregate_votes(trees: Sequence[int], num_partitions: int) -> DataFrame:
        splits_bc = spark.sparkContext.broadcast(
            top_splits.filter(np.isin(top_splits["tree"], trees))
        )
        routed_df = scoring_df.mapInArrow(
            lambda batches: trial_votes.route_to_branches(
                trees, depths, splits_bc.value, batches
            ),
            trial_votes.ROUTED_ROWS_SCHEMA,
        )
        votes_df = (
            _partition_round_robin(
                union_all([branches.packed(trees, splits_bc), routed_df]),
                num_partitions,
            )
            .sortWithinPartitions(*_NODE, col("branch").isNull())
            .mapInArrow(
                partial(branches.ballots, depths), trial_votes.VOTE_BLOCK_SCHEMA
            )
        )
        blocks_df = votes_df.repartition(num_partitions, "block").sortWithinPartitions(
            "block"
        )
        schema = trial_votes.vote_totals_schema(depths)
        return materialize(
            blocks_df.mapInArrow(
                partial(trial_votes.tallies, tree_counts, depths), schema
            )
        )

    def build_means_struct(oob: bool) -> Column:
        sum_expr = "sum({0}) FILTER (WHERE trees <= {1} AND NOT (drawn AND {2}))".format
        mean_exprs = (
            f"{sum_expr(f'sum_{s.max_depth}', s.trees, oob)} / {sum_expr('voters', s.trees, oob)}"
            for s in grid
        )
        return expr(f"(array({', '.join(mean_exprs)}) AS means, {oob} AS out_of_bag)")

    waves = _plan_waves(
        spark,
        tree_counts[-1],
        max(branches.size + scoring_df.count() * tree_counts[-1], 1),
    )
    vote_totals_df = union_all(
        [scoring_df.select("row", *LABELS), *(aggregate_votes(*wave) for wave in waves)]
    )
    label_aggs = (F.max(name).alias(name) for name in LABELS)
    means_structs = array(*map(build_means_struct, out_of_bag))
    predictions_df = (
        vote_totals_df.repartition("row")
        .groupBy("row")
        .agg(*label_aggs, means_structs.alias("ways"))
    )
    return lasting_table(predictions_df.select(*LABELS, inline("ways")))


def _plan_waves(
    spark: SparkSession, trees: int, samples: int
) -> list[tuple[Sequence[int], int]]:
    """Return the tree IDs and partition count of each wave.

    Both are sized by sample count, because samples are small in bytes but expensive to process.
    """
    if not samples:
        return []
    cores = spark.sparkContext.defaultParallelism
    trees_per_wave = max(
        math.ceil(trees / math.ceil(samples / WAVE_SAMPLES)), WAVE_TREES
    )
    return [
        (
            wave,
            cores
            * math.ceil(samples * len(wave) / (trees * cores * _SAMPLES_PER_TASK)),
        )
        for wave in batched(range(trees), trees_per_wave)
    ]


def _small_nodes(rows: _Rows, trees: Sequence[int]) -> DataFrame:
    return rows.map(
        partial(levels.small_nodes, trees), "tree bigint, node bigint, samples binary"
    )


def _partition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition nodes round-robin by tree to avoid skew; a node's size is similar in every tree."""
    return df.repartitionById(
        num_partitions, expr(f"int(pmod(hash(node) + tree, {num_partitions}))")
    )


def _area_column(settings: ForestSettings, anonymous: bool = False) -> Column:
    use_indicators = settings.area_indicators and not anonymous
    return expr(f"bigint({'zip' if use_indicators else NO_AREA}) AS area")


def _prepare_scoring_rows(
    rows: DataFrame, scales: list[BinScale], *details: Column
) -> DataFrame:
    return rows.select(
        *AREA_YEAR, col(TARGET).alias("est_true"), bin_features(scales), *details
    )


def _indicator_name(area_col: str) -> Column:
    return concat(lit(INDICATOR_PREFIX), area_col)


def _predict_broadcast(
    inputs: DataFrame, splits: DataFrame, smaller: Sequence[ForestSettings]
) -> DataFrame:
    sorted_splits = splits.select(ROUTING_COLUMNS).toArrow().sort_by(SPLIT_SORT_KEYS)
    splits_bc = inputs.sparkSession.sparkContext.broadcast(sorted_splits)

    def predict_batches(batches: Batches) -> Batches:
        trees = group_by_tree(splits_bc.value)
        for batch in batches:
            bins = bin_matrix(batch["bins"])
            areas = batch["area"].to_numpy()
            seeds = batch["seed"].to_numpy() if "seed" in batch.schema.names else None
            means = pa.array(mean_votes(trees, bins, areas, smaller, seeds).ravel())
            row_means = pa.ListArray.from_arrays(
                np.arange(0, len(means) + 1, len(smaller)), means
            )
            yield batch.select(LABELS).append_column("means", row_means)

    return inputs.mapInArrow(predict_batches, f"{LABEL_SCHEMA}, means array<double>")


def _predict_by_branch(
    inputs: DataFrame, splits: DataFrame, smaller: Sequence[ForestSettings]
) -> DataFrame:
    max_trees = max(s.trees for s in smaller)
    max_depth = max(s.max_depth for s in smaller)
    pruned_df = splits.where(f"tree < {max_trees} AND node < {1 << max_depth}")
    is_top = is_top_split(pruned_df, BROADCAST_SPLITS, smaller[-1].gathered_draws)

    def pack_wave(wave: Sequence[int], top_splits_bc: Broadcast) -> DataFrame:
        return pack_branches(
            pruned_df.where(~is_top & col("tree").isin(*wave)), top_splits_bc
        )

    branches = _Branches(pruned_df.count(), pack_wave, trial_votes.stored_ballots)
    top_splits_df = pruned_df.where(is_top)
    out_of_bag = {"seed" in inputs.columns}
    with working_tables(inputs.sparkSession) as materialize:
        predictions_df = _predict_in_waves(
            inputs, top_splits_df, branches, smaller, out_of_bag, materialize
        )
    return predictions_df.drop("out_of_bag")
