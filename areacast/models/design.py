"""Training data for the regression models, and single-pass aggregations over it."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from areacast.columns import AREA_YEAR, PREDICTORS, TARGET
from areacast.models.least_squares import Factor, merge_factors
from areacast.operators.ordering import with_position
from areacast.operators.rows import create_small_df, drop_null_rows
from areacast.operators.summaries import Batches, as_matrix, merge_by_key, summarize
from areacast.panel.master import lagged_panel, read_master_panel
from areacast.preparation.scenarios import Scenario
from areacast.runtime import checkpoint

# The columns of every factor, in order. Any requested area indicators follow them.
DESIGN_COLUMNS = [TARGET, *PREDICTORS]
INDICATOR_PREFIX = "zip_"
EFFECT_SCHEMA = "zip bigint, effect double"

# Number of contiguous cross-validation blocks, over rows ordered by area and year.
BLOCKS = 5


def select_complete_rows(lagged_df: DataFrame) -> DataFrame:
    """Select ``zip`` and the ``DESIGN_COLUMNS``, dropping rows with a null design column."""
    return drop_null_rows(lagged_df.select("zip", *DESIGN_COLUMNS), DESIGN_COLUMNS)


def build_model_rows(lagged_df: DataFrame) -> DataFrame:
    """Repartition the complete rows by area, sort them by area and year, and checkpoint them."""
    return checkpoint(
        select_complete_rows(lagged_df)
        .repartition("zip")
        .sortWithinPartitions(*AREA_YEAR)
    )


def read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model rows from a directory of raw tables."""
    return build_model_rows(lagged_panel(read_master_panel(spark, data_dir)))


class Areas(NamedTuple):
    """A task's in-memory rows, grouped by area. ``values`` holds the ``DESIGN_COLUMNS``."""

    zips: np.ndarray
    years: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> "Areas":
        return cls(
            *(rows[name].to_numpy() for name in AREA_YEAR),
            as_matrix(rows, DESIGN_COLUMNS),
        )

    def where(self, mask: np.ndarray) -> "Areas":
        return Areas(self.zips[mask], self.years[mask], self.values[mask])

    def means(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each area's ZIP code, row count and column means."""
        starts = np.flatnonzero(np.diff(self.zips, prepend=-1))
        counts = np.diff(starts, append=len(self.zips))
        return (
            self.zips[starts],
            counts,
            np.add.reduceat(self.values, starts) / counts[:, None],
        )

    def with_indicators(self, zips: Sequence[int]) -> np.ndarray:
        """Return the values with a 0/1 indicator column appended for each given area."""
        return np.hstack(
            [self.values, self.zips[:, None] == np.array(zips, dtype=np.int64)]
        )

    def blocks(self, starts: Sequence[tuple[int, int]]) -> np.ndarray:
        """Return each row's block index, given the starting (zip, year) of all blocks but the first."""
        masks = [
            (self.zips > z) | ((self.zips == z) & (self.years >= y)) for z, y in starts
        ]
        return sum(masks, np.zeros(len(self.zips), int))


SummarizeFn = Callable[[Areas], Iterable[tuple[Hashable, Any]]]


class LinearPredictor(Protocol):
    """A linear predictor without area effects, evaluated as a column or on a ``values`` matrix."""

    def shared_part(self) -> Column: ...

    def shared_values(self, values: np.ndarray) -> np.ndarray: ...


def iter_area_chunks(batches: Batches) -> Iterator[Areas]:
    """Yield a partition of ``build_model_rows`` output in chunks that never split an area."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        zips = rows["zip"].to_numpy()
        last_area_start = int(np.argmax(zips == zips[-1]))
        buffered = [rows[last_area_start:]]
        if last_area_start:
            yield Areas.of(rows[:last_area_start])
    yield from map(Areas.of, buffered)


class TrainingSet:
    """Rows from ``build_model_rows``, optionally limited to a scenario's training split.

    Statistics shared between models are computed once and cached.
    """

    def __init__(self, df: DataFrame, scenario: Scenario | None = None):
        self.spark = df.sparkSession
        self.rows = scenario.train(df) if scenario else df

    def summarize(self, summarize_fn: SummarizeFn, merge_fn: Callable) -> dict:
        """Apply ``summarize_fn`` to chunks of whole areas in one pass and merge results by key."""

        def summarize_partition(batches: Batches) -> Iterator[tuple[Hashable, Any]]:
            return (
                entry
                for areas in iter_area_chunks(batches)
                for entry in summarize_fn(areas)
            )

        return summarize(self.rows, summarize_partition, merge_fn)

    def effects(self, area_effects: Iterable[tuple[int, float]]) -> DataFrame:
        """Create a DataFrame from a small collection of (zip, effect) pairs."""
        return create_small_df(self.spark, area_effects, EFFECT_SCHEMA)

    def mean_residuals(self, predictor: LinearPredictor) -> DataFrame:
        """Compute each area's effect as its mean residual under ``predictor``."""
        residual = col(TARGET) - predictor.shared_part()
        return self.rows.groupBy("zip").agg(avg(residual).alias("effect"))

    def factors(
        self, matrices_fn: Callable[[Areas], Iterable[tuple[Hashable, np.ndarray]]]
    ) -> dict[Hashable, Factor]:
        """Compute a factor per key, in one pass, from the rows ``matrices_fn`` yields for whole areas."""

        def factorize(areas: Areas) -> Iterator[tuple[Hashable, Factor]]:
            return (
                (key, Factor.of(rows)) for key, rows in matrices_fn(areas) if len(rows)
            )

        return self.summarize(factorize, Factor.merge)

    def by_year(self, indicators: Sequence[int] = ()) -> dict[int, Factor]:
        """Compute one factor per year, in ascending order."""
        return self._grouped(lambda areas: areas.years, indicators)

    def by_block(self, indicators: Sequence[int] = ()) -> dict[int, Factor]:
        """Compute one factor per cross-validation block."""
        starts = self.block_starts
        return self._grouped(lambda areas: areas.blocks(starts), indicators)

    @cached_property
    def yearly(self) -> dict[int, Factor]:
        return self.by_year()

    @cached_property
    def overall(self) -> Factor | None:
        """The factor of all rows, or None if the training set is empty."""
        return merge_factors(self.yearly.values()) if self.yearly else None

    @property
    def size(self) -> int:
        return self.overall.rows if self.overall else 0

    @cached_property
    def block_starts(self) -> list[tuple[int, int]]:
        """The starting (zip, year) of each block after the first.

        Block sizes differ by at most one row, with the larger blocks first.
        """
        size, remainder = divmod(self.size, BLOCKS)
        return self._keys_at(
            [block * size + min(block, remainder) for block in range(1, BLOCKS)]
        )

    def _keys_at(self, positions: list[int]) -> list[tuple[int, int]]:
        indexed_df = with_position(self.rows.select(*AREA_YEAR), by=[], order=AREA_YEAR)
        keys_df = indexed_df.where(col("position").isin(positions)).select(*AREA_YEAR)
        return sorted(map(tuple, keys_df.collect()))

    def _grouped(
        self, key_fn: Callable[[Areas], np.ndarray], indicators: Sequence[int]
    ) -> dict[int, Factor]:
        def split_by_key(areas: Areas) -> Iterator[tuple[int, np.ndarray]]:
            keys = key_fn(areas)
            values = areas.with_indicators(indicators)
            return ((int(key), values[keys == key]) for key in np.unique(keys))

        return dict(sorted(self.factors(split_by_key).items()))


class LocalTrainingSet(TrainingSet):
    """A task's in-memory training set, ordered by area and year. Area effects are a ``dict``."""

    def __init__(self, areas: Areas):
        self.areas = areas

    def summarize(self, summarize_fn: SummarizeFn, merge_fn: Callable) -> dict:
        return (
            merge_by_key(summarize_fn(self.areas), merge_fn)
            if len(self.areas.zips)
            else {}
        )

    def effects(self, area_effects: Iterable[tuple[int, float]]) -> dict[int, float]:
        return dict(area_effects)

    def mean_residuals(self, predictor: LinearPredictor) -> dict[int, float]:
        zips, _, means = self.areas.means()
        residuals = means[:, 0] - predictor.shared_values(means)
        return dict(zip(zips.tolist(), residuals.tolist(), strict=True))

    def _keys_at(self, positions: list[int]) -> list[tuple[int, int]]:
        return list(
            zip(self.areas.zips[positions], self.areas.years[positions], strict=True)
        )


def leave_one_out(blocks: dict[int, Factor]) -> dict[int, Factor]:
    """Map each held-out block to the merged factor of all other blocks."""
    return {
        holdout: merge_factors(blocks[key] for key in blocks if key != holdout)
        for holdout in blocks
    }


def design_column_names(indicators: Sequence[int]) -> list[str]:
    """Return the column names of a factor with the given area indicators."""
    return [*DESIGN_COLUMNS, *(f"{INDICATOR_PREFIX}{area}" for area in indicators)]


def get_indicator_areas(features: Iterable[str]) -> list[int]:
    """Return the sorted ZIP codes of the area indicators in ``features``."""
    indicator_names = (name for name in features if name.startswith(INDICATOR_PREFIX))
    return sorted(
        {int(name.removeprefix(INDICATOR_PREFIX)) for name in indicator_names}
    )
