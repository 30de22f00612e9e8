"""The data stage: clean the raw sources and store them as processed tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from areacast.cleaning.datasets import DATASETS, Loader, processed_table, store_dataset
from areacast.operators.rows import union_all
from areacast.runtime import run_concurrently
from areacast.sources.workspace import Workspace


def run_data(
    loader: Loader, workspace: Workspace, names: Iterable[str] = DATASETS
) -> None:
    """Overwrite the processed tables listed in ``names`` (all seven by default)."""
    run_concurrently(
        workspace.spark,
        partial(store_dataset, loader, workspace, for_joins=True),
        names,
    )


def compute_dataset_totals(workspace: Workspace) -> DataFrame:
    """Compute control totals per stored table and year: the row count and the sum of one measure."""
    measures_df = union_all(
        workspace.read(processed_table(name)).selectExpr(
            f"'{name}' AS dataset", "year", f"double({dataset.measure}) AS measure"
        )
        for name, dataset in DATASETS.items()
    )
    return measures_df.groupBy("dataset", "year").agg(
        count("*").alias("row_count"), F.sum("measure").alias("measure_sum")
    )
