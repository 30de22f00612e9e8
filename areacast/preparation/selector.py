"""Column selection by name pattern, standalone or as a Spark ML pipeline stage."""

import re
from collections.abc import Iterable, Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


def match_names(patterns: Sequence[str], names: Iterable[str]) -> list[str]:
    """Return the names containing a match for any regex in ``patterns``, in input order."""
    return [
        name for name in names if any(re.search(pattern, name) for pattern in patterns)
    ]


class ColumnSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Selects columns using ``match_names``. ``patterns`` can be tuned with a parameter grid."""

    patterns = Param(
        Params._dummy(),
        "patterns",
        "regular expressions for names",
        TypeConverters.toListString,
    )

    def __init__(self, patterns: Sequence[str] = ()):
        super().__init__()
        self.set(self.patterns, list(patterns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        selected_columns = match_names(
            self.getOrDefault(self.patterns), dataset.columns
        )
        return dataset.drop(*set(dataset.columns).difference(selected_columns))
