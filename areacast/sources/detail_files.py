"""Reader for the large yearly industry detail CSV files, in both the old and new layouts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from areacast.columns import SIZE_BANDS
from areacast.operators.rows import create_small_df, union_all
from areacast.sources.yearly_files import find_yearly_files

NEW_LAYOUT_YEAR = 2017


class Layout(NamedTuple):
    """A file layout: its encoding and the header and column names of the smallest size band."""

    encoding: str
    smallest_band_heading: str
    smallest_band_column: str

    @property
    def headings(self) -> list[str]:
        return ["zip", "naics", "est", self.smallest_band_heading, *SIZE_BANDS[1:]]

    @property
    def columns(self) -> list[str]:
        return ["zip", "naics", "est", self.smallest_band_column, *SIZE_BANDS[1:]]


OLD_LAYOUT = Layout("UTF-8", "n1_4", "n1_4")
NEW_LAYOUT = Layout("ISO-8859-1", "n<5", "n_lt_5")


def get_layout(year: int) -> Layout:
    return OLD_LAYOUT if year < NEW_LAYOUT_YEAR else NEW_LAYOUT


def scan_detail_files(
    spark: SparkSession,
    pattern: str,
    other_columns: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read all files matching a ``find_yearly_files`` pattern into one raw industry detail table.

    Headers must exactly match the year's layout. With ``other_columns``, extra columns are allowed
    and columns are selected by header name. ``multiline`` allows line breaks in quoted fields, but
    prevents Spark from splitting a file across tasks.
    """
    all_columns = ["zip", "naics", "est", "n1_4", "n_lt_5", *SIZE_BANDS[1:]]
    yearly_dfs = [create_small_df(spark, [], f"year int, {_build_schema(all_columns)}")]
    for year, paths in find_yearly_files(spark, pattern).items():
        layout = get_layout(year)
        raw_df = spark.read.csv(
            paths,
            schema=None if other_columns else _build_schema(layout.headings),
            header=True,
            enforceSchema=False,
            encoding=layout.encoding,
            escape='"',
            multiLine=multiline,
            mode="FAILFAST",
        )
        select_exprs = (
            f"{_get_column_type(column)}(`{header}`) AS {column}"
            for header, column in zip(layout.headings, layout.columns, strict=True)
        )
        yearly_dfs.append(raw_df.selectExpr(f"{year} AS year", *select_exprs))
    return union_all(yearly_dfs)


def _get_column_type(column: str) -> str:
    return "bigint" if column == "est" else "string"


def _build_schema(columns: list[str]) -> str:
    return ", ".join(f"`{column}` {_get_column_type(column)}" for column in columns)
