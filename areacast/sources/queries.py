"""Jobs that read configurations and delivered files from a directory of raw tables.

Output is written to ``workspace``, or to a new scratch workspace if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from areacast.operators.rows import union_all
from areacast.sources import download_files, totals_files
from areacast.sources.regions import Regions
from areacast.sources.tables import read_table
from areacast.sources.workspace import Workspace


def region_scope(
    spark: SparkSession, data_dir: str, json_path: str | None = None
) -> DataFrame:
    """Return the areas and years in scope for loading, with the regions that list each pair.

    If ``json_path`` is given, read the configuration from it instead of ``region_configs``.
    """
    if json_path:
        return Regions.from_json(spark, json_path).scope()
    return Regions.from_table(spark, data_dir).scope()


def read_totals_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the valid lines of all delivered totals files and quarantine the rest."""
    files = read_table(spark, data_dir, "totals_files")
    return totals_files.ingest(files, workspace or Workspace.scratch(spark)).drop(
        "released_at"
    )


def rejected_totals_lines(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return quarantined totals lines and their rejection reasons, to report to the provider."""
    workspace = workspace or Workspace.scratch(spark)
    totals_files.ingest(read_table(spark, data_dir, "totals_files"), workspace)
    return workspace.read(totals_files.QUARANTINE_TABLE)


def read_report_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store and return the valid lines of the four downloaded reports and quarantine the rest."""
    files = read_table(spark, data_dir, "download_files")
    reports = download_files.ingest_reports(
        files, workspace or Workspace.scratch(spark)
    )
    return union_all(
        lines.selectExpr(f"'{name.removesuffix('_report')}' AS report", "*")
        for name, lines in reports.items()
    )


def read_unemployment_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store and return all regions' downloaded unemployment rates, quarantining invalid lines."""
    files = read_table(spark, data_dir, "download_files")
    return download_files.ingest_series(files, workspace or Workspace.scratch(spark))
