"""CLI entry point: ``python -m areacast <targets> --tables <folder> --workspace <folder>``."""

import argparse
import logging
from collections.abc import Sequence

from areacast.cleaning.datasets import Loader
from areacast.forecasts.long_range import HORIZON_YEAR, INPUT_YEARS
from areacast.plans.forecast import OutlookSettings
from areacast.plans.models import EVALUATIONS_TABLE, get_model_status
from areacast.plans.targets import TARGETS, export_csv, run_targets
from areacast.preparation.scenarios import LAST_YEAR
from areacast.runtime import build_session
from areacast.sources.download_files import with_download_files
from areacast.sources.downloads import load_downloaded_tables
from areacast.sources.regions import Regions
from areacast.sources.tables import parquet_tables
from areacast.sources.workspace import Workspace


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "areacast", description="Forecast establishments by area."
    )
    parser.add_argument(
        "targets", nargs="+", choices=TARGETS, help="stages to run, in any order"
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for tables and models"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--tables", help="folder of raw Parquet tables")
    source_group.add_argument("--downloads", help="JSON manifest of raw text files")
    parser.add_argument(
        "--report-files", action="store_true", help="read table download_files"
    )
    parser.add_argument(
        "--regions", help="JSON of years and zip_codes; replaces region_configs"
    )
    parser.add_argument(
        "--last-year", type=int, default=LAST_YEAR, help="last holdout year"
    )
    parser.add_argument(
        "--first-year", type=int, default=INPUT_YEARS[0], help="outlook's start"
    )
    parser.add_argument(
        "--outlook-year", type=int, default=HORIZON_YEAR, help="outlook's end"
    )
    parser.add_argument(
        "--by-region", action="store_true", help="add region and area outlooks"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )
    parser.add_argument(
        "--refit-stale", action="store_true", help="refit models of changed rows"
    )
    parser.add_argument("--csv", help="new folder for CSV copies of the stored outputs")
    args = parser.parse_args(argv)

    load_targets = {"data", "all", "each_region"}.intersection(args.targets)
    if load_targets and not (args.tables or args.downloads):
        parser.error("the data stage needs --tables or --downloads")
    if (load_targets or args.by_region) and not (args.tables or args.regions):
        parser.error("regions must come from --tables or --regions")
    if args.report_files and not args.tables:
        parser.error("--report-files needs --tables")
    if args.outlook_year < args.first_year + len(INPUT_YEARS):
        parser.error("the outlook must end after its three input years")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("areacast").setLevel(logging.INFO)

    spark = build_session()
    workspace = Workspace(spark, args.workspace)
    if args.downloads:
        raw_tables = load_downloaded_tables(workspace, args.downloads)
    else:
        raw_tables = parquet_tables(spark, args.tables)
    if args.report_files:
        raw_tables = with_download_files(raw_tables, workspace)
    regions = Regions.from_json(spark, args.regions) if args.regions else None
    run_targets(
        args.targets,
        Loader(raw_tables, regions),
        workspace,
        last_year=args.last_year,
        outlook=OutlookSettings(args.first_year, args.outlook_year, args.by_region),
        resume=args.resume,
        refit_stale=args.refit_stale,
    )
    if args.csv:
        export_csv(workspace, args.csv)
    if {"models", "all"}.intersection(args.targets) and workspace.has(
        EVALUATIONS_TABLE
    ):
        workspace.read(EVALUATIONS_TABLE).orderBy("model").show(truncate=False)
    if "status" in args.targets and "clean" not in args.targets:
        get_model_status(workspace, args.last_year).show(truncate=False)
