"""Tests for reading configuration and text files. All files written here are synthetic."""

import csv
import json
import re

import pyarrow.parquet as pq
import pytest

from areacast.cleaning.datasets import (
    DATASETS,
    DETAIL_QUARANTINE,
    Loader,
    store_dataset,
)
from areacast.cleaning.reports import AGE_BANDS, HOUSEHOLDS_LABEL, NEW_AGE_PREFIX
from areacast.columns import SIZE_BANDS
from areacast.sources import queries, totals_files
from areacast.sources.detail_files import scan_detail_files
from areacast.sources.downloads import load_downloaded_tables
from areacast.sources.regions import Regions
from areacast.sources.yearly_files import find_yearly_files
from tests import brute_force
from tests.support import assert_same_rows


def write_csv(path, rows, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(rows)


def test_totals_reader_matches_reference_parser(spark, awkward_dir):
    valid_rows, rejected_keys = [], []
    for file in pq.read_table(f"{awkward_dir}/totals_files.parquet").to_pylist():
        year, lines = brute_force.parse_totals_file(file)
        for line_number, fields in lines.items():
            key = (file["file_id"], line_number, year)
            if fields:
                valid_rows.append((*key, *map(fields.get, totals_files.FIELDS)))
            else:
                rejected_keys.append(key)

    assert_same_rows(queries.read_totals_files(spark, awkward_dir), valid_rows)
    rejected_rows = queries.rejected_totals_lines(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in rejected_rows], rejected_keys)
    reasons = {row.line: row.reason for row in rejected_rows}
    assert reasons['9,stray"quote,,,,,,,1,,,'] == "stray or unclosed quote"
    assert reasons["9,too,few"] == "wrong number of fields"
    assert reasons[" 9,,,,,,,,1,,,"] == "unreadable zip"
    assert reasons["9,,,n/a,,,,,1,,,"] == "unreadable emp"
    assert reasons["7,x"] == "unreadable heading line"


def test_json_object_loads_as_single_region(spark, tmp_path):
    path = tmp_path / "config.json"
    path.write_text(json.dumps({"years": [2012, 2013], "zip_codes": [5, 5]}, indent=2))
    assert_same_rows(
        Regions.from_json(spark, path).scope(), [(5, 2012, 1, [1]), (5, 2013, 1, [1])]
    )


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ({"years": [2012]}, "zip_codes"),
        ([{"years": [], "zip_codes": []}] * 2, "region_id"),
    ],
)
def test_json_config_with_missing_fields_is_rejected(
    spark, tmp_path, document, complaint
):
    (tmp_path / "config.json").write_text(json.dumps(document))
    with pytest.raises(ValueError, match=complaint):
        Regions.from_json(spark, tmp_path / "config.json")


def test_only_rows_with_unparseable_bands_are_quarantined(
    spark, awkward_dir, workspace
):
    store_dataset(Loader.from_tables(spark, awkward_dir), workspace, "industry_detail")
    quarantined_df = workspace.read(DETAIL_QUARANTINE).where("row_id < 0")
    expected = [(-20 - i, ["n1000"]) for i in range(9)]
    assert_same_rows(quarantined_df.select("row_id", "unreadable_bands"), expected)


def test_year_is_parsed_from_path(spark, tmp_path):
    for name in ("b12/b12.txt", "b18/b18.txt", "b18/b18.txt.tmp", "bxx/bxx.txt"):
        write_csv(tmp_path / "with space" / name, [])
    paths_by_year = find_yearly_files(
        spark, f"{tmp_path}/with space/b{{yy}}/b{{yy}}.txt"
    )
    assert {year: len(paths) for year, paths in paths_by_year.items()} == {
        2012: 1,
        2018: 1,
    }
    with pytest.raises(ValueError, match="neither"):
        find_yearly_files(spark, f"{tmp_path}/*.txt")


def test_detail_files_round_trip_in_both_schemas(spark, tmp_path):
    bands = ["N"] * 8
    old = [["zip", "naics", "est", *SIZE_BANDS], [" 7", '2,"€"', "3", "1", *bands]]
    new = [["zip", "naics", "est", "n<5", *SIZE_BANDS[1:]], ["", "é", "", "2", *bands]]
    write_csv(tmp_path / "2016.txt", old)
    write_csv(tmp_path / "2017.txt", new, "latin-1")
    assert_same_rows(
        scan_detail_files(spark, f"{tmp_path}/{{year}}.txt"),
        [
            (2016, " 7", '2,"€"', 3, "1", None, *bands),
            (2017, None, "é", None, None, "2", *bands),
        ],
    )
    assert scan_detail_files(spark, f"{tmp_path}/none/{{year}}.txt").isEmpty()


def test_downloaded_text_files_load_like_raw_tables(spark, tmp_path, workspace):
    area_header = "Geographic Area Name"
    age_headers = [NEW_AGE_PREFIX + band for band in AGE_BANDS.values()]
    files = {
        "industry_detail": [
            ["zip", "name", "naics", "est", "n<5", *SIZE_BANDS[1:], "city"],
            ["00007", "É, X", "23----", "4", "3", *["N"] * 8, "É"],
        ],
        "business_totals": [
            ["zip", "name", "emp", "est"],
            [7, "É", 9, 3],
            [7, "", "", 4],
        ],
        "income_report": [
            ["Label, grouped", "ZCTA5 00007!!Households!!Estimate"],
            ["Median income (dollars)", "250,000+"],
        ],
        "population_report": [
            ["Label", "ZCTA5 00007!!Estimate"],
            ["Total population", "1,234"],
        ],
        "age_report": [
            ["codes"],
            [area_header, *age_headers],
            ["ZCTA5 00007", *"12345"],
        ],
        "household_report": [
            ["codes"],
            [area_header, HOUSEHOLDS_LABEL],
            ["ZCTA5 00007", "8"],
        ],
    }
    folder, manifest = tmp_path / "raw files", {}
    for table, rows in files.items():
        encoding = "utf-8-sig" if table.endswith("report") else "latin-1"
        write_csv(folder / table / "biz18totals.txt", rows, encoding)
        manifest[table] = f"{folder}/{table}/biz{{yy}}totals.txt"
    rates = [
        ["DATE", "U_20200101", "U_20230101"],
        ["2018-01-01", 3, 9],
        ["2018-02-01", ".", 9],
    ]
    write_csv(folder / "rate.csv", rates)
    manifest["unemployment_series"] = {"1": f"{folder}/rate.csv"}
    (folder / "manifest.json").write_text(json.dumps(manifest))
    (folder / "config.json").write_text(json.dumps({"years": [2018], "zip_codes": [7]}))

    raw = load_downloaded_tables(workspace, f"{folder}/manifest.json")
    loader = Loader(raw, Regions.from_json(spark, folder / "config.json"))
    loaded = {
        key: list(map(tuple, loader.load(key).drop("row_id").collect()))
        for key in DATASETS
    }
    assert loaded == {
        "industry_detail": [(7, 2018, "23", 4, 3, *[0] * 8)],
        "business_totals": [(7, 2018, *[None] * 6, 4)],
        "household_income": [(7, 2018, 250000)],
        "population": [(7, 2018, 1234.0)],
        "age_bands": [(7, 2018, 1, 2, 12)],
        "household_counts": [(7, 2018, 8)],
        "unemployment": [(1, 2018, 1, 3.0)],
    }
