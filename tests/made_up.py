"""Synthetic test inputs. None of the data is real, including the deliberately corrupted text."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from areacast.cleaning import reports
from areacast.columns import (
    BUSINESS_MEASURES,
    MEASURES,
    SECTOR_SHARES,
    SIZE_BANDS,
    SIZE_SHARES,
)
from areacast.operators.rows import create_small_df
from areacast.sources.regions import Regions
from areacast.sources.tables import RAW_SCHEMAS

YEARS = list(range(2012, 2022))
LONG_ZIP = 123456789012345
TOTALS_HEADER = "zip,name,emp_nf,emp,qp1_nf,qp1,ap_nf,ap,est,city,stabbr,cty_name"


def month_start(year: int, month: int = 1) -> datetime:
    return datetime(year, month, 1, tzinfo=UTC)


def make_raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named raw schema, filling omitted fields with null."""
    columns = [field.split()[0] for field in RAW_SCHEMAS[name].split(", ")]
    return create_small_df(
        spark, ([row.get(c) for c in columns] for row in rows), RAW_SCHEMAS[name]
    )


def regions(spark: SparkSession, *configs: tuple[list[int], list[int]]) -> Regions:
    """Build regions from (ZIP codes, years) pairs, assigning IDs starting at 1."""
    rows = [
        make_region_row(region_id, *config)
        for region_id, config in enumerate(configs, start=1)
    ]
    return Regions(make_raw_table(spark, "region_configs", rows))


def make_region_row(region_id: int, zips: list, years: list) -> dict:
    return {"region_id": region_id, "zip_codes": zips, "years": years}


def make_detail_row(
    row_id: int, area: str | None, year: int, naics: str | None, est, **bands
) -> dict:
    cells = dict.fromkeys([*SIZE_BANDS, "n_lt_5"], "0") | bands
    keys = {"row_id": row_id, "year": year, "released_at": month_start(year + 2)}
    return keys | {"zip": area, "naics": naics, "est": est} | cells


def make_totals_row(
    row_id: int, area: str | None, year: int, est, released: int = 2023, **fields
) -> dict:
    keys = {"row_id": row_id, "year": year, "released_at": month_start(released)}
    return keys | {"zip": area, "est": est} | fields


def make_report_rows(
    file_id: int, year: int, *lines: list, first_line: int = 1
) -> list[dict]:
    return [
        {"file_id": file_id, "year": year, "line_no": line_no, "cells": cells}
        for line_no, cells in enumerate(lines, start=first_line)
    ]


def make_totals_file(
    file_id: int, path: str, content: bytes, released: int = 2023
) -> dict:
    return {
        "file_id": file_id,
        "path": path,
        "released_at": month_start(released),
        "content": content,
    }


def make_totals_content(*counts: tuple[int, int | str]) -> bytes:
    """Return totals file content in the newer layout, with one line per (zip, est) pair."""
    return "\n".join(
        [TOTALS_HEADER, *(f"{z},,,,,,,,{est},,," for z, est in counts)]
    ).encode()


def edge_case_files() -> list[dict]:
    long_name = '"' + 'A ""B"", ' * 3000 + '"'
    lines = [
        '00007,"A, ""B""",G,1,G,2,G,3,4,"",XX, padded ',
        f"8,{long_name},,,,,,,,,,",
        "",
        '9,stray"quote,,,,,,,1,,,',
        '9,"closed"early,,,,,,,1,,,',
        '9,"never closed,,,,,,,1,,,',
        "9,too,few",
        "9,,,,,,,,1,,,,one too many",
        ",,,,,,,,1,,,",
        " 9,,,,,,,,1,,,",
        "1234567890123456,,,,,,,,1,,,",
        "9,,,n/a,,,,,1,,,",
        "9,,,,,,,,-1,,,",
        '"9","""",,"5",,,,,1,,,last\r',
    ]
    body = "\r\n".join([TOTALS_HEADER, *lines])
    return [
        make_totals_file(9001, "a/biz19totals.txt", body.encode("latin-1")),
        make_totals_file(
            9002, "a/biz18totals.txt", b"name,zip,zip\n\xc9\x85\xff,7,x\n\n"
        ),
        make_totals_file(
            9003, "17totals.txt", b"est,zip,name\n1,7,\xc3\x89\xff\xe2\x82\xed\xa0\x80"
        ),
        make_totals_file(9004, "a/biz17totals.txt.tmp", b"zip\n7"),
        make_totals_file(9005, "a/biz7totals.txt", b"zip\n7"),
        make_totals_file(9006, "a/biz16totals.txt", b""),
        make_totals_file(9007, "a/biz16totals.txt", b"name\nno zip column"),
        make_totals_file(9008, "a/biz16totals.txt", b'zip,"broken\n7,x'),
        make_totals_file(9009, "a/biz16totalsXtxt", b"zip\n7"),
    ]


def edge_case_downloads() -> list[dict]:
    bom = "\N{BYTE ORDER MARK}".encode()
    vintage_header = b"B_20230101,DATE,A_20200101,DATE,C_20200101,x_202301011\r\n"
    files = {
        "age_1999.csv": bom * 2 + b'a,"",\\\r\n\r\n\n "b"\n"c\nd"\n"e"",",\r\r\n ,\r',
        "x/income_1999.csv": b"\xe9,\xe2\x80,\xf0\x9f\x99\n\xc0\xaf,\xff\xfe,caf\xe9\xa0x\xe2",
        "x/household_1999.csv": bom,
        "x/population_1999.csv": b"",
        "x/Age_1999.csv": b"ignored",
        "x/my_age_1999.csv": b"ignored",
        "age_1999.csv/notes.txt": b"ignored",
        "age_1999.csv\n": b"ignored",
        "unemployment_0901.csv": vintage_header
        + b'4.5,d,"3",x,9,9\n.,,"4,5",,,\n1,2\n4.,d,NaN,,,\n"\n',
        "unemployment_902.csv": b"A_20200101\n7.25\n7.25\n-1",
        "unemployment_903.csv": b'DATE,"A_20200101\n2016-01-01,1',
        "unemployment_1234567890123456.csv": b"DATE\nignored",
    }
    return [
        {"file_id": -index, "path": path, "content": content}
        for index, (path, content) in enumerate(files.items(), start=1)
    ]


def edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for each raw table, covering ZIP codes 7, 8, 9 and ``LONG_ZIP``."""
    income = reports.INCOME_LABEL
    population = "\N{NO-BREAK SPACE}" * 4 + reports.POPULATION_LABEL
    geo = reports.GEOGRAPHY_LABEL
    households = reports.HOUSEHOLDS_LABEL
    old_ages = [reports.OLD_AGE_PREFIX + band for band in reports.AGE_BANDS.values()]
    new_ages = [reports.NEW_AGE_PREFIX + band for band in reports.AGE_BANDS.values()]
    areas = ["00007", "7", "8", "9x", f"{LONG_ZIP}", f"{LONG_ZIP}6"]
    headers = [f"ZCTA5 {area}!!Estimate!!Households" for area in areas]
    rates = [
        ("2016-02-29", 4.0, 1.0),
        ("2016-02-29", 4.0, 1.0),
        ("2016-02-29", 4.0, 2.0),
        ("2016-03-01", 7.0, None),
        ("2016-04-01", float("nan"), 1.0),
        ("2017-04-01", float("-inf"), 1.0),
        ("2018-02-29", 9.0, 1.0),
        ("2018-2-1", 9.0, 1.0),
        ("2018-02-01\n", 9.0, 1.0),
        ("0000-01-01", 9.0, 1.0),
    ]
    return {
        "region_configs": [
            make_region_row(
                901, [7, 7, None, 8, 9, LONG_ZIP], [2016, 2017, 2017, None]
            ),
            make_region_row(902, [7, 823], [2017, 2019]),
            make_region_row(903, [], YEARS),
            make_region_row(904, [7], []),
        ],
        "industry_detail": [
            *[make_detail_row(-1, "00007", 2016, "23----", 3, n1_4="3", n_lt_5="D")]
            * 3,
            make_detail_row(-2, "7", 2016, "23", 1, n5_9="001"),
            make_detail_row(-3, "7", 2017, "05\n", None, n1_4=None, n_lt_5="N"),
            make_detail_row(-4, "7", 2018, "23----", 5),
            make_detail_row(-5, "8", 2016, "44----", 0),
            make_detail_row(-6, "8\n", 2016, "44----", 1),
            make_detail_row(
                -7, "\N{ARABIC-INDIC DIGIT EIGHT}", 2017, "44\N{EURO SIGN}", 1
            ),
            make_detail_row(-8, "8", 2016, "44---1", 1),
            make_detail_row(-9, "8", 2016, "4", 1),
            make_detail_row(-10, f"{LONG_ZIP}", 2017, '72,"é"', 2, n_lt_5="12"),
            *(
                make_detail_row(-20 - i, "9", 2016, "11----", 1, n1000=cell)
                for i, cell in enumerate(
                    [None, "", " 1", "1\n", "+1", "n", "1,1", ":", "1" * 16]
                )
            ),
        ],
        "business_totals": [
            *[make_totals_row(-1, "00007", 2016, 4, emp=10)] * 2,
            make_totals_row(-2, "7", 2016, 5),
            make_totals_row(-3, "7", 2017, None, released=2024),
            make_totals_row(-4, "7", 2017, 6),
            make_totals_row(-5, "7", 2019, 9),
            make_totals_row(-6, "8", 2021, 1),
            make_totals_row(-7, "+8", 2016, 1),
            make_totals_row(-8, None, 2016, 1),
            make_totals_row(-9, "9", 2016, None),
        ],
        "totals_files": edge_case_files(),
        "income_report": [
            *make_report_rows(
                901, 2016, [None, *headers, None], [income, "-", "1,0+0", *"56789"]
            ),
            *make_report_rows(
                902, 2016, headers, [], [income, "(X)", "2,500-"], [income, "1", "2"]
            )
            * 2,
            *make_report_rows(903, 2017, [income, "1"], first_line=2),
            *make_report_rows(
                904, 2017, ["", headers[0]], [None, "±1.5%", "beyond the heading"]
            ),
        ],
        "population_report": [
            *make_report_rows(
                901,
                2016,
                ["", *headers],
                [population, "1,234", "2", "3"],
                [population, *"999"],
            ),
            *make_report_rows(
                902,
                2016,
                ["", headers[2]],
                [" Total population", "5"],
                [population, "N"],
            )
            * 2,
        ],
        "age_report": [
            *make_report_rows(
                901, 2016, [], [*old_ages, geo, geo], [*"12345", "ZCTA5 7", "ZCTA5 8"]
            )
            * 2,
            *make_report_rows(902, 2017, [], [geo, *old_ages], ["ZCTA5 7", *"12345"]),
            *make_report_rows(
                903,
                2017,
                [None, geo, *new_ages],
                ["", "ZCTA5 8", *"12345"],
                ["", "ZCTA5 8!", "1", "-", "3"],
                ["", "Whole territory", *"12345"],
                [],
                first_line=2,
            ),
            *make_report_rows(904, 2016, ["ZCTA5 9", "1"], first_line=3),
        ],
        "household_report": [
            *make_report_rows(
                901,
                2016,
                [],
                [geo, households + "!!One person", households],
                ["ZCTA5 7", "1", "2"],
            ),
            *make_report_rows(
                901, 2017, ["ZCTA5 8", "1", " 2"], first_line=reports.CELLS_PER_BLOCK
            ),
            *make_report_rows(902, 2016, [], [geo], ["ZCTA5 9", "1"]),
        ],
        "download_files": edge_case_downloads(),
        "unemployment_series": [
            {
                "region_id": 901,
                "obs_date": date,
                "rate_first": first,
                "rate_revised": revised,
            }
            for date, first, revised in rates
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: str) -> None:
    for name, rows in edge_case_rows().items():
        source = pq.read_table(f"{source_dir}/{name}.parquet")
        combined = pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)])
        pq.write_table(combined, f"{output_dir}/{name}.parquet")


def edge_case_panel(num_areas: int = 24) -> pd.DataFrame:
    """Generate a numeric master panel. One area starts in the test period and one is missing a year."""
    rng = np.random.default_rng(7)
    zips = [0, 5, *range(100, 97 + num_areas), LONG_ZIP]
    panel = pd.MultiIndex.from_product([zips, YEARS], names=["zip", "year"]).to_frame(
        index=False
    )
    num_rows = len(panel)
    growth = rng.normal(0.02, 0.08, (num_areas, len(YEARS))).cumsum(axis=1)
    size = np.exp(rng.normal(4.5, 0.8, (num_areas, 1)) + growth).ravel()
    for name in MEASURES:
        panel[name] = np.round(
            size * rng.uniform(5, 50) * rng.lognormal(0, 0.2, num_rows)
        )
    panel["est"] = np.round(size)
    panel[SIZE_SHARES] = rng.dirichlet(np.ones(len(SIZE_SHARES)), num_rows)
    panel[SECTOR_SHARES[1:]] = rng.dirichlet(np.ones(len(SECTOR_SHARES) - 1), num_rows)
    panel[SECTOR_SHARES[0]] = 0.1
    panel["median_hh_income"] = 40_000.0 + panel["zip"] % 977
    panel.loc[[13, 58], "emp"] = np.nan
    panel.loc[[71], "est"] = np.nan
    starts_in_test = (panel["zip"] == 100) & (panel["year"] < 2018)
    starts_in_train = (panel["zip"] == 101) & (panel["year"] < 2015)
    missing_year = (panel["zip"] == 102) & (panel["year"] == 2016)
    return panel[~(starts_in_test | starts_in_train | missing_year)].reset_index(
        drop=True
    )


def to_spark_panel(spark: SparkSession, panel: pd.DataFrame) -> DataFrame:
    """Convert a pandas panel to Spark with the master panel's column types, mapping NaN to null."""
    df = spark.createDataFrame(pa.Table.from_pandas(panel, preserve_index=False))
    dtypes = {"year": "int", **dict.fromkeys(BUSINESS_MEASURES, "bigint")}
    return df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in dtypes.items()}
    )
