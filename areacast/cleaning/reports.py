"""Parse demographic reports, stored as one row per line of a downloaded file.

A wide report has a column per area and a row per metric; a tall report has a row per area. Column
and row positions vary between files, so each file is parsed using its own header row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, lit

from areacast.columns import AREA_YEAR
from areacast.functions.text import (
    AREA_PREFIX,
    INTEGER_PATTERN,
    amount,
    area_code,
    matches_pattern,
    numeral,
    unindented,
)
from areacast.operators.rows import RowFilter, keep_all, get_latest_records

WIDE_HEADER_LINE = 1
TALL_HEADER_LINE = 2
_FIRST_CELL = "get(cells, 0)"

# Join a large file to its header in blocks of about this many cells to avoid one skewed task.
CELLS_PER_BLOCK = 200_000
_BLOCK_KEY = ["file_id", "block"]

# Row and column labels as they appear in the reports.
INCOME_LABEL = "Median income (dollars)"
POPULATION_LABEL = "Total population"
GEOGRAPHY_LABEL = "Geographic Area Name"
HOUSEHOLDS_LABEL = "Estimate!!HOUSEHOLDS BY TYPE!!Total households"
OLD_AGE_PREFIX = "Estimate!!SEX AND AGE!!"
NEW_AGE_PREFIX = "Estimate!!SEX AND AGE!!Total population!!"
NEW_AGE_PREFIX_YEAR = 2017
AGE_BANDS = {
    "age_25_34": "25 to 34 years",
    "age_35_44": "35 to 44 years",
    "age_65_74": "65 to 74 years",
    "age_75_84": "75 to 84 years",
    "age_85_up": "85 years and over",
}


def household_income(report: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Extract median household income per area and year from the latest file with a valid value."""
    incomes = (
        _extract_cells_by_label(report, expr(_FIRST_CELL), INCOME_LABEL)
        .where("contains(header, 'Households') AND contains(header, 'Estimate')")
        .withColumn("median_hh_income", numeral("cell", ignoring="+,"))
    )
    return _deduplicate_wide_cells(
        keep(incomes.where("median_hh_income IS NOT NULL")), "median_hh_income"
    )


def population(report: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Extract total population per area and year from the latest file, even if it parses to null."""
    populations = (
        _extract_cells_by_label(report, unindented(_FIRST_CELL), POPULATION_LABEL)
        .where("contains(header, 'Estimate')")
        .withColumn("total_population", numeral("cell", ignoring=",").cast("double"))
    )
    return _deduplicate_wide_cells(keep(populations), "total_population")


def age_bands(report: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Extract mid-career and retirement-age resident counts per area and year."""
    return _deduplicate_tall_rows(
        keep(_extract_age_cells(report)), list(AGE_BANDS)
    ).selectExpr(
        *AREA_YEAR,
        "age_25_34 AS total_midcareer_25_34",
        "age_35_44 AS total_midcareer_35_44",
        "age_65_74 + age_75_84 + age_85_up AS total_retirement",
    )


def audit_age_cells(report: DataFrame) -> DataFrame:
    """Count the numeric, missing and invalid cells in area rows by year and age band."""
    cells = (
        _extract_age_cells(report)
        .distinct()
        .unpivot("year", list(AGE_BANDS), "band", "cell")
    )
    is_numeric = numeral("cell").isNotNull()
    is_missing = coalesce("cell", lit("")) == ""
    return cells.groupBy("year", "band").agg(
        count_if(is_numeric).alias("numeric_cells"),
        count_if(is_missing).alias("missing_cells"),
        count_if(~is_numeric & ~is_missing).alias("bad_cells"),
    )


def household_counts(report: DataFrame, keep: RowFilter = keep_all) -> DataFrame:
    """Extract the household count per area and year."""
    labels = {"total_households": [HOUSEHOLDS_LABEL]}
    return _deduplicate_tall_rows(
        keep(_extract_area_rows(report, labels)), list(labels)
    )


def unpivot_wide_report(report: DataFrame) -> DataFrame:
    """Unpivot a wide report's area columns into one row per cell, with its measure and label."""
    header_expr = f"""array_compact(transform(cells, (header, offset) -> CASE
        WHEN offset > 0 AND {matches_pattern("header", f"{AREA_PREFIX}{INTEGER_PATTERN}!!(?s).*")} THEN struct(
            offset + 1 AS position,
            bigint(substring(substring_index(header, '!!', 1), {len(AREA_PREFIX) + 1})) AS zip,
            substring(header, instr(header, '!!') + 2) AS measure)
        END))"""
    data_rows, headers = _split_rows_and_headers(report, WIDE_HEADER_LINE, header_expr)
    # Headers make up a large part of a wide report, so use a sort-merge join, not a broadcast.
    return (
        data_rows.distinct()
        .withColumn("label", unindented(_FIRST_CELL))
        .join(headers.hint("merge"), _BLOCK_KEY)
        .selectExpr("*", "inline(heading)")
        .withColumn("raw", expr("get(cells, position - 1)"))
        .select(
            "file_id", "line_no", "position", "year", "zip", "measure", "label", "raw"
        )
        .withColumn("amount", amount("raw"))
    )


def _extract_cells_by_label(
    report: DataFrame, label: Column, target_label: str
) -> DataFrame:
    """Explode each wide file's first ``target_label`` row into ``header``, ``zip`` and ``cell``."""
    is_header = f"line_no = {WIDE_HEADER_LINE}"
    is_data_row = f"line_no > {WIDE_HEADER_LINE}"
    return (
        report.withColumn("label", label)
        .where(f"{is_header} OR ({is_data_row} AND label = '{target_label}')")
        .groupBy("file_id")
        .agg(
            expr(f"any_value(cells) FILTER (WHERE {is_header}) AS heading"),
            expr(
                f"min_by(struct(year, cells), line_no) FILTER (WHERE {is_data_row}) AS line"
            ),
        )
        .selectExpr("file_id", "heading", "line.*")
        .selectExpr(
            "file_id",
            "year",
            "posexplode(arrays_zip(heading, cells)) AS (offset, pair)",
        )
        .where("offset > 0")
        .selectExpr(
            "file_id", "year", "offset", "pair.heading AS header", "pair.cells AS cell"
        )
        .withColumn("zip", area_code("header"))
    )


def _deduplicate_wide_cells(cells: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate by area and year, keeping the value in the latest file's leftmost column."""
    area_cells = cells.where("zip IS NOT NULL")
    candidates = area_cells.selectExpr(
        *AREA_YEAR, value_col, "file_id", "-offset AS leftward"
    )
    return get_latest_records(candidates, AREA_YEAR, ["file_id", "leftward"]).drop(
        "file_id", "leftward"
    )


def _split_rows_and_headers(
    report: DataFrame, line_no: int, header_expr: str
) -> tuple[DataFrame, ...]:
    """Return the data rows after ``line_no`` and that line's header, parsed by ``header_expr``.

    Both DataFrames include the join key ``_BLOCK_KEY``.
    """
    lines_per_block = f"1 + {CELLS_PER_BLOCK} DIV (1 + size(cells))"
    with_blocks = report.selectExpr("*", f"line_no DIV ({lines_per_block}) AS block")
    headers = (
        with_blocks.where(f"line_no >= {line_no}")
        .groupBy("file_id")
        .agg(
            expr(
                f"any_value({header_expr}) FILTER (WHERE line_no = {line_no}) AS heading"
            ),
            expr("collect_set(block) AS blocks"),
        )
        .where("heading IS NOT NULL")
        .selectExpr("file_id", "explode(blocks) AS block", "heading")
    )
    return with_blocks.where(f"line_no > {line_no}"), headers


def _extract_area_rows(
    report: DataFrame, labels: dict[str, list[str]], era: str = "0"
) -> DataFrame:
    """Extract a tall report's area rows, with the columns given by ``labels`` as raw strings.

    Each output column has one label per schema version. ``era`` is a SQL expression for the index
    of the label that applies to a row.
    """

    def build_offset_expr(label: str) -> str:
        return f"int(array_position(cells, '{label}')) - 1"

    offset_exprs = (
        f"array({', '.join(map(build_offset_expr, variants))}) AS {name}"
        for name, variants in labels.items()
    )
    header_expr = f"struct({build_offset_expr(GEOGRAPHY_LABEL)} AS geography, {', '.join(offset_exprs)})"
    cell_exprs = (f"get(cells, heading.{name}[{era}]) AS {name}" for name in labels)
    data_rows, headers = _split_rows_and_headers(report, TALL_HEADER_LINE, header_expr)
    return (
        data_rows.join(headers, _BLOCK_KEY)
        .withColumn("zip", area_code("get(cells, heading.geography)"))
        .where("zip IS NOT NULL")
        .selectExpr(*AREA_YEAR, "file_id", "line_no", *cell_exprs)
    )


def _extract_age_cells(report: DataFrame) -> DataFrame:
    labels = {
        name: [OLD_AGE_PREFIX + age, NEW_AGE_PREFIX + age]
        for name, age in AGE_BANDS.items()
    }
    return _extract_area_rows(report, labels, era=f"int(year >= {NEW_AGE_PREFIX_YEAR})")


def _deduplicate_tall_rows(
    area_rows: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Parse ``count_cols`` and deduplicate by area and year, keeping the latest file's last row."""
    order_cols = ["file_id", "line_no"]
    parsed = area_rows.withColumns({name: numeral(name) for name in count_cols})
    return get_latest_records(parsed, AREA_YEAR, order_cols).drop(*order_cols)
