"""Panel column names shared by all jobs."""

AREA_YEAR = ["zip", "year"]
TARGET = "est"

# The twenty two-digit NAICS sectors that each have a share column.
SECTORS = "11 21 22 23 31 42 44 48 51 52 53 54 55 56 61 62 71 72 81 99".split()

# Establishment counts by number of employees, from 1-4 to 1,000 or more.
SIZE_BANDS = "n1_4 n5_9 n10_19 n20_49 n50_99 n100_249 n250_499 n500_999 n1000".split()

# Employees, Q1 payroll and annual payroll (each preceded by its noise flag), then establishments.
TOTALS_FIELDS = ["emp_nf", "emp", "qp1_nf", "qp1", "ap_nf", "ap", "est"]
BUSINESS_MEASURES = ["emp", "qp1", "ap", "est"]

MIDCAREER_COUNTS = ["total_midcareer_25_34", "total_midcareer_35_44"]
RESIDENT_MEASURES = [
    "median_hh_income",
    "total_population",
    *MIDCAREER_COUNTS,
    "total_retirement",
]


def sector_share_column(sector: str) -> str:
    """Return the column name for a sector's share of an area's establishments."""
    return f"naics_{sector}_pct"


SECTOR_SHARES = [sector_share_column(sector) for sector in SECTORS]
SIZE_SHARES = [f"{band}_pct" for band in SIZE_BANDS]

# All numeric measures in the master panel for each area and year.
MEASURES = [*BUSINESS_MEASURES, *SECTOR_SHARES, *SIZE_SHARES, *RESIDENT_MEASURES]
PANEL_NUMERIC_COLUMNS = ["year", *MEASURES]

# Feature columns in the lagged panel that the regression models use to predict the target.
PREDICTORS = [*(name for name in PANEL_NUMERIC_COLUMNS if name != TARGET), "est_lag_1"]
