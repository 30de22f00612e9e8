"""Strict parsers for codes and numbers that arrive as text in the source data.

Each takes a column name or a SQL expression. Input is not trimmed, only ASCII digits are accepted,
and malformed values return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Fifteen digits always fit both a bigint and a double.
INTEGER_PATTERN = "[0-9]{1,15}"
AREA_PREFIX = "ZCTA5 "


def matches_pattern(text: str, pattern: str) -> str:
    """Build a full-match SQL predicate. Avoids ``$``, which would accept a trailing newline."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def is_sector_code(naics: str) -> str:
    """Build a SQL predicate for sector-level NAICS codes: matches ``23----``, not ``236///``."""
    return matches_pattern(naics, "[0-9]{2}[^0-9]*+")


def numeral(text: str, ignoring: str = "") -> Column:
    """Parse ``text`` as a bigint after removing the characters in ``ignoring``."""
    return _cast_if_matches(
        f"translate({text}, '{ignoring}', '')" if ignoring else text,
        INTEGER_PATTERN,
        "bigint",
    )


def amount(text: str) -> Column:
    """Parse a report value such as ``55,698``, ``250,000+``, ``27.0%`` or ``±266`` as a double."""
    return _cast_if_matches(
        f"translate({text}, ',+%±', '')", rf"{INTEGER_PATTERN}(?:\.[0-9]+)?", "double"
    )


def parse_rate(text: str) -> Column:
    """Parse a rate such as ``4`` or ``4.5`` as a double; null for ``.``, ``NaN`` and ``4,5``."""
    return _cast_if_matches(
        text, rf"{INTEGER_PATTERN}(?:\.{INTEGER_PATTERN})?", "double"
    )


def parse_iso_date(text: str) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null for invalid dates."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def area_code(geography: str) -> Column:
    """Extract the area from a label like ``ZCTA5 00823!!Estimate``; null for other geographies."""
    return _extract_and_cast(
        geography, rf"\A{AREA_PREFIX}({INTEGER_PATTERN})(?![0-9])", "bigint"
    )


def extract_year_from_path(suffix: str, path: str) -> Column:
    """Extract the year from a path ending in two digits and ``suffix``, e.g. ``biz18totals.txt``."""
    return _extract_and_cast(path, rf"([0-9]{{2}})\Q{suffix}\E\z", "int") + 2000


def file_name_part(path: str, pattern: str, group: int, kind: str) -> Column:
    """Extract a capture group as type ``kind`` if the whole file name matches ``pattern``."""
    return _extract_and_cast(path, rf"(?:\A|/){pattern}\z", kind, group)


def unindented(label: str) -> Column:
    """Strip leading non-breaking spaces from a report label."""
    return expr(f"trim(LEADING '\N{NO-BREAK SPACE}' FROM {label})")


def _cast_if_matches(text: str, pattern: str, kind: str) -> Column:
    return expr(
        f"if({matches_pattern(text, pattern)}, try_cast({text} AS {kind}), NULL)"
    )


def _extract_and_cast(text: str, pattern: str, kind: str, group: int = 1) -> Column:
    return expr(
        f"cast(nullif(regexp_extract({text}, r'{pattern}', {group}), '') AS {kind})"
    )
