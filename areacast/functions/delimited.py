"""Column expressions that split CSV text into lines and fields.

``from_csv`` silently repairs stray quotes and needs the column order up front. Deliveries with
malformed quoting must be rejected and their column order varies, so lines are parsed with a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, split

from areacast.functions.text import matches_pattern

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, even inside quotes."""
    return split(text, r"\r?\n")


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, converting empty fields to null.

    Returns null if the line has a stray or unclosed quote.
    """
    terminated = f"concat({line}, ',')"
    return expr(
        f"""CASE WHEN {matches_pattern(terminated, f"(?:(?:{_FIELD}),)++")} THEN transform(
            regexp_extract_all({terminated}, r'({_FIELD}),', 1),
            field -> CASE
                WHEN field IN ('', '""') THEN NULL
                WHEN startswith(field, '"')
                    THEN replace(substring(field, 2, length(field) - 2), '""', '"')
                ELSE field
            END)
        END"""
    )
