"""Discover source files whose year appears only in their path."""

import re
from collections import defaultdict

from pyspark.sql import SparkSession

from areacast.sources.filesystem import FileSystem

# Maps each path placeholder to its (glob, regex) equivalents.
_PLACEHOLDERS = {
    "{year}": ("*", "(-?[0-9]+)"),
    "{yy}": ("[0-9][0-9]", "([0-9]{2})"),
    "*": ("*", "[^/]*?"),
}


def find_yearly_files(spark: SparkSession, pattern: str) -> dict[int, list[str]]:
    """Return the files or directories that match ``pattern``, grouped by year.

    In the pattern, ``{year}`` matches the year, ``{yy}`` its last two digits (from 2000)
    and ``*`` is a wildcard, as in ``raw/biz{yy}detail.txt`` or ``income/{year}/*.csv``.
    """
    fs = FileSystem(spark, pattern)
    tokens = re.split(r"(\{year\}|\{yy\}|\*)", fs.qualified(pattern))
    year_tokens = [token for token in tokens if token in ("{year}", "{yy}")]
    if not year_tokens:
        raise ValueError(f"The pattern {pattern} has neither {{year}} nor {{yy}}.")
    century = 2000 if year_tokens[0] == "{yy}" else 0
    glob_regex_pairs = [
        _PLACEHOLDERS.get(token, (token, re.escape(token))) for token in tokens
    ]
    glob, regex = (
        "".join(fragments) for fragments in zip(*glob_regex_pairs, strict=True)
    )

    paths_by_year = defaultdict(list)
    for path in fs.glob(glob):
        if match := re.fullmatch(regex, path):
            paths_by_year[century + int(match.group(1))].append(path)
    return dict(sorted(paths_by_year.items()))
