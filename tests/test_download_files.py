"""Test parsing of downloaded reports and series against a line-by-line reference parser."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from areacast.sources import download_files, queries
from areacast.sources.downloads import read_text_lines
from tests.brute_force import parse_fields
from tests.support import assert_same_rows


def split_lines(content):
    lines = re.split(r"\r?\n", content.decode("utf-8-sig", errors="replace"))
    return list(enumerate(filter(None, lines), start=1))


def read_matching_files(data_dir, pattern):
    for file in pq.read_table(f"{data_dir}/download_files.parquet").to_pylist():
        if match := re.fullmatch(pattern, file["path"].rpartition("/")[2]):
            lines = [
                (line_no, parse_fields(line))
                for line_no, line in split_lines(file["content"])
            ]
            yield file["file_id"], match, lines


def read_quarantined_keys(workspace, name):
    return workspace.read(download_files.quarantine_table(name)).select(
        "file_id", "line_no"
    )


def test_report_lines_are_stored_or_quarantined(spark, awkward_dir, workspace):
    pattern = r"(income|population|age|household)_([0-9]{4})\.csv"
    expected = [
        (match[1], file_id, int(match[2]), line_no, cells)
        for file_id, match, lines in read_matching_files(awkward_dir, pattern)
        for line_no, cells in lines
    ]
    actual = queries.read_report_files(spark, awkward_dir, workspace)
    assert actual.columns == ["report", "file_id", "year", "line_no", "cells"]
    assert_same_rows(actual, [row for row in expected if row[4]])
    invalid_keys = [(row[1], row[3]) for row in expected if not row[4]]
    assert_same_rows(
        read_quarantined_keys(workspace, download_files.REPORTS), invalid_keys
    )


def test_series_lines_are_stored_or_quarantined(spark, awkward_dir, workspace):
    def parse_rate(text):
        return (
            float(text)
            if re.fullmatch(r"[0-9]{1,15}(\.[0-9]{1,15})?", text or "")
            else None
        )

    valid_rows, invalid_keys = [], []
    for file_id, match, lines in read_matching_files(
        awkward_dir, r"unemployment_([0-9]{1,15})\.csv"
    ):
        for line_no, cells in lines[1:]:
            if not cells or len(cells) != len(lines[0][1] or ()):
                invalid_keys.append((file_id, line_no))
                continue
            record = dict(reversed(list(zip(lines[0][1], cells, strict=True))))
            vintage_cols = (
                key for key in record if re.search(r"_[0-9]{8}$", key or "")
            )
            rates = {key[-8:]: parse_rate(record[key]) for key in vintage_cols}
            first, *revisions = [rates[vintage] for vintage in sorted(rates)] or [None]
            revised = revisions[-1] if revisions else None
            valid_rows.append(
                (file_id, line_no, int(match[1]), record.get("DATE"), first, revised)
            )
    assert_same_rows(
        queries.read_unemployment_files(spark, awkward_dir, workspace), valid_rows
    )
    assert_same_rows(
        read_quarantined_keys(workspace, download_files.SERIES_TABLE), invalid_keys
    )


def test_large_file_line_numbers_are_consistent_across_partitions(
    spark, tmp_path, setting
):
    # Synthetic content with mixed line endings, a byte order mark and a Latin-1 byte.
    endings = [b"\n", b"\r\n", b"\n\r\n", b"\r\xe9\n"]
    content = b"\xef\xbb\xbf" + b"".join(
        b"line %d%s" % (n, endings[n % 4]) for n in range(2000)
    )
    (tmp_path / "a+b c.csv").write_bytes(content)
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = read_text_lines(spark, [(f"file:{tmp_path}/a+b c.csv", 2018)], "year int")
    assert_same_rows(lines.select("line_no", "line"), split_lines(content))
    assert lines.select(spark_partition_id()).distinct().count() > 8
