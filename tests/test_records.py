"""CSV records that run over several lines, against a reader that takes one character at a time.

All files are made up for the tests, with quotes and commas in odd places on purpose.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgermatch.plans import uploads
from ledgermatch.sources.csv_files import read_register
from ledgermatch.sources.records import join_records

LINES = "line_id long, upload_id long, file_name string, side string, line_no int, line string"


def read_characters(lines: list[str]) -> list[tuple[int, int, str]] | None:
    """(first line, last line, text) of each record; None if a quoted field is still open at the end."""
    records, first, text, quoted = [], 1, "", False
    for number, line in enumerate(lines, 1):
        at_field_start, i = not quoted, 0
        while i < len(line):
            if quoted:
                if line[i] == '"' and line[i + 1 : i + 2] == '"':
                    i += 1
                elif line[i] == '"':
                    quoted = False
            elif at_field_start and line[i] == '"':
                quoted = True
            at_field_start = not quoted and line[i] == ","
            i += 1
        text += line
        if quoted:
            text += "\n"
        else:
            records.append((first, number, text))
            first, text = number + 1, ""
    return None if quoted else records


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_records_match_a_character_reader(spark, block_lines):
    draw = random.Random(block_lines)
    pieces = ["a", ",", '"', '""', ',"', '",', "\r", "", " "]
    files = {n: ["".join(draw.choices(pieces, k=draw.randrange(6))) for _ in range(draw.randrange(1, 14))] for n in range(300)}
    rows = [(n * 100 + i, n, f"{n}.csv", "register", i, line) for n, lines in files.items() for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, LINES).repartition(6)
    found, rejected = {}, set()
    for r in join_records(table, block_lines).orderBy("line_id").collect():
        assert r.line_id == r.upload_id * 100 + r.line_no
        if r.unclosed:
            rejected.add(r.upload_id)
        else:
            found.setdefault(r.upload_id, []).append((r.line_no, r.last_line, r.line))
    expected = {n: read_characters(lines) for n, lines in files.items()}
    assert rejected == {n for n, records in expected.items() if records is None}
    assert 50 < len(rejected) < 250
    assert found == {n: records for n, records in expected.items() if records is not None}


def test_files_without_line_breaks_in_fields_read_as_before(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    by_line = uploads.lenient_csv_lines(spark, data_dir)
    by_record = uploads.read_multiline_uploads(spark, data_dir)
    assert by_record.where("first_line <> last_line").count() == 0
    lines = by_record.select("line_id", "upload_id", "side", F.col("first_line").alias("line_no"), "fields")
    assert by_line.exceptAll(lines).count() == lines.exceptAll(by_line).count() == 0


def test_files_on_disk_keep_line_breaks_in_fields(spark, tmp_path):
    head = "GSTIN,Date,Name,Number,Supplier,Value,C,S,I\n"
    row = '27AAAAA0000A1Z5,27-Jul-2018,{},INV1,27ABCDE1234F1Z5,1000,90,90,0\n'
    (tmp_path / "a.csv").write_text(head + row.format('"One, Main\n\nRoad"') + row.format("Two"))
    (tmp_path / "b.csv").write_text(head + row.format('"never closed'))
    good, bad = read_register(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], upload_id=3)
    assert [r.customer_name for r in good.orderBy("row_id").collect()] == ["One, Main\n\nRoad", "Two"]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "unclosed_quote")]
