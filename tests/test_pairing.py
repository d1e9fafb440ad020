"""Pairing by key and position, and reading CSV files from disk."""

from __future__ import annotations

import os

from ledgermatch.operators.pairing import (
    distinct_keys,
    flag_counterpart_exists,
    group_total,
    occurrence_number,
    pair_by_occurrence,
)
from ledgermatch.sources.csv_files import LINES_PER_FILE, read_csv_lines, read_register

LEFT = [("s1", "A", 1, 10), ("s1", "A", 4, 20), ("s1", "A", 6, 30), ("s1", "B", 7, 5)]
RIGHT = [("s1", "A", 2, 11), ("s1", "A", 3, 21), ("s1", "C", 9, 1)]
SCHEMA = "sup string, inv string, row_id bigint, tax bigint"


def test_occurrence_and_group_total(spark):
    df = spark.createDataFrame(LEFT, SCHEMA)
    got = {r.row_id: (r.occurrence, r.group_total) for r in group_total(occurrence_number(df, ["sup", "inv"], width=2), ["sup", "inv"], "tax").collect()}
    assert got == {1: (1, 60), 4: (2, 60), 6: (3, 60), 7: (1, 5)}


def test_pairs_never_multiply(spark):
    left, right = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    pairs = {r.row_id: (r.occurrence, r.partner_value, r.partner_row_id) for r in pair_by_occurrence(left, right, ["sup", "inv"], "tax").collect()}
    assert pairs == {1: (1, 11, 2), 4: (2, 21, 3), 6: (3, None, None), 7: (1, None, None)}
    flags = {r.row_id: r.has_counterpart for r in flag_counterpart_exists(left, right, ["sup", "inv"]).collect()}
    assert flags == {1: True, 4: True, 6: False, 7: False}
    assert sorted(tuple(r) for r in distinct_keys(left, ["sup", "inv"]).collect()) == [("s1", "A"), ("s1", "B")]


def test_read_register_files(spark, scratch_dir):
    # A small register file invented for the test, with a short line, an over-long line and a junk date.
    path = os.path.join(scratch_dir, "register.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("GSTIN,Date,Name,No,Supplier,Value,CGST,SGST,IGST\r\n")
        fh.write("29AAAAA0000A1Z5,03/04/2018,S,INV-1,27AAAAA0001A1Z5,100,9,9,0\r\n")
        fh.write("29AAAAA0000A1Z5,TBD,S,INV-2,27AAAAA0001A1Z5,100,9,9,0\r\n")
        fh.write("29AAAAA0000A1Z5,05-Apr-2018,S,INV-3,27AAAAA0001A1Z5,100,9,9,0,7\r\n")
        fh.write("29AAAAA0000A1Z5,2018-04-06,S\r\n")
    good, bad = read_register(spark, [path])
    rows = sorted(good.collect(), key=lambda r: r.row_id)
    assert [r.invoiceno for r in rows] == ["INV-1", None]
    assert str(rows[0].invoice_date) == "2018-03-04"
    assert sorted(r.reason for r in bad.collect()) == ["bad_date", "too_many_fields"]


def test_line_numbers_across_blocks(spark, scratch_dir):
    # Two files of numbered filler lines, split into many small byte blocks so no file is read whole by one task.
    paths = []
    for f, count in enumerate((300, 41)):
        path = os.path.join(scratch_dir, f"lines{f}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            for i in range(count):
                fh.write(f"file{f},line{i + 1}," + "x" * (i % 13) + "\n")
        paths.append(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        rows = read_csv_lines(spark, paths, "register", 5).collect()
        blocks = spark.read.text(paths[0]).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert blocks > 10
    assert len(rows) == 341
    for r in rows:
        f, line = r.line.split(",")[:2]
        assert line == f"line{r.line_no}"
        assert r.line_id == int(f[4:]) * LINES_PER_FILE + r.line_no
        assert r.upload_id == 5 and r.side == "register"
    assert len({r.line_id for r in rows}) == 341
