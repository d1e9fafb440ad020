"""Lenient CSV splitting and the typed ledgers read from uploaded lines."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.plans import uploads
from ledgermatch.sources.uploads import file_check, split_lines, typed_ledger

LINE_SCHEMA = "line_id bigint, upload_id bigint, file_name string, side string, line_no int, line string"

# Every CSV line below is made up for the test, including the tax ids.
HEADER = "GSTIN,Invoice Date,Supplier Name,Invoice No,Supplier GSTIN,Taxable Value,CGST,SGST,IGST"


def upload(spark, lines, side="register", upload_id=1, first_id=1):
    rows = [(first_id + i, upload_id, f"{side}.csv", side, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_split_rules(spark):
    lines = [
        HEADER,
        "ok,1,2,3,4,5,6,7,8",
        "short,1",
        "long,1,2,3,4,5,6,7,8,9",
        "long,1,2,3,4,5,6,7,8,",
        '"q,x",1,2,3,4,5,6,7,8',
        "NA,1,2,3,4,5,6,7,8",
        '"a ""b""",#N/A, x ,3,4,5,6,7,8',
        "\r",
        "",
        "end,1,2,3,4,5,6,7,8\r",
    ]
    split = split_lines(upload(spark, lines)).orderBy("line_id").collect()
    status = [r.status for r in split]
    assert status == ["header", "kept", "kept", "dropped", "kept", "kept", "kept", "kept", "blank", "blank", "kept"]
    fields = {r.line_no: r.fields for r in split if r.status == "kept"}
    assert fields[2][0] == "ok" and len(fields[2]) == 9
    assert fields[3] == ["short", "1"] + [None] * 7
    assert fields[5] == ["long", "1", "2", "3", "4", "5", "6", "7", "8"]
    assert fields[6][0] == "q,x"
    assert fields[7][0] is None
    assert fields[8][:3] == ['a "b"', None, " x "]
    assert fields[11][8] == "8"


def test_file_check_counts(spark):
    lines = [HEADER, "a,1", "b,1,2,3,4,5,6,7,8,9", "", "c,1,2,3,4,5,6,7,8"]
    check = file_check(split_lines(upload(spark, lines))).first()
    assert (check.header_fields, check.header_ok, check.bom) == (9, True, False)
    assert (check.data_lines, check.kept, check.padded, check.dropped, check.blank) == (4, 2, 1, 1, 1)
    assert check.kept + check.dropped + check.blank == check.data_lines


def test_typed_register_and_quarantine(spark):
    lines = [
        "﻿" + HEADER,
        "29AAAAA0000A1Z5,03/04/2018,S,INV-1,27AAAAA0001A1Z5,100.005,9,9,",
        "29AAAAA0000A1Z5,TBD,S,INV-2,27AAAAA0001A1Z5,100,9,9,0",
        "29AAAAA0000A1Z5,2018-04-05,S,INV-3,27AAAAA0001A1Z5,abc,9,9,0",
        "29AAAAA0000A1Z5,,S,NA,27AAAAA0001A1Z5,,,,",
    ]
    good, bad = typed_ledger(split_lines(upload(spark, lines)), "register")
    good = {r.row_id: r for r in good.collect()}
    bad = {r.line_id: r.reason for r in bad.collect()}
    assert sorted(good) == [2, 5]
    assert str(good[2].invoice_date) == "2018-03-04"
    assert good[2].taxablevalue == Decimal("100.01")
    assert good[2].igst is None
    assert good[5].invoiceno is None and good[5].invoice_date is None
    assert bad == {3: "bad_date", 4: "bad_amount:taxablevalue"}


def test_wrong_header_rejects_the_file(spark):
    lines = ["a,b,c", "29AAAAA0000A1Z5,03/04/2018,S,INV-1,27AAAAA0001A1Z5,1,1,1,1"]
    good, bad = typed_ledger(split_lines(upload(spark, lines)), "register")
    assert good.count() == 0
    assert [r.reason for r in bad.collect()] == ["header_width"]


def test_portal_dates_day_first(spark):
    header = ",".join(f"h{i}" for i in range(18))
    row = "G,012018,C,N,Y,INV-9,118.00,05-04-2018,27-MH,Regular,N,1,18,100,18,0,0,"
    good, _ = typed_ledger(split_lines(upload(spark, [header, row], side="portal")), "portal")
    r = good.first()
    assert str(r.invoice_date) == "2018-04-05"
    assert r.rate == Decimal("18.00") and r.cess is None
    assert good.filter(F.col("row_id") == 2).count() == 1


def test_fields_agree_with_a_csv_reader(spark):
    lines = [
        HEADER,
        ",27-Jul-2018,Made Up Stores,4,5,6,7,8,9",
        ",,c,4,5,6,7,8,",
        '"' + "x" * 100_000 + '",2,3,4,5,6,7,8,9',
        '"' + '""' * 20_000 + '",2,3,4,5,6,7,8,9',
        '"a,b"tail,2,3,4,5,6,7,8,9',
    ]
    split = split_lines(upload(spark, lines)).where("line_no > 1").orderBy("line_no").collect()
    assert [r["values"] for r in split] == list(csv.reader(lines[1:]))


def test_one_carriage_return_ends_a_line(spark):
    split = split_lines(upload(spark, [HEADER, "\r", "\r\r"])).orderBy("line_no").collect()
    assert [r.status for r in split] == ["header", "blank", "kept"]


def test_every_stored_line_splits_like_a_csv_reader(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "upload_lines.parquet"))
    for row in split_lines(lines).where("text <> ''").select("text", "values").collect():
        assert row["values"] == next(csv.reader([row.text])), row.text


def test_uploads_are_reconciled_from_their_lines(spark, scratch_dir):
    """Made-up files: one matching invoice, one without a first field, an unreadable date and a line that is too long."""
    tax_id, portal_head = "27ABCDE1234F1Z5", ",".join(f"Column {i}" for i in range(18))
    register = [
        HEADER,
        f"27AAAAA0000A1Z5,27-Jul-2018,One,INV1,{tax_id},1000,90,90,0",
        f",28-Jul-2018,One,INV2,{tax_id},500,45,45,0",
        f"27AAAAA0000A1Z5,2018-4-1,One,INV3,{tax_id},500,45,45,0",
        f"27AAAAA0000A1Z5,28-Jul-2018,One,INV4,{tax_id},500,45,45,0,more,again",
    ]
    portal = [portal_head, f"27AAAAA0000A1Z5,072018,{tax_id},One,Y,INV1,1180,27-07-2018,27-Home,Regular,N,1,18,1000,0,90,90,0"]
    rows = upload(spark, register, upload_id=7).unionByName(upload(spark, portal, "portal", 7, 100))
    rows.write.parquet(f"{scratch_dir}/in/upload_lines.parquet")
    found = uploads.reconcile_uploaded_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    totals = {(r.Final_Remarks, r.FY): (r.Invoice, r.Portal) for r in found}
    assert totals[("GrandTotal", "")] == (270, 180)
    assert len(totals) == 3 and (180, 180) in totals.values() and (90, 0) in totals.values()
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert {(r.line_no, r.reason) for r in quarantine} == {(4, "bad_date"), (5, "too_many_fields")}
