"""Row-level functions: dates, fiscal years, rounding, invoice numbers, ids, HTML counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import (
    count_matching_elements,
    fiscal_year,
    normalize_invoice_no,
    parse_invoice_date,
    round_amount,
    strip_invoice_tokens,
    total_tax,
    valid_gstin,
    within_tolerance,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_invoice_date_readings(spark):
    texts = ["03/04/2018", "13/04/2018", "05-Apr-2018", "05-APR-2018", "2018-03-31 10:00:00", "5-4-2018", None]
    got = [r.d for r in one_column(spark, texts).select(parse_invoice_date(F.col("v")).alias("d")).collect()]
    assert got == [
        dt.date(2018, 3, 4),
        dt.date(2018, 4, 13),
        dt.date(2018, 4, 5),
        dt.date(2018, 4, 5),
        dt.date(2018, 3, 31),
        dt.date(2018, 4, 5),
        None,
    ]


@pytest.mark.parametrize("text", ["junk", "31/31/2018", "30/02/2018", "2018-03-31T10:00"])
def test_parse_invoice_date_fails_on_unreadable_text(spark, text):
    with pytest.raises(Exception, match="unreadable invoice date"):
        one_column(spark, [text]).select(parse_invoice_date(F.col("v"))).collect()


def test_fiscal_year(spark):
    dates = [dt.date(2018, 3, 31), dt.date(2018, 4, 1), dt.date(1999, 4, 1), None, dt.date(2021, 4, 1)]
    df = one_column(spark, dates, "date")
    rows = df.select(
        fiscal_year(F.col("v")).alias("any"), fiscal_year(F.col("v"), (2017, 2020)).alias("four")
    ).collect()
    assert [r["any"] for r in rows] == ["2017-18", "2018-19", "1999-00", "0", "2021-22"]
    assert [r["four"] for r in rows] == ["2017-18", "2018-19", "0", "0", "0"]


def test_round_amount_ties_to_even(spark):
    df = one_column(spark, [Decimal("2.5"), Decimal("3.5"), Decimal("-2.5"), Decimal("0.49")], "decimal(18,2)")
    assert [r.r for r in df.select(round_amount(F.col("v")).alias("r")).collect()] == [2, 4, -2, 0]


NORMALIZED = {
    "INV/007/2018-19": "7",
    "2017-2018/45": "45",
    "GST/17-18/0012": "12",
    "15/2019-20": "1520",
    "117-185": "15",
    "12/2017 - 18": "1218",
    "A.12": ".12",
    "ABC": "",
    "000": "",
    "0": "",
    None: "0",
}


def test_normalize_invoice_no(spark):
    df = one_column(spark, list(NORMALIZED))
    got = {r.v: r.n for r in df.select("v", normalize_invoice_no(F.col("v")).alias("n")).collect()}
    assert got == NORMALIZED


def test_strip_keeps_other_punctuation_and_unicode(spark):
    df = one_column(spark, ["A&B-12/x", "१२ab", "2018-19/2018-19"])
    got = [r.s for r in df.select(strip_invoice_tokens(F.col("v")).alias("s")).collect()]
    assert got == ["12", "१२", ""]


def test_valid_gstin(spark):
    df = one_column(spark, ["27AAAAA0001A1Z5", "27AAAAA0001A1Z", "27AAAAA0001A1Z5 ", "27aaaaa0001a1z5", None])
    assert [r.ok for r in df.select(valid_gstin(F.col("v")).alias("ok")).collect()] == [True, False, False, True, False]


def test_total_tax_and_tolerance(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), None, Decimal("2.50"), 100, 110), (None, None, None, 100, 111), (None, None, None, 5, 0)],
        "c decimal(18,2), s decimal(18,2), i decimal(18,2), own bigint, other bigint",
    )
    rows = df.select(
        total_tax(F.col("c"), F.col("s"), F.col("i")).alias("t"),
        within_tolerance(F.col("own"), F.col("other")).alias("m"),
    ).collect()
    assert [r.t for r in rows] == [Decimal("3.50"), Decimal("0.00"), Decimal("0.00")]
    assert [r.m for r in rows] == [True, False, False]


# Page snippets invented for the test: real boxes, and decoys that must not count.
PAGE = """
<textarea title="Write a birthday wish on Asha's timeline"></textarea>
<TEXTAREA rows='1' title='Write a birthday wish on Ravi&#39;s timeline'></TEXTAREA>
<textarea
   data-id="7"
   title="Reminder: Write a birthday wish on Meena"></textarea>
<!-- <textarea title="Write a birthday wish on Hidden"></textarea> -->
<script>var t = '<textarea title="Write a birthday wish on Script">';</script>
<style>textarea[title="Write a birthday wish on Style"] {}</style>
<textarea data-title="Write a birthday wish on Data"></textarea>
<textarea placeholder="Write a birthday wish on Place" title="Write a comment"></textarea>
<div title="Write a birthday wish on Div"></div>
<textarea title="write a birthday wish on lower"></textarea>
<textarea title = "Write a birthday wish on Spaced"></textarea>
"""


def test_count_matching_elements(spark):
    df = spark.createDataFrame([(PAGE,), ("<p>none</p>",), (None,)], "h string")
    got = [
        r.n
        for r in df.select(
            count_matching_elements(F.col("h"), "textarea", "title", "Write a birthday wish on").alias("n")
        ).collect()
    ]
    assert got == [4, 0, 0]


def test_count_links(spark):
    page = '<a href="https://x">1</a><A HREF=\'https://y\'>2</A><a href="http://z">3</a><area href="https://q">'
    df = spark.createDataFrame([(page,)], "h string")
    assert df.select(count_matching_elements(F.col("h"), "a", "href", "https://").alias("n")).first().n == 2
