"""Reading uploaded CSV files that arrive as one table row per physical line.

Fields are split with a regular expression inside Spark, so a file's lines
are parsed in parallel wherever they sit.  The rules are lenient in the way
spreadsheet exports need:

* one trailing carriage return is removed; lines then empty are skipped;
* a field that opens with a double quote runs to its closing quote, a doubled
  quote inside stands for one quote, and the quotes are removed;
* a line with more fields than the file's width is dropped unless its first
  surplus field is empty (then only the first fields are kept); a shorter
  line is padded with nulls;
* a field equal to one of the usual null tokens becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.dates import try_parse_invoice_date

# Field texts read as missing values (exact, case-sensitive, untrimmed).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Column names by position.
REGISTER_CSV_COLUMNS = (
    "gstin",
    "invoice_date",
    "customer_name",
    "invoiceno",
    "ctinno",
    "taxablevalue",
    "cgst",
    "sgst",
    "igst",
)
PORTAL_CSV_COLUMNS = (
    "gstin",
    "period",
    "ctinno",
    "customer_name",
    "counter_filing_status",
    "invoiceno",
    "invoice_value",
    "invoice_date",
    "placeofsupply",
    "invoicetype",
    "reversecharge",
    "num",
    "rate",
    "taxablevalue",
    "igst",
    "cgst",
    "sgst",
    "cess",
)
REGISTER_AMOUNTS = ("taxablevalue", "cgst", "sgst", "igst")
PORTAL_AMOUNTS = ("invoice_value", "rate", "taxablevalue", "igst", "cgst", "sgst", "cess")

SIDE_COLUMNS = {"register": REGISTER_CSV_COLUMNS, "portal": PORTAL_CSV_COLUMNS}
SIDE_AMOUNTS = {"register": REGISTER_AMOUNTS, "portal": PORTAL_AMOUNTS}

# One raw field: a quoted part (its closing quote may be missing) with any
# unquoted tail, or plain text without commas.  Possessive repeats keep the
# matcher's stack flat on long fields.  Every field follows a comma, as the
# line gets one in front.
IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf',("{IN_QUOTES}"?[^,]*+|[^,]*+)'
_QUOTED = rf'(?s)^"({IN_QUOTES})"?(.*)$'

FILE_KEY = ("upload_id", "side")


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), 1)


def unquote(field: Column) -> Column:
    """Field text with its quotes removed and doubled quotes made single."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    tail = F.regexp_extract(field, _QUOTED, 2)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def null_token(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file with its split fields and what happens to it.

    Adds ``width`` (9 for register files, 18 for portal files), ``n_fields``,
    ``values`` (unquoted fields), ``status`` (``header``, ``blank``,
    ``kept``, ``dropped`` or, for a row marked so, ``unclosed``), ``padded`` and ``fields`` (``width`` values with
    null tokens as null; set on kept lines).
    """
    text = strip_carriage_return(F.col("line"))
    width = F.when(F.col("side") == "register", F.lit(len(REGISTER_CSV_COLUMNS))).otherwise(
        F.lit(len(PORTAL_CSV_COLUMNS))
    )
    rows = lines.select(
        "*",
        text.alias("text"),
        width.alias("width"),
        F.transform(raw_fields(text), unquote).alias("values"),
    ).withColumn("n_fields", F.size("values"))
    surplus_empty = F.coalesce(F.get(F.col("values"), F.col("width")) == "", F.lit(False))
    unclosed = F.col("unclosed") if "unclosed" in lines.columns else F.lit(False)
    status = (
        F.when(unclosed, F.lit("unclosed"))
        .when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when((F.col("n_fields") > F.col("width")) & ~surplus_empty, F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    padded_values = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda i: null_token(F.get(F.col("values"), i)),
    )
    rows = rows.withColumn("status", status)
    return rows.withColumn("padded", (F.col("status") == "kept") & (F.col("n_fields") < F.col("width"))).withColumn(
        "fields", F.when(F.col("status") == "kept", padded_values)
    )


def file_headers(split: DataFrame) -> DataFrame:
    """Per file: header width, whether it fits the side, and a leading byte-order mark."""
    headers = split.filter(F.col("status") == "header")
    return headers.select(
        *FILE_KEY,
        F.col("n_fields").cast("int").alias("header_fields"),
        (F.col("n_fields") == F.col("width")).alias("header_ok"),
        F.col("line").startswith("﻿").alias("bom"),
    )


def file_check(split: DataFrame) -> DataFrame:
    """Per file: header width and bom, and counts of data, kept, padded, dropped and blank lines."""
    counts = split.groupBy(*FILE_KEY).agg(
        F.first("file_name").alias("file_name"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.count(F.when(F.col("status") == "kept", F.lit(1))).alias("kept"),
        F.count(F.when(F.col("padded"), F.lit(1))).alias("padded"),
        F.count(F.when(F.col("status") == "dropped", F.lit(1))).alias("dropped"),
        F.count(F.when(F.col("status") == "blank", F.lit(1))).alias("blank"),
    )
    return counts.join(file_headers(split), list(FILE_KEY), "left").select(
        "upload_id", "side", "file_name", "header_fields", "header_ok", "bom",
        "data_lines", "kept", "padded", "dropped", "blank",
    )


def read_amount(text: Column) -> Column:
    """Number text as decimal(18,2), rounded half up; null when it does not read."""
    return F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")


def typed_ledger(split: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine) for one side's files.

    Files whose header width is wrong, or that end inside a quoted field, are rejected whole.  A kept line whose
    amount or date text does not read goes to quarantine with the reason; the
    other kept lines become typed rows with ``row_id = line_id``.
    """
    return split_checked(checked_lines(split, side), side)


def split_checked(checked: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine) from the output of :func:`checked_lines`."""
    columns = SIDE_COLUMNS[side]
    good = checked.filter(F.col("reason").isNull()).select(
        F.col("line_id").alias("row_id"), "upload_id", *columns
    )
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "line_id", "upload_id", "file_name", "line_no", "line", "reason"
    )
    return good, quarantine


def checked_lines(split: DataFrame, side: str) -> DataFrame:
    """Data lines of one side's files, typed, with the reason they cannot be used (null if they can)."""
    columns, amounts = SIDE_COLUMNS[side], SIDE_AMOUNTS[side]
    lines = split.filter(F.col("side") == side)
    headers = file_headers(lines).select(*FILE_KEY, "header_ok")
    lines = lines.filter((F.col("line_no") > 1) | (F.col("status") == "unclosed")).join(headers, list(FILE_KEY), "left")
    values = {name: F.col("fields")[i] for i, name in enumerate(columns)}
    typed = {name: values[name] for name in columns}
    problems = []
    for name in amounts:
        typed[name] = read_amount(values[name])
        problems.append(F.when(values[name].isNotNull() & typed[name].isNull(), F.lit(f"bad_amount:{name}")))
    typed["invoice_date"] = try_parse_invoice_date(values["invoice_date"])
    problems.insert(0, F.when(values["invoice_date"].isNotNull() & typed["invoice_date"].isNull(), F.lit("bad_date")))
    reason = (
        F.when(F.col("status") == "unclosed", F.lit("unclosed_quote"))
        .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("header_width"))
        .when(F.col("status") == "dropped", F.lit("too_many_fields"))
        .otherwise(F.coalesce(*problems))
    )
    return lines.filter(F.col("status").isin("kept", "dropped", "unclosed")).select(
        F.col("line_id"),
        F.col("upload_id"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        reason.alias("reason"),
        *[typed[name].alias(name) for name in columns],
    )
