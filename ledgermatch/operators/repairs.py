"""Repairing a purchase register from the portal's record of the same run.

Suppliers file their own invoices, so the portal has supplier ids, dates and
invoice numbers as they should be.  Each repair is decided on distinct ids, dates
or numbers, never on pairs of lines, and then joined to the register lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.dates import fiscal_year
from ledgermatch.functions.invoice import GSTIN_LENGTH, normalize_invoice_no

# A supplier id cut short by one character can still be told apart.
SHORTEST_ID = GSTIN_LENGTH - 1

_SLASHED = r"^\d{1,2}/\d{1,2}/\d{4}$"
_INVOICE_KEY = ("run_id", "ctinno", "norm")


def bare_id(ctinno: Column) -> Column:
    """The id without white space of any kind, a-z in upper case."""
    return F.translate(F.regexp_replace(ctinno, r"(?U)\s", ""), ascii_lowercase, ascii_uppercase)


def id_repairs(register: DataFrame, portal: DataFrame) -> DataFrame:
    """(run_id, ctinno, repaired_ctinno) for register ids that the portal lacks and that begin exactly one of its ids."""
    known = portal.select("run_id", "ctinno").where("ctinno is not null").distinct()
    unknown = register.select("run_id", "ctinno").where("ctinno is not null").distinct().join(known, ["run_id", "ctinno"], "left_anti")
    whole = known.where(F.length("ctinno") == GSTIN_LENGTH).withColumn("bare", bare_id(F.col("ctinno"))).where(F.length("bare") >= SHORTEST_ID)
    beginnings = F.transform(F.sequence(F.lit(SHORTEST_ID), F.length("bare")), lambda n: F.substring("bare", F.lit(1), n))
    index = whole.select("run_id", "ctinno", F.explode(beginnings).alias("bare")).groupBy("run_id", "bare")
    index = index.agg(F.min("ctinno").alias("repaired_ctinno"), F.max("ctinno").alias("last")).where("repaired_ctinno = last").drop("last")
    return unknown.withColumn("bare", bare_id(F.col("ctinno"))).join(index, ["run_id", "bare"]).select("run_id", "ctinno", "repaired_ctinno")


def with_repaired_ids(register: DataFrame, portal: DataFrame) -> DataFrame:
    """The register lines with ``repaired_ctinno``, null where the id stays."""
    return register.join(id_repairs(register, portal), ["run_id", "ctinno"], "left")


def _invoice_norm() -> Column:
    """The normalized number where it can identify an invoice, else null."""
    norm = normalize_invoice_no(F.col("invoiceno"))
    return F.when(F.col("ctinno").isNotNull() & F.col("invoiceno").isNotNull() & (norm != ""), norm).alias("norm")


def with_settled_dates(register: DataFrame, portal: DataFrame) -> DataFrame:
    """The register lines with both readings of a slashed date and which of them holds.

    Adds ``month_first`` and ``day_first`` (null unless the text reads both ways,
    with different dates), ``reads_day_first`` and ``by_evidence``.  The
    portal's dates of the same supplier and number decide; without any, or when both
    readings are equally near, the run's other ambiguous lines do, by majority.
    """
    text = F.when(F.col("invoice_date").rlike(_SLASHED), F.col("invoice_date"))
    lines = register.withColumns({"month_first": F.try_to_date(text, "M/d/yyyy"), "day_first": F.try_to_date(text, "d/M/yyyy"), "norm": _invoice_norm()})
    ambiguous = F.coalesce(F.col("month_first") != F.col("day_first"), F.lit(False))
    lines = lines.withColumns({c: F.when(ambiguous, F.col(c)) for c in ("month_first", "day_first")})

    readings = [*_INVOICE_KEY, "month_first", "day_first"]
    asked = lines.where("month_first is not null and norm is not null").groupBy(*readings).agg(F.count(F.lit(1)).alias("lines"))
    filed = portal.select("run_id", "ctinno", _invoice_norm(), "invoice_date").where("invoice_date is not null and norm is not null").distinct()

    def distance(reading: str) -> Column:
        return F.min(F.abs(F.date_diff(F.col(reading), F.col("invoice_date"))))

    nearest = asked.join(filed, list(_INVOICE_KEY)).groupBy(*readings, "lines").agg((distance("month_first") - distance("day_first")).alias("nearer"))
    evidence = nearest.where("nearer <> 0").withColumn("evidence", F.col("nearer") > 0)
    leads = F.sum(F.when(F.col("evidence"), F.col("lines")).otherwise(-F.col("lines"))) > 0
    majority = evidence.groupBy("run_id").agg(leads.alias("majority"))
    lines = lines.join(evidence.select(*readings, "evidence"), readings, "left")
    # One row per run: sent to every task, so that no run's lines are brought together in one.
    lines = lines.join(F.broadcast(majority), "run_id", "left")
    day_first = F.col("month_first").isNotNull() & F.coalesce("evidence", "majority", F.lit(False))
    return lines.select(*register.columns, "month_first", "day_first", day_first.alias("reads_day_first"), F.col("evidence").isNotNull().alias("by_evidence"))


def with_filed_numbers(register: DataFrame, portal: DataFrame) -> DataFrame:
    """The register lines with ``filed_invoiceno``: the one way the portal writes the number, null if there is none or several.

    ``invoice_date`` must be a date: numbers are compared within a fiscal year.
    """
    keys = [*_INVOICE_KEY, "FY"]
    filed = portal.select("run_id", "ctinno", _invoice_norm(), fiscal_year(F.col("invoice_date")).alias("FY"), "invoiceno").where("norm is not null")
    only = filed.groupBy(*keys).agg(F.min("invoiceno").alias("filed_invoiceno"), F.max("invoiceno").alias("last"))
    only = only.where("filed_invoiceno = last").drop("last")
    lines = register.withColumns({"norm": _invoice_norm(), "FY": fiscal_year(F.col("invoice_date"))})
    return lines.join(only, keys, "left").select(*register.columns, "filed_invoiceno")
