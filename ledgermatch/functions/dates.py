"""Invoice dates and fiscal years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings tried in order on the whole text; the first that gives a real date
# wins.  Each entry is (shape the text must have, Spark pattern for the part
# that holds the date).  Month-first comes before day-first, so 03/04/2018 is
# 4 March and 13/04/2018 is 13 April.
DATE_READINGS = (
    (r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$", "yyyy-MM-dd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
)


def try_parse_invoice_date(text: Column) -> Column:
    """Date read from free text by the ordered readings; null when none reads.

    Impossible dates (month 13, 30 February) do not read.  A trailing time
    after an ISO date is dropped.
    """
    date_part = F.split(text, " ").getItem(0)
    readings = [
        F.when(text.rlike(shape), F.try_to_date(date_part, fmt))
        for shape, fmt in DATE_READINGS
    ]
    return F.coalesce(*readings)


def parse_invoice_date(text: Column, *, strict: bool = True) -> Column:
    """Date read from free text; with ``strict`` an unreadable non-null text fails the job.

    The failure is part of the value, so every column derived from the date
    (the fiscal year, and through it every match key) carries the check.
    """
    parsed = try_parse_invoice_date(text)
    if not strict:
        return parsed
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("unreadable invoice date: "), text)).cast("date"),
        )
        .otherwise(parsed)
    )


def fiscal_year(date: Column, years: tuple[int, int] | None = None) -> Column:
    """April-to-March fiscal year label such as ``2017-18``; ``'0'`` for a null date.

    With ``years=(first, last)`` only fiscal years starting in ``first`` to
    ``last`` are labelled and every other date gets ``'0'``.
    """
    start = F.year(F.add_months(date, -3))
    label = F.when(
        date.isNotNull(), F.format_string("%d-%02d", start, F.pmod(start + 1, F.lit(100)))
    )
    if years is not None:
        first, last = years
        label = F.when(start.between(first, last), label)
    return F.coalesce(label, F.lit("0"))
