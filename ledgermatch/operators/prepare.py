"""Building the stacked ledger and the cleaned values every match stage reads.

Both ledgers are put into one table with a ``Datasource`` column (``Invoice``
for the company's purchase register, ``Portal`` for the tax portal's record),
so that every rule is written once.  Cleaning is row-local except for the two
duplicate checks, which use the bucketed positions of
:mod:`ledgermatch.operators.ordinals`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.amounts import AMOUNT, round_amount, total_tax
from ledgermatch.functions.dates import fiscal_year, parse_invoice_date
from ledgermatch.functions.invoice import normalize_invoice_no, valid_gstin
from ledgermatch.operators.ordinals import (
    DEFAULT_BUCKET_WIDTH,
    SIDE,
    keyed_positions,
    window_positions,
)
from ledgermatch.session import materialize

REGISTER = "Invoice"
PORTAL = "Portal"

# Columns of the stacked ledger, in order.
LEDGER_COLUMNS = (
    SIDE,
    "run_id",
    "row_id",
    "gstin",
    "ctinno",
    "invoiceno",
    "invoice_date",
    "taxablevalue",
    "cgst",
    "sgst",
    "igst",
    "rate",
)

# Text used for a missing id or number inside keys and reports.
MISSING_TEXT = "0"


@dataclass(frozen=True)
class ReconcileOptions:
    """Settings of one reconciliation.

    * ``tolerance`` — largest absolute tax difference that still matches.
    * ``per_run`` — reconcile each ``run_id`` alone (true) or all lines as one run.
    * ``fiscal_years`` — ``(first, last)`` start years to label; other dates get ``'0'``.
    * ``bucket_width`` — lines of one side per window bucket (see ``ordinals``).
    * ``strict_dates`` — fail on register date text that no reading accepts.
    * ``materialize`` — write each keyed step once and continue from the copy
      (see :func:`ledgermatch.session.materialize`); keeps plans short.
    * ``large_supplier_lines`` — a supplier of a run with more lines than this
      is matched through bounded buckets; smaller ones through local windows.
    * ``lines_per_task`` — lines of small suppliers that one task should hold at
      most; more lines are dealt over more tasks, so that their sorts fit in memory.
    * ``windowed`` — the lines are partitioned by (run, supplier) and every
      key group fits one task: use window functions and no extra shuffles.
    * ``version`` — a column that tells versions of the same ledgers apart.  All
      are reconciled together, and lines of different versions never meet.
    """

    tolerance: float | Column = 10
    per_run: bool = True
    fiscal_years: tuple[int, int] | None = None
    bucket_width: int = DEFAULT_BUCKET_WIDTH
    strict_dates: bool = True
    materialize: bool = True
    large_supplier_lines: int = 2_000_000
    lines_per_task: int = 250_000
    windowed: bool = False
    version: str | None = None

    @property
    def version_key(self) -> tuple[str, ...]:
        return (self.version,) if self.version else ()


def step(df: DataFrame, name: str, options: ReconcileOptions) -> DataFrame:
    """Continue from a written copy of ``df`` when the options ask for it.

    Windowed plans have no self-joins and stay linear, so they are not cut.
    """
    return materialize(df, name) if options.materialize and not options.windowed else df


def positions(rows: DataFrame, keys, options: ReconcileOptions, **kw) -> DataFrame:
    """Key positions and totals by the method the options choose (see ``ordinals``)."""
    keys = (*keys, *options.version_key)
    if options.windowed:
        kw.pop("extend", None)
        return window_positions(rows, keys, **kw)
    return keyed_positions(rows, keys, width=options.bucket_width, **kw)


def register_ledger(register: DataFrame, *, strict_dates: bool = True) -> DataFrame:
    """Register lines in the stacked layout; the free-text date is parsed."""
    return register.select(
        F.lit(REGISTER).alias(SIDE),
        F.col("run_id").cast("long"),
        F.col("row_id").cast("long"),
        F.col("gstin").cast("string"),
        F.col("ctinno").cast("string"),
        F.col("invoiceno").cast("string"),
        _as_date(F.col("invoice_date"), register.schema["invoice_date"].dataType, strict_dates),
        *[F.col(c).cast(AMOUNT).alias(c) for c in ("taxablevalue", "cgst", "sgst", "igst")],
        F.lit(None).cast(AMOUNT).alias("rate"),
    )


def portal_ledger(portal: DataFrame, *, strict_dates: bool = True) -> DataFrame:
    """Portal lines in the stacked layout; the date is used as stored."""
    return portal.select(
        F.lit(PORTAL).alias(SIDE),
        F.col("run_id").cast("long"),
        F.col("row_id").cast("long"),
        F.col("gstin").cast("string"),
        F.col("ctinno").cast("string"),
        F.col("invoiceno").cast("string"),
        _as_date(F.col("invoice_date"), portal.schema["invoice_date"].dataType, strict_dates),
        *[F.col(c).cast(AMOUNT).alias(c) for c in ("taxablevalue", "cgst", "sgst", "igst", "rate")],
    )


def _as_date(col: Column, dtype, strict: bool) -> Column:
    if dtype.simpleString() == "string":
        return parse_invoice_date(col, strict=strict).alias("invoice_date")
    return col.cast("date").alias("invoice_date")


def stack_ledgers(portal: DataFrame, register: DataFrame) -> DataFrame:
    """Union all of the two stacked ledgers, portal first; repeated lines are kept."""
    return portal.unionByName(register)


def fill_missing(register: DataFrame) -> DataFrame:
    """Register lines with every missing text as ``'0'`` and every missing amount as 0.

    Adds ``FY`` (``'0'`` for a missing date) and ``invoice_missing`` (the
    number was null; an existing ``'0'`` is not missing).
    """
    text = ("gstin", "customer_name", "invoiceno", "ctinno")
    amounts = ("taxablevalue", "cgst", "sgst", "igst")
    date = parse_invoice_date(F.col("invoice_date"))
    return register.select(
        "row_id",
        "run_id",
        *[F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias(c) for c in text],
        *[F.coalesce(F.col(c), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias(c) for c in amounts],
        fiscal_year(date).alias("FY"),
        F.col("invoiceno").isNull().alias("invoice_missing"),
    )


def base_ledger(ledger: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """Row-local cleaning of the stacked ledger, narrowed to what matching and reports read.

    Keeps ``Datasource``, ``run_id``, ``row_id`` and the reported pass-through
    columns (``gstin``, ``invoice_date``, ``cgst``, ``sgst``, ``igst``) and adds
    the key parts (``run_key``, ``ctinno_key``, ``invoiceno_key``, ``rate_key``;
    missing ids and numbers become ``'0'``), ``FY``, ``tv`` (rounded taxable
    value), ``raw_tax``, ``valid_id``, ``invoice_missing`` and ``norm`` (the
    normalized number).  Every later step shuffles these rows, so nothing else
    is carried.
    """
    run_key = F.col("run_id") if options.per_run else F.lit(0).cast("long")
    return ledger.select(
        SIDE,
        "run_id",
        "row_id",
        "gstin",
        "invoice_date",
        "cgst",
        "sgst",
        "igst",
        run_key.alias("run_key"),
        F.coalesce("ctinno", F.lit(MISSING_TEXT)).alias("ctinno_key"),
        F.coalesce("invoiceno", F.lit(MISSING_TEXT)).alias("invoiceno_key"),
        F.coalesce("rate", F.lit(0).cast(AMOUNT)).alias("rate_key"),
        fiscal_year(F.col("invoice_date"), options.fiscal_years).alias("FY"),
        round_amount(F.coalesce("taxablevalue", F.lit(0).cast(AMOUNT))).alias("tv"),
        total_tax(F.col("cgst"), F.col("sgst"), F.col("igst")).alias("raw_tax"),
        valid_gstin(F.col("ctinno")).alias("valid_id"),
        F.col("invoiceno").isNull().alias("invoice_missing"),
        normalize_invoice_no(F.col("invoiceno")).alias("norm"),
    )


def clean_ledger(ledger: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """:func:`base_ledger` plus the exact duplicate check and the first cleaned tax.

    Adds ``dup1`` and ``tax1``: the raw tax, set to 0 on repeats, on negative
    totals and on lines without a number, then rounded to whole rupees.
    """
    return by_supplier_size(base_ledger(ledger, options), options, clean_steps)


def clean_steps(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """The duplicate check and ``tax1`` on lines that already went through :func:`base_ledger`."""
    rows = step(flag_exact_duplicates(rows, options), "exact_duplicates", options)
    return rows.withColumn(
        "tax1",
        round_amount(
            F.when(
                F.col("dup1") | (F.col("raw_tax") < 0) | F.col("invoice_missing"),
                F.lit(0).cast(AMOUNT),
            ).otherwise(F.col("raw_tax"))
        ),
    )


def fully_cleaned(ledger: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """:func:`clean_ledger` plus the normalized duplicate check: adds ``dup2`` and ``tax2``."""
    return by_supplier_size(
        base_ledger(ledger, options),
        options,
        lambda rows, opts: flag_normalized_duplicates(clean_steps(rows, opts), opts),
    )


EXACT_DUPLICATE_KEY = ("run_key", SIDE, "ctinno_key", "invoiceno_key", "FY", "tv", "raw_tax", "rate_key")
NORMALIZED_DUPLICATE_KEY = ("run_key", SIDE, "ctinno_key", "norm", "FY", "tv", "tax1", "rate_key")


def flag_exact_duplicates(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """``dup1``: a later line (by row_id) equal in supplier, number, year, rounded value and raw tax.

    Portal lines must also have the same rate.  The first of the group stays
    false.  ``dup1_first_row_id`` is the group's first row_id.
    """
    ranked = positions(rows, EXACT_DUPLICATE_KEY, options, side=None, prefix="__d1_", with_first=True)
    return ranked.withColumns(
        {"dup1": F.col("__d1_k") > 1, "dup1_first_row_id": F.col("__d1_first")}
    ).drop("__d1_k", "__d1_n_own", "__d1_first")


def flag_normalized_duplicates(rows: DataFrame, options: ReconcileOptions = ReconcileOptions()) -> DataFrame:
    """``dup2``: ``dup1`` or a later line equal in supplier, normalized number, year, value and ``tax1``.

    Also sets ``tax2`` (0 for duplicates, else ``tax1``) and
    ``dup2_first_row_id``, the normalized group's first row_id.
    """
    ranked = positions(rows, NORMALIZED_DUPLICATE_KEY, options, side=None, prefix="__d2_", with_first=True)
    dup2 = F.col("dup1") | (F.col("__d2_k") > 1)
    return ranked.withColumns(
        {
            "dup2": dup2,
            "dup2_first_row_id": F.col("__d2_first"),
            "tax2": F.when(dup2, F.lit(0).cast("long")).otherwise(F.col("tax1")),
        }
    ).drop("__d2_k", "__d2_n_own", "__d2_first")


# Every match and duplicate key starts with these, so a supplier's lines never
# meet another supplier's lines.
SUPPLIER_KEY = ("run_key", "ctinno_key")


def by_supplier_size(
    rows: DataFrame,
    options: ReconcileOptions,
    pipeline: Callable[[DataFrame, ReconcileOptions], DataFrame],
) -> DataFrame:
    """Run ``pipeline`` on the lines of small and of large suppliers by different methods.

    Lines of suppliers with at most ``options.large_supplier_lines`` lines in
    their run are shuffled once by (run, supplier) and matched with local
    window functions.  Lines of larger suppliers go through the bucketed
    positions, which bound every task however large one key is.  The list
    of large suppliers has at most (lines / threshold) entries, so it is
    broadcast to split the lines without a shuffle.

    Small suppliers are dealt over as many tasks as their lines need
    (``options.lines_per_task``), and at least the session's shuffle partitions.
    """
    supplier = list(SUPPLIER_KEY)
    counts = rows.groupBy(*supplier).agg(F.count(F.lit(1)).alias("__lines"))
    large = counts.filter(F.col("__lines") > options.large_supplier_lines).select(
        *supplier, F.lit(True).alias("__large")
    )
    windowed = replace(options, windowed=True)
    lines, most = counts.agg(F.coalesce(F.sum("__lines"), F.lit(0)), F.coalesce(F.max("__lines"), F.lit(0))).first()
    # The one shuffle every later window reads and sorts.
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines // options.lines_per_task))
    if most <= options.large_supplier_lines:
        return pipeline(rows.repartition(parts, *supplier), windowed)
    marked = rows.join(F.broadcast(large), supplier, "left")
    small = marked.filter(F.col("__large").isNull()).drop("__large").repartition(parts, *supplier)
    big = marked.filter(F.col("__large")).drop("__large")
    bucketed = replace(options, windowed=False)
    return pipeline(small, windowed).unionByName(pipeline(big, bucketed))
