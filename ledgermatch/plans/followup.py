"""Reports for following up what a reconciliation found: with suppliers, auditors and the tax return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.chains import chain_ends
from ledgermatch.operators.labels import PORTAL_ONLY, REGISTER_ONLY, STAGE_LABELS
from ledgermatch.operators.matching import STAGE_KEYS
from ledgermatch.operators.nearest import day_number, nearest_lines
from ledgermatch.operators.ordinals import SIDE
from ledgermatch.operators.prepare import PORTAL, REGISTER, ReconcileOptions, base_ledger, by_supplier_size, fully_cleaned
from ledgermatch.operators.reconcile import label_lines
from ledgermatch.plans.ledger import labelled_lines, ledger, occurrence_pairs
from ledgermatch.session import materialize
from ledgermatch.sources.tables import portal_lines, register_lines

SIMILAR_TAX = 10
SUM = "decimal(28,2)"


def suggested_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For purchases missing from the portal, the unclaimed portal line most likely to be the same invoice.

    Two of three must agree: supplier, normalized number, and tax within ``SIMILAR_TAX``.
    """
    lines = labelled_lines(spark, data_dir).where(F.col("Final_Remarks").isin(REGISTER_ONLY, PORTAL_ONLY))
    lines = lines.select(
        "run_id", "row_id", "Final_Remarks", "ctinno", F.col("invoiceno_New1").alias("norm"), F.col("totaltax").alias("tax"),
        day_number(F.col("invoice_date")).alias("day"),
    )
    lines = materialize(lines, "one_sided")
    wanted, known = (lines.where(F.col("Final_Remarks") == label) for label in (REGISTER_ONLY, PORTAL_ONLY))
    result, suggestions = wanted, []
    for keys, within in ((["run_id", "ctinno", "norm"], None), (["run_id", "ctinno"], SIMILAR_TAX), (["run_id", "norm"], SIMILAR_TAX)):
        numbered = F.col("norm") != "" if "norm" in keys else F.lit(True)
        name = "_".join(keys)
        near = nearest_lines(wanted.where(numbered), known.where(numbered), keys, within)
        result = result.join(near.withColumnRenamed("near", name), [*keys, "tax", "day"], "left")
        # A line that agrees in all three is found by supplier and number, and comes first.
        all_three = (F.col(name)["difference"] <= SIMILAR_TAX) & F.lit(within is None)
        suggestion = F.struct(
            F.when(all_three, 0).otherwise(1).alias("weaker"), F.col(name).alias("near"),
            F.lit("ctinno" in keys).alias("same_supplier"), F.lit("norm" in keys).alias("same_number"),
        )
        suggestions.append(F.when(F.col(name).isNotNull(), suggestion))
    best = result.select("run_id", F.col("row_id").alias("register_row_id"), "tax", F.least(*suggestions).alias("best")).where("best is not null")
    return best.select(
        "run_id", "register_row_id", F.col("best.near.row_id").alias("portal_row_id"), "best.same_supplier", "best.same_number",
        (F.col("tax") - F.col("best.near.tax")).alias("tax_difference"),
    )


def duplicate_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates that lead to one line through several spellings of its number, and the tax they would have added.

    Copies are counted per line and spelling before chains are followed, so a
    line that was copied a million times is one row from then on.
    """
    is_duplicate = F.col("dup1") | F.col("dup2")
    parent = F.when(F.col("dup1"), F.col("dup1_first_row_id")).otherwise(F.col("dup2_first_row_id"))
    lines = fully_cleaned(ledger(spark, data_dir)).select(
        SIDE, "run_id", "row_id", F.col("ctinno_key").alias("ctinno"), F.col("norm").alias("invoiceno_New1"),
        F.when(~F.col("invoice_missing"), F.col("invoiceno_key")).alias("spelling"), "raw_tax", F.when(is_duplicate, parent).alias("parent"),
    )
    lines = materialize(lines, "duplicates")
    copies = lines.where("parent is not null").groupBy(SIDE, "parent", "spelling").agg(
        F.min("row_id").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum("raw_tax").alias("tax")
    )
    pointed_at = copies.select(SIDE, F.col("parent").alias("row_id")).distinct()
    ends = chain_ends(lines.where("parent is not null").join(pointed_at, [SIDE, "row_id"], "left_semi"))
    copies = copies.join(ends.withColumnRenamed("row_id", "parent"), [SIDE, "parent"], "left").withColumn("end", F.coalesce("end", "parent"))
    starts = lines.where("parent is null").join(copies.select(SIDE, F.col("end").alias("row_id")).distinct(), [SIDE, "row_id"], "left_semi")
    own = starts.select(SIDE, F.col("row_id").alias("end"), "spelling", F.col("row_id").alias("first"), F.lit(1).alias("lines"), F.lit(0).alias("tax"))
    spellings = copies.select(own.columns).unionByName(own).groupBy(SIDE, "end", "spelling").agg(
        F.min("first").alias("first"), F.sum("lines").alias("lines"), F.sum("tax").alias("tax")
    )
    written = F.sort_array(F.collect_list(F.when(F.col("spelling").isNotNull(), F.struct("first", "spelling"))))
    chains = spellings.groupBy(SIDE, F.col("end").alias("row_id")).agg(written.alias("written"), F.sum("lines").alias("lines"), F.sum("tax").alias("tax"))
    return chains.where(F.size("written") >= 2).join(starts.drop("tax"), [SIDE, "row_id"]).select(
        SIDE, "run_id", F.col("row_id").alias("first_row_id"), "ctinno", "invoiceno_New1", F.col("written.spelling").alias("spellings"),
        "lines", F.col("tax").cast(SUM).alias("zeroed_tax"),
    )


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every match, the register and portal lines that settle each other.

    A match stands for the key of its stage: all lines of either ledger with that
    key and a tax are its evidence, whatever their own label.
    """
    options = ReconcileOptions()
    rows = base_ledger(ledger(spark, data_dir, options), options)
    return by_supplier_size(rows, options, lambda lines, opts: evidence_of_matches(label_lines(lines, opts)))


def evidence_of_matches(rows: DataFrame) -> DataFrame:
    """Per match label and key of its stage: the lines with a tax, their sums, and how many lines have the label.

    Every key starts with run and supplier, so lines that are already together by
    supplier are grouped where they are.
    """
    entries = []
    for stage, label in STAGE_LABELS.items():
        rest = next((key for key in STAGE_KEYS[stage] if key not in ("run_key", "ctinno_key", "FY")), None)
        year = F.col("FY") if "FY" in STAGE_KEYS[stage] else F.lit("")
        matched_on = F.col(rest).cast("string") if rest else F.lit("")
        tax = F.col("tax1" if stage == 1 else "tax2")
        entries.append(F.struct(F.lit(label).alias("label"), year.alias("FY"), matched_on.alias("matched_on"), tax.alias("tax")))
    lines = rows.select(
        F.col("run_key").alias("run_id"), SIDE, "row_id", F.col("ctinno_key").alias("ctinno"), F.col("Final_Remarks").alias("remarks"), F.inline(F.array(*entries))
    )
    tax, labelled = F.col("tax"), F.col("remarks") == F.col("label")
    lines = lines.where((tax != 0) | labelled)

    def on(side: str, value: Column, condition: Column) -> Column:
        return F.when((F.col(SIDE) == side) & condition, value)

    found = [F.sort_array(F.collect_list(on(side, F.col("row_id"), tax != 0))).alias(f"{name}_rows") for side, name in ((REGISTER, "register"), (PORTAL, "portal"))]
    found += [F.coalesce(F.sum(on(side, tax, tax != 0)), F.lit(0)).alias(f"{name}_tax") for side, name in ((REGISTER, "register"), (PORTAL, "portal"))]
    found += [F.count(on(side, tax, labelled)).alias(f"labelled_{name}") for side, name in ((REGISTER, "register"), (PORTAL, "portal"))]
    groups = lines.groupBy("run_id", "label", "ctinno", "FY", "matched_on").agg(*found).where("labelled_register + labelled_portal > 0")
    return groups.withColumnRenamed("label", "Final_Remarks")


def tax_head_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines with the wrong kind of tax for where the portal says the supply took place.

    A supply within one state carries central and state tax, one between states, or
    to a special economic zone, integrated tax.
    """
    amounts = ("cgst", "sgst", "igst")
    pairs = occurrence_pairs(spark, data_dir).where((F.col(SIDE) == REGISTER) & F.col("partner_row_id").isNotNull())
    pairs = pairs.select("run_id", F.col("row_id").alias("register_row_id"), F.col("partner_row_id").alias("portal_row_id"))
    place = portal_lines(spark, data_dir).where("ctinno is not null and placeofsupply is not null")
    within = (F.substring("ctinno", 1, 2) == F.substring("placeofsupply", 1, 2)) & ~F.coalesce(F.col("invoicetype").startswith("SEZ"), F.lit(False))
    place = place.select(F.col("row_id").alias("portal_row_id"), F.when(within, "state").otherwise("integrated").alias("expected"), F.struct(*amounts).alias("portal"))
    booked = register_lines(spark, data_dir).select(F.col("row_id").alias("register_row_id"), F.struct(*amounts).alias("register"))

    def amount(side: str, name: str) -> Column:
        return F.coalesce(F.col(side)[name], F.lit(0))

    def wrong(side: str) -> Column:
        split = (amount(side, "cgst") != 0) | (amount(side, "sgst") != 0)
        return F.when(F.col("expected") == "state", amount(side, "igst") != 0).otherwise(split)

    return pairs.join(place, "portal_row_id").join(booked, "register_row_id").where(wrong("register")).select(
        "register_row_id", "portal_row_id", "run_id", "expected",
        (amount("register", "cgst") + amount("register", "sgst")).cast("decimal(18,2)").alias("state_tax"),
        amount("register", "igst").cast("decimal(18,2)").alias("integrated_tax"),
        wrong("portal").alias("portal_wrong"),
    )


def credit_by_return_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax credit per return period: claimable now, waiting for the supplier to file, and unmatched."""
    filing = portal_lines(spark, data_dir).select("row_id", "period", F.coalesce(F.col("counter_filing_status") == "Y", F.lit(False)).alias("filed"))
    lines = labelled_lines(spark, data_dir).where(F.col(SIDE) == PORTAL).select("run_id", "row_id", "totaltax", F.col("Final_Remarks").rlike("^[0-9]").alias("matched"))

    def tax(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("totaltax"))), F.lit(0))

    return lines.join(filing, "row_id").groupBy("run_id", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        tax("matched and filed").alias("claimable"),
        tax("matched and not filed").alias("awaiting_filing"),
        tax("not matched").alias("unmatched"),
    )


def _rounded_quotient(number: Column, divisor: Column) -> Column:
    """``number / divisor`` rounded to a whole number, ties to the even one, without a rounded intermediate result."""
    size, by = F.abs(number), F.abs(divisor)
    whole = F.floor(size / by).cast("decimal(38,0)")
    # The quotient above is itself rounded, so its whole part may be one too high.
    whole = F.when(whole * by > size, whole - 1).otherwise(whole)
    double_rest = 2 * (size - whole * by)
    up = (double_rest > by) | ((double_rest == by) & (whole % 2 == 1))
    return F.when((number < 0) != (divisor < 0), -1).otherwise(1) * (whole + F.when(up, 1).otherwise(0))


def tax_difference_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose tax differs between the ledgers: how much comes from the taxable value, how much from the rate."""
    lines = ledger(spark, data_dir).where("ctinno is not null and invoiceno is not null")
    duplicates = fully_cleaned(ledger(spark, data_dir)).where("dup2").select(SIDE, "row_id")
    lines = lines.join(duplicates, [SIDE, "row_id"], "left_anti")
    zero = F.lit(0).cast("decimal(18,2)")
    tax = sum((F.coalesce(c, zero) for c in ("cgst", "sgst", "igst")), zero)

    def total(side: str, value: Column) -> Column:
        return F.sum(F.when(F.col(SIDE) == side, value)).cast(SUM)

    sums = lines.groupBy("run_id", "ctinno", "invoiceno").agg(
        *[total(side, F.coalesce("taxablevalue", zero)).alias(f"{name}_value") for side, name in ((REGISTER, "register"), (PORTAL, "portal"))],
        *[total(side, tax).alias(f"{name}_tax") for side, name in ((REGISTER, "register"), (PORTAL, "portal"))],
    )
    sums = sums.withColumn("difference", (F.col("register_tax") - F.col("portal_tax")).cast(SUM)).where(F.abs("difference") > SIMILAR_TAX)
    # In hundredths, so that the division is between whole numbers.
    values = {c: (F.col(c) * 100).cast("decimal(18,0)") for c in ("register_value", "portal_value", "portal_tax")}
    effect = _rounded_quotient((values["register_value"] - values["portal_value"]) * values["portal_tax"], values["portal_value"] * 100)
    sums = sums.withColumn("value_effect", F.when(F.col("portal_value") != 0, effect).cast(SUM))
    return sums.withColumn("rate_effect", (F.col("difference") - F.col("value_effect")).cast(SUM))
