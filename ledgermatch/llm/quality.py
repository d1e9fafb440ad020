"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  Its outcome becomes one bit of
``failed``, beside the measurements it used.  Policies are versioned sets of
rules; applying one, or asking what each of its rules decides alone, only
combines bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that rejects a document; ``bit`` never changes once used."""

    bit: int
    name: str
    fails: Callable[[], Column]


RULES = (
    Rule(0, "too_few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_phrases", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "symbol_noise", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule(3, "duplicate_lines", lambda: (F.col("n_lines") >= 4) & (100 * F.col("n_dup_lines") > 50 * F.col("n_lines"))),
    Rule(4, "odd_word_length", lambda: (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words"))),
)


@dataclass(frozen=True)
class Policy:
    """A version of the set of rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: r.bit for r in rules}
        return sum(1 << bits[name] for name in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``measures`` of counts over the whole text; a missing text has none of anything.

    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text.  Windows are compared by 64-bit hashes: sorted, equal
    ones stand side by side, and the places of those are sorted again to count
    each covered word once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.ltrim(F.translate(x, SPACES[1:], "")) != "")
    columns = docs.columns
    steps = docs.withColumns({"_words": words, "_lines": lines})
    window = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("at")),
    )
    steps = steps.withColumn("_windows", F.sort_array(window))

    def found_again(x: Column, i: Column) -> Column:
        near = [F.coalesce(F.get("_windows", i + d)["h"] == x["h"], F.lit(False)) for d in (-1, 1)]
        return near[0] | near[1]

    steps = steps.withColumn("_again", F.sort_array(F.transform(F.filter("_windows", found_again), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_again", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate(body, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )
    # A generated column: filters on it can't be pushed below, where they would measure the text again.
    measured = F.explode(F.array(measures)).alias("measures")
    return steps.select(*[F.col(f"`{c}`") for c in columns if c != "measures"], measured)


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each document's columns with ``measures`` and ``failed``, a long with the bit of every rule that it fails."""
    measured = measure(docs)
    kept = [F.col(f"`{c}`") for c in measured.columns if c not in ("measures", "failed")]
    counts = measured.select(F.struct(*kept).alias("_doc"), "measures", "measures.*")
    failed = F.lit(0).cast("long")
    for rule in rules:
        failed = failed.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return counts.select("_doc.*", "measures", failed.alias("failed"))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of the ledger passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(entries: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted by their bits under the policy, so at most
    2**rules rows go on.
    """
    bits = F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("long")).alias("bits")
    patterns = entries.groupBy(bits).agg(F.count(F.lit(1)).alias("n"))
    chosen = [r for r in rules if r.name in policy.rules]
    names = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen]))
    rows = patterns.select("bits", "n", names.alias("r")).select("bits", "n", "r.*")
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return rows.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count(F.col("bits") == F.col("bit")).alias("n_rejected_alone"),
    ).select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "rule", "n_failed", "n_rejected_alone")


def passing_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass a policy, with their own columns only."""
    return ledger(docs.select(F.struct("*").alias("_row"), "text")).where(passes(policy)).select("_row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, whether the base rules reject it, and the standard policy's verdict."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[F.col(f"measures.{c}") for c in counts],
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "failed",
    )
