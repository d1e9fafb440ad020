"""How five quality filters overlap, in whatever order they run.

Each document becomes a 32-bit word: bit ``s`` is set when the document survives
the filters of subset ``s`` (one bit per filter).  Counting each bit over all
words gives the survivors of every subset, and these 32 counts answer every
question about order, overlap and credit, so the texts are read only once.

The filters: ``A`` under 200 words, ``B`` fewer than half of the words distinct,
``C`` over 2 % capital letters, ``D`` holds a markup symbol, ``E`` repeats the
text of a document with a smaller id.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.text import id_order
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
REPEATED_TEXT = 1 << FILTERS.index("E")

#: The word of each set of failed filters: a subset is survived when it holds none of them.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

PIECE_BYTES = 1 << 20
_SPACES = b" \t\n\v\f\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_MARKUP = b"#$%&*|"

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def count_words(text: bytes) -> tuple[int, int]:
    """(words, distinct words) of a text, split in pieces so that a long text needs memory for its distinct words only."""
    if len(text) <= PIECE_BYTES:
        words = text.split()
        return len(words), len(set(words))
    n, seen, rest = 0, set(), b""
    for start in range(0, len(text), PIECE_BYTES):
        piece = rest + text[start : start + PIECE_BYTES]
        words = piece.split()
        open_end = start + PIECE_BYTES < len(text) and piece[-1:] not in _SPACES
        rest = words.pop() if open_end and words else b""
        n += len(words)
        seen.update(words)
    return n, len(seen)


def failed_filters(text: bytes) -> int:
    """The filters that a text fails on its own, one bit each."""
    words, distinct = count_words(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    fails = (
        words < 200,
        100 * distinct < 50 * words,
        100 * capitals > 2 * characters,
        len(text.translate(None, _MARKUP)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, digest) of every document; a missing text is empty, a missing source the part ``''``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for text in batch.column(2):
                text = text.as_py()
                failed.append(failed_filters(text))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            columns = [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary"),
    )
    return rows.mapInArrow(judge, "doc_id long, part string, failed int, digest binary")


def with_repeats(rows: DataFrame) -> DataFrame:
    """Set the bit of repeated texts on all but the first document of each text.

    The first is the one with the smallest id.  It is found by an aggregate over
    digests and joined back by id, so copies of one text spread over all tasks.
    Rows that share the smallest id all count as first; missing ids come last.
    """
    rows = rows.withColumn("place", id_order())
    first = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    repeated = F.when(F.col("is_first"), F.lit(0)).otherwise(F.lit(REPEATED_TEXT))
    return rows.join(first, ["place", "digest"], "left").withColumn("failed", F.col("failed").bitwiseOR(repeated))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum word of that
    weight and a carry word of twice the weight, until two words are left for
    each weight; only those are read bit by bit.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(SUBSETS)) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def subset_survivors(rows: DataFrame) -> DataFrame:
    """(part, subset, docs, good, toxic): documents that survive each subset of filters, in all and by label.

    ``rows`` holds ``part``, ``failed`` (one bit per filter), ``good`` and ``toxic``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            words = SURVIVED[batch.column(1).to_numpy()]
            good, toxic = (batch.column(i).to_numpy(zero_copy_only=False).astype(bool) for i in (2, 3))
            order = np.argsort(code, kind="stable")
            cuts = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            for i, part in enumerate(parts.dictionary.to_pylist()):
                own = order[cuts[i] : cuts[i + 1]]
                counted = [positional_counts(words[own[mask]]) for mask in (slice(None), good[own], toxic[own])]
                columns = [pa.array([part] * SUBSETS, pa.string()), pa.array(np.arange(SUBSETS, dtype=np.int32)), *map(pa.array, counted)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "subset", "docs", "good", "toxic"])

    counts = rows.select("part", "failed", "good", "toxic").mapInArrow(count, "part string, subset int, docs long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def order_steps(survivors: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from the survivors of the 32 subsets."""
    n = len(FILTERS)
    orders = list(itertools.permutations(range(n)))
    shares = [math.factorial(bin(s).count("1")) * math.factorial(n - 1 - bin(s).count("1")) for s in range(SUBSETS - 1)]

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                docs, good, toxic = ([int(c[name]) for c in counts] for name in ("docs", "good", "toxic"))
                credit = [sum(shares[s] * (docs[s] - docs[s | 1 << f]) for s in range(SUBSETS) if not s >> f & 1) for f in range(n)]
                rows = []
                for order in orders:
                    name, before = "".join(FILTERS[f] for f in order), 0
                    for step, f in enumerate(order, 1):
                        after, removed = before | 1 << f, docs[before] - docs[before | 1 << f]
                        alone = docs[SUBSETS - 1 - (1 << f)] - docs[SUBSETS - 1]
                        redundant = docs[0] - docs[1 << f] - removed
                        lost = good[before] - good[after], toxic[before] - toxic[after]
                        rows.append((part, name, step, docs[after], removed, redundant, alone, *lost, credit[f]))
                        before = after
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])

    packed = survivors.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "docs", "good", "toxic"))).alias("counts"))
    return packed.mapInPandas(expand, AUDIT_SCHEMA)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source and every order of the five filters, what each step removes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are not read.
    ``labels`` needs ``doc_id``, ``quality`` and ``toxic``; of several rows for one
    document any may call it good or toxic.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    rows = with_repeats(materialize(judged(docs), "judged")).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return order_steps(subset_survivors(rows))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all ``documents``, with the labels of those that have any."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
