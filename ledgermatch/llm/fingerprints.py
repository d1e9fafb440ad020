"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing compares each symbol with its left neighbour a few
times until only a handful of colours is left; phrases start where the colour is
a local minimum.  Where a phrase starts depends on a few symbols around it, so
equal substrings are cut alike wherever they stand.  Phrases get names, and the
sequence of names is parsed again.  A fingerprint keeps the smallest names of
the second level, whatever the length of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.text import RangeHasher, byte_values, id_order, text_slices
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

LEVEL = 2
NAMES = 64
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
#: The same columns as they are stored in between, at half the size.
COMPACT = SCHEMA.replace("string", "binary")


def _starts(bounds: np.ndarray, n: int) -> np.ndarray:
    first = np.zeros(n + 1, bool)
    first[bounds[:-1]] = True
    return first[:n]


def parse_level(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases and each text's range of them."""
    if not len(names):
        return names, bounds
    first = _starts(bounds, len(names))
    change = first.copy()
    change[1:] |= names[1:] != names[:-1]
    runs = np.flatnonzero(change)
    ends = np.append(runs[1:], len(names))
    colour = RangeHasher(names)(runs, ends)
    first = first[runs]
    for _ in range(4):
        before = np.roll(colour, 1)
        before[first] = ~colour[first]
        differ = colour ^ before
        lowest = differ & (~differ + np.uint64(1))
        colour = np.uint64(2) * np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64) + ((colour & lowest) != 0)
    colour = colour.astype(np.int64)
    left, right = np.roll(colour, 1), np.roll(colour, -1)
    right[:-1][first[1:]] = 1 << 10
    right[-1] = 1 << 10
    starts = runs[first | ((colour < left) & (colour < right))]
    return RangeHasher(names)(starts, np.append(starts[1:], len(names))), np.searchsorted(starts, bounds)


def smallest_names(names: np.ndarray, bounds: np.ndarray, most: int = NAMES) -> list[np.ndarray]:
    """The ``most`` smallest distinct names of every text, cut to 32 bits."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.unique((text << np.uint64(32)) | (names >> np.uint64(32)))
    edges = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(32))
    low = keys.astype(np.uint32)
    return [low[a : min(a + most, b)] for a, b in zip(edges[:-1], edges[1:])]


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase names of every text; an empty text has none."""
    found = []
    for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        names, bounds = byte_values(data), offsets
        for _ in range(LEVEL):
            names, bounds = parse_level(names, bounds)
        found += smallest_names(names, bounds)
    return found


def as_bytes(fingerprint: np.ndarray) -> bytes:
    return fingerprint.astype(">u4").tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases; two empty texts are alike."""
    union = np.union1d(a, b)[:NAMES]
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union) if len(union) else 1.0


def compared(ids: list[int | None], texts: list[str]) -> list[tuple]:
    """Rows of ``COMPACT`` for all texts but the last, each compared with its edited copy and with the text after it."""
    own = fingerprints(texts)
    thirds = [len(text) // 3 for text in texts[:-1]]
    edited = [text[: len(text) - n] + after[:n] for text, after, n in zip(texts, texts[1:], thirds)]
    return [
        (doc_id, len(text), hashlib.sha256(copy.encode()).digest(), as_bytes(mine), as_bytes(new), likeness(mine, new), likeness(mine, after))
        for doc_id, text, copy, mine, after, new in zip(ids, texts, edited, own, own[1:], fingerprints(edited))
    ]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in COMPACT.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a task's ordered documents; its first and last come out with their texts too, as their neighbours may be elsewhere."""
    task, held = TaskContext.get().partitionId(), None

    def with_edges(rows: list[tuple], edges: list[tuple]) -> pa.RecordBatch:
        batch = _record_batch(rows + [(doc_id, *[None] * 6) for doc_id, _, _ in edges])
        missing = [None] * len(rows)
        more = [
            pa.array(missing + [task] * len(edges), pa.int64()),
            pa.array(missing + [edge for _, _, edge in edges], pa.string()),
            pa.array(missing + [text for _, text, _ in edges], pa.string()),
        ]
        return pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "task", "edge", "text"])

    for batch in batches:
        for row, _, offsets in text_slices(batch.column(1)):
            part = batch.slice(row, len(offsets) - 1)
            ids, texts = part.column(0).to_pylist(), [text or "" for text in part.column(1).to_pylist()]
            edges = [] if held else [(ids[0], texts[0], "first")]
            if held:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            yield with_edges(compared(ids, texts), edges)
    if held:
        yield with_edges([], [(*held, "last")])


def _between_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, after in zip(*[column.to_pylist() for column in batch.columns]):
            yield _record_batch(compared([doc_id], [text, after]))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends with the next document's beginning.

    Documents follow each other by descending id, the first after the last.  The
    last third of the characters is replaced by as many of the next text.  A
    missing text counts as empty.  Documents without an id stand first, by a hash
    of their texts.

    The documents are sorted over all tasks.  Each task compares its own; what
    follows a task's last document is looked up afterwards, among one document of
    each task.
    """
    order = [F.desc("place"), F.asc("tie")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", id_order().alias("place"), F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    found = materialize(rows.mapInArrow(_within_tasks, f"{COMPACT}, task long, edge string, text string"), "compared")

    first, last = (found.where(F.col("edge") == edge) for edge in ("first", "last"))
    # One number for each task, so a single window can hold them.
    whole = Window.partitionBy(F.lit(0))
    after = F.coalesce(F.lead("task").over(whole.orderBy("task")), F.min("task").over(whole))
    tasks = first.select("task", after.alias("after"))
    following = first.select(F.col("task").alias("after"), F.col("text").alias("next_text"))
    ends = last.select("task", "doc_id", "text").join(tasks, "task").join(following, "after").select("doc_id", "text", "next_text")
    every = found.where("edge is null").drop("task", "edge", "text").unionByName(ends.mapInArrow(_between_tasks, COMPACT))
    return every.withColumns({c: F.lower(F.hex(c)) for c, kind in every.dtypes if kind == "binary"})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus, with their likeness to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
