"""Where texts repeat each other: windows of a fixed number of bytes or words that also stand elsewhere.

Texts are parsed into overlapping phrases at content-defined triggers.  The
trigger of a window is its sub-window with the smallest rolling hash, so equal
windows have equal triggers, at the same place in them, and every stretch of a
text as long as a window holds one.  Consecutive windows with one trigger form a
phrase.  Equal phrases are settled at once, by corpus order; only where one
trigger stands in different phrases do single windows have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import RangeHasher, Words, byte_values, id_order, signed, text_slices, windows
from ledgermatch.session import materialize

PLACE = "place long, tie long"
SPOT = ("place", "tie", "start")


@dataclass(frozen=True)
class Units:
    """What a window counts: ``words`` or bytes, how many, and the length of its trigger."""

    words: bool
    window: int
    trigger: int

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit value for each unit, and each text's range of units."""
        if not self.words:
            return byte_values(data), offsets
        words = Words.of(data, offsets)
        return words.hashes, words.bounds


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as (place, tie, text): the id's order and a hash that tells apart texts under one id."""
    return docs.select(id_order().alias("place"), F.xxhash64("text").alias("tie"), "text")


def cut_phrases(values: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, trigger hash and phrase hash of every phrase."""
    starts, text = windows(bounds, units.window)
    if not len(starts):
        return tuple(np.zeros((5, 0), np.int64))
    hasher = RangeHasher(values)
    at = np.arange(len(values) - units.trigger + 1)
    triggers = hasher(at, at + units.trigger)
    bits = np.uint64(len(values).bit_length())
    low, size, reach = (triggers >> bits << bits) | at.astype(np.uint64), 1, units.window - units.trigger + 1
    while size < reach:
        step = min(size, reach - size)
        low, size = np.minimum(low[:-step], low[step:]), size + step
    place = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first, count = starts[new], np.diff(np.append(np.flatnonzero(new), len(starts)))
    phrases = hasher(first, first + count - 1 + units.window)
    return text[new], first - bounds[text[new]], count, signed(triggers[place[new]]), signed(phrases)


def parse(docs: DataFrame, units: Units) -> DataFrame:
    """(place, tie, start, count, trigger, phrase) for every phrase of the keyed documents."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, tie = (batch.column(c).to_numpy() for c in (0, 1))
            for row, data, offsets in text_slices(batch.column(2)):
                text, start, count, trigger, phrase = cut_phrases(*units.of(data, offsets), units)
                columns = [place[row + text], tie[row + text], start, count, trigger, phrase]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["place", "tie", "start", "count", "trigger", "phrase"])

    return docs.mapInArrow(phrases, PLACE + ", start long, count long, trigger long, phrase long")


def single_windows(docs: DataFrame, phrases: DataFrame, units: Units) -> DataFrame:
    """(place, tie, start, content) for every window of the given phrases, where ``content`` is a hash."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, tie = (batch.column(c).to_numpy() for c in (0, 1))
            for row, data, offsets in text_slices(batch.column(2)):
                values, bounds = units.of(data, offsets)
                own = batch.column(3).slice(row, len(offsets) - 1)
                ranges = own.flatten()
                first, count = (ranges.field(c).to_numpy() for c in (0, 1))
                text = np.repeat(np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()), count)
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = start + bounds[text]
                content = signed(RangeHasher(values)(at, at + units.window))
                yield pa.RecordBatch.from_arrays([pa.array(place[row + text]), pa.array(tie[row + text]), pa.array(start), pa.array(content)], ["place", "tie", "start", "content"])

    lists = phrases.groupBy("place", "tie").agg(F.collect_set(F.struct("start", "count")).alias("ranges"))
    return docs.join(lists, ["place", "tie"]).select("place", "tie", "text", "ranges").mapInArrow(listed, PLACE + ", start long, content long")


def is_later(other_documents: bool) -> Column:
    """Whether a row stands after its ``source``: in a later document or, without ``other_documents``, anywhere later."""
    return F.col("place") > F.col("source.place") if other_documents else F.struct(*SPOT) > F.col("source")


def compared_phrases(docs: DataFrame, units: Units, other_documents: bool) -> DataFrame:
    """Phrases of keyed documents that may repeat something: (place, tie, start, count, trigger, source, later).

    A phrase that stands earlier as a whole is ``later``, with its first place as
    ``source``.  The others share their trigger with a different phrase.
    """
    phrases = parse(docs, units)
    triggers = phrases.groupBy("trigger").agg(F.count(F.lit(1)).alias("n"), (F.min("phrase") < F.max("phrase")).alias("contested")).where("n > 1")
    rows = phrases.join(materialize(triggers.select("trigger", "contested"), "triggers"), "trigger").select(*SPOT, "count", "trigger", "phrase", "contested")
    rows = with_source(materialize(rows, "phrases"), "phrase").withColumn("later", F.coalesce(is_later(other_documents), F.lit(False)))
    return materialize(rows.where("later or contested").drop("phrase", "contested"), "settled")


def repeated_windows(docs: DataFrame, phrases: DataFrame, units: Units, other_documents: bool) -> DataFrame:
    """Each window of the given phrases that stands earlier in one of them, as a run of one window."""
    single = with_source(single_windows(docs, phrases, units), "content").where(is_later(other_documents))
    return single.select(*SPOT, F.lit(1).cast("long").alias("count"), "source")


def repeated(docs: DataFrame, units: Units, other_documents: bool) -> DataFrame:
    """Runs of windows that also start earlier, with one earlier place of each.

    Takes keyed documents.  Earlier means in a document with a smaller id; without
    ``other_documents``, also further ahead in the same document.  Rows:
    (place, tie, start, count, source), where source has place, tie and start.
    Rows that repeat a whole document count as that document.
    """
    rows = compared_phrases(docs, units, other_documents)
    return rows.where("later").select(*SPOT, "count", "source").unionByName(repeated_windows(docs, rows.where("not later"), units, other_documents))


def with_source(rows: DataFrame, key: str) -> DataFrame:
    """Add ``source``, the first spot that has the row's ``key``, or null where no other row has it.

    First spots are combined before they are shuffled, and written, so that the join
    reads them on their own and can split a key that many rows share over tasks.
    """
    first = rows.groupBy(key).agg(F.min(F.struct(*SPOT)).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(materialize(first.select(key, "source"), "sources"), key, "left")
