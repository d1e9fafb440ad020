"""Removal of long repeated byte strings by prefix-free parsing.

Rolling-hash triggers cut every text into phrases that overlap by almost a whole
window, so each window lies in exactly one phrase.  The distinct phrases are the
dictionary; their occurrences in corpus order are the parse.  A phrase that the
parse has seen before is a repeat as a whole, which settles highly repetitive
text.  The suffixes of the dictionary are then sorted: equal windows stand side by
side in its suffix array, and the parse says which of them comes first.

Equal windows have equal triggers, so the dictionary is sorted in shards by trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.repeats import PLACE, Units, compared_phrases, keyed, repeated_windows
from ledgermatch.llm.text import LAST_ID, text_slices, windows
from ledgermatch.session import materialize, temporary_copies
from ledgermatch.sources.tables import read_table

UNITS = Units(words=False, window=100, trigger=30)
#: A trigger in more distinct phrases than this has its windows compared one by one, by hash, so that no task holds them all.
CROWD = 20_000
#: Bytes of phrases that one suffix array covers, besides the rest of the last trigger's.
SORTED_BYTES = 1 << 21
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def covered(starts: np.ndarray, counts: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in one of the given runs of windows."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


def dictionary(texts: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """(trigger, place, tie, start, content) with the bytes of the given phrases."""

    def quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                own = batch.slice(row, len(offsets) - 1)
                lists = own.column(3)
                text = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy())
                start, count, trigger = (lists.flatten().field(c).to_numpy() for c in range(3))
                begin = offsets[text] + start
                content = [data[a:b].tobytes() for a, b in zip(begin, begin + count - 1 + window)]
                place, tie = (own.column(c).take(pa.array(text)) for c in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(trigger), place, tie, pa.array(start), pa.array(content, pa.binary())], ["trigger", "place", "tie", "start", "content"])

    lists = phrases.groupBy("place", "tie").agg(F.collect_set(F.struct("start", "count", "trigger")).alias("phrases"))
    return texts.join(lists, ["place", "tie"]).select("place", "tie", "text", "phrases").mapInArrow(quoted, f"trigger long, {PLACE}, start long, content binary")


def repeats_in_order(phrases: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of windows that stand earlier in one of the phrases, by a suffix array over all of them."""
    spot = [phrases.column(c).to_numpy() for c in ("place", "tie", "start")]
    order = np.lexsort(spot[::-1])
    place, tie, start = (c[order] for c in spot)
    new = np.ones(len(order), bool)
    new[1:] = (place[1:] != place[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] != start[:-1])
    place, tie, start = place[new], tie[new], start[new]
    content = phrases.column("content").take(pa.array(order[new])).to_pylist()
    bounds = np.cumsum([0, *map(len, content)])
    at, phrase = windows(bounds, window)
    data = np.frombuffer(b"".join(content), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, window)[at].view(f"V{window}").ravel()
    # The sort is stable and windows are in corpus order, so the first of equal ones stays.
    array = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[array]
    later = np.zeros(len(at) + 1, bool)
    later[array[1:][suffixes[1:] == suffixes[:-1]]] = True
    joined = np.zeros(len(at) + 1, bool)
    joined[1:-1] = later[:-2] & (phrase[1:] == phrase[:-1])
    first = np.flatnonzero(later & ~joined)
    last = np.flatnonzero(later[:-1] & ~(later[1:] & joined[1:]))
    owner = phrase[first]
    columns = [place[owner], tie[owner], start[owner] + at[first] - bounds[owner], last - first + 1]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["place", "tie", "start", "count"])


def sorted_repeats(phrases: DataFrame, window: int) -> DataFrame:
    """(place, tie, start, count) of windows that repeat an earlier one of the dictionary."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in filter(len, batches):
            held.append(batch)
            size += batch.nbytes
            if size > SORTED_BYTES:
                block = pa.Table.from_batches(held)
                trigger = block.column("trigger").to_numpy()
                # The last trigger may go on in the next batch.
                whole = int(np.searchsorted(trigger, trigger[-1]))
                if whole:
                    yield repeats_in_order(block.slice(0, whole), window)
                    rest = block.slice(whole).combine_chunks()
                    held, size = rest.to_batches(), 0
        if held:
            yield repeats_in_order(pa.Table.from_batches(held), window)

    return phrases.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(ordered, PLACE + ", start long, count long")


def repeated_runs(texts: DataFrame, units: Units = UNITS, crowd: int = CROWD) -> DataFrame:
    """(place, tie, start, count): runs of windows of keyed documents that also start earlier in the corpus."""
    parsed = compared_phrases(texts, units, other_documents=False)
    distinct = parsed.where("not later").select("place", "tie", "start", "count", "trigger")
    crowded = materialize(distinct.groupBy("trigger").count().where(F.col("count") > crowd).select("trigger"), "crowded")
    ordered = sorted_repeats(dictionary(texts, distinct.join(crowded, "trigger", "left_anti"), units.window), units.window)
    single = repeated_windows(texts, distinct.join(crowded, "trigger", "left_semi"), units, other_documents=False)
    columns = ["place", "tie", "start", "count"]
    return parsed.where("later").select(columns).unionByName(ordered).unionByName(single.select(columns))


def remove_repeats(docs: DataFrame, units: Units = UNITS, crowd: int = CROWD) -> DataFrame:
    """What is left of every text as bytes, without each string of a window's length that also starts earlier.

    Strings are judged on the input, so a chain of overlapping copies goes as a
    whole, and the first occurrence stays.  A missing text is empty.  What is left
    need not be valid UTF-8.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in text_slices(batch.column(1)):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), row):
                    text, runs = data[a:b], batch.column(2)[i].values
                    if runs is None:
                        rows.append((len(text), 0, 0, text.tobytes()))
                        continue
                    gone = covered(runs.field(0).to_numpy(), runs.field(1).to_numpy(), units.window, len(text))
                    rows.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), text[~gone].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], [f.split()[0] for f in SCHEMA.split(", ")])

    texts = keyed(docs)
    with temporary_copies() as keep:
        runs = repeated_runs(texts, units, crowd).groupBy("place", "tie").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
        runs = keep(runs, "runs")
    doc_id = F.when(F.col("place") != LAST_ID, F.col("place")).alias("doc_id")
    return texts.join(runs, ["place", "tie"], "left").select(doc_id, "text", "runs").mapInArrow(cut, SCHEMA)


def document_bytes_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier string of 100 bytes, and a checksum of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
