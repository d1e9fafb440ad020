"""Removal of passages that an earlier document has, with Aho-Corasick automata.

Windows of 50 words that recur across documents are confirmed first and joined
to passages, each with the text of the document that has it first.  A shard is a
run of documents with the passages that concern them: its passages are compiled
into one automaton, and its documents stream through it to find every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.repeats import Units, keyed, repeated
from ledgermatch.llm.text import LAST_ID, id_order, text_slices
from ledgermatch.session import materialize, temporary_copies
from ledgermatch.sources.tables import read_table

UNITS = Units(words=True, window=50, trigger=16)


def recurring_passages(texts: DataFrame, units: Units = UNITS) -> DataFrame:
    """(place, tie, first, passage): for each document, the passages of earlier documents that it holds.

    Neighbouring runs of windows that continue each other in both documents become
    one passage.  ``first`` is the id order of the document that it is taken from.
    """
    runs = repeated(texts, units, other_documents=True)
    runs = runs.select("place", "tie", "start", "count", F.col("source.place").alias("first"), F.col("source.tie").alias("first_tie"), F.col("source.start").alias("begin"))
    line = Window.partitionBy("place", "tie", "first", "first_tie", F.col("start") - F.col("begin")).orderBy("start")
    new = F.coalesce(F.col("start") > F.lag(F.col("start") + F.col("count")).over(line), F.lit(True))
    runs = runs.withColumn("part", F.sum(new.cast("int")).over(line))
    runs = runs.groupBy("place", "tie", "first", "first_tie", F.col("start") - F.col("begin"), "part").agg(
        F.min("begin").alias("begin"), (F.max(F.col("begin") + F.col("count")) - 1 + units.window).alias("end")
    )
    runs = materialize(runs.select("place", "tie", "first", "first_tie", "begin", "end"), "runs")

    def quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, tie, text, ranges in zip(*[c.to_pylist() for c in batch.columns]):
                words = text.encode().split()
                out += [(first, tie, r["begin"], r["end"], b" ".join(words[r["begin"] : r["end"]]).decode()) for r in ranges]
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["first", "first_tie", "begin", "end", "passage"])

    wanted = runs.groupBy(F.col("first").alias("place"), F.col("first_tie").alias("tie")).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    sources = texts.join(wanted, ["place", "tie"]).select("place", "tie", "text", "ranges")
    passages = sources.mapInArrow(quoted, "first long, first_tie long, begin long, end long, passage string")
    return runs.join(passages, ["first", "first_tie", "begin", "end"]).select("place", "tie", "first", "passage")


def compile_passages(passages: dict[str, int]) -> ahocorasick.Automaton:
    """An automaton over whole words; each passage gives its length and the first document that has it."""
    automaton = ahocorasick.Automaton()
    for passage, first in passages.items():
        automaton.add_word(f" {passage} ", (len(passage), first))
    automaton.make_automaton()
    return automaton


def without(words: list[str], place: int, automaton: ahocorasick.Automaton) -> list[str]:
    """The words outside every passage that a document before ``place`` has."""
    text = f" {' '.join(words)} "
    change = np.zeros(len(text) + 1, np.int32)
    for last, (length, first) in automaton.iter(text):
        if first < place:
            change[last - length] += 1
            change[last] -= 1
    starts = np.cumsum([1, *(len(w) + 1 for w in words)])[:-1]
    return [w for w, gone in zip(words, np.cumsum(change)[starts] > 0) if not gone]


def remove_passages(docs: DataFrame, units: Units = UNITS) -> DataFrame:
    """Every row without the passages in its ``text``, and with ``n_words`` (before) and ``n_removed``.

    A text that loses words holds the rest joined by one space; others stay as they are.

    A word goes if a window of 50 words around it also starts in a document with a
    smaller id.  The first document keeps its passage; missing ids come last.  A
    missing text has no words.  Repeated rows are treated alike.
    """

    columns = [c for c in docs.columns if c != "text"]
    row = F.struct(*columns).alias("row")
    kind = docs.select(row).schema["row"].dataType.simpleString()

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shards(batch):
                places, texts, lists = (part.column(c).to_pylist() for c in (1, 2, 3))
                passages: dict[str, int] = {}
                for p in (p for held in lists for p in held or ()):
                    passages[p["passage"]] = min(p["first"], passages.get(p["passage"], LAST_ID))
                automaton = compile_passages(passages)
                n_words, n_removed = [], []
                for i, (place, text, held) in enumerate(zip(places, texts, lists)):
                    words = [w.decode() for w in (text or "").encode().split()]
                    kept = without(words, place, automaton) if held else words
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(kept))
                    if len(kept) < len(words):
                        texts[i] = " ".join(kept)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    ["row", "text", "n_words", "n_removed"],
                )

    with temporary_copies() as keep:
        held = recurring_passages(keyed(docs), units).groupBy("place", "tie").agg(F.collect_set(F.struct("first", "passage")).alias("passages"))
        held = keep(held, "passages")
    texts = docs.select(row, id_order().alias("place"), F.xxhash64("text").alias("tie"), "text").join(held, ["place", "tie"], "left")
    return texts.select("row", "place", "text", "passages").mapInArrow(streamed, f"row {kind}, text string, n_words long, n_removed long").select("row.*", "text", "n_words", "n_removed")


def shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of documents of about a million bytes."""
    for row, _, offsets in text_slices(batch.column(2)):
        yield batch.slice(row, len(offsets) - 1)


def document_words_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of an earlier one, and a checksum of the rest."""
    kept = remove_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(F.col("doc_id").cast("long"), "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
