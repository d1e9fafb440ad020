"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with frozen
counts.  A byte costs -log2 of its probability in the longest context that the
language knows; a byte not seen there escapes to the next shorter context.  The
language with the shortest code for the whole text wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.text import text_slices
from ledgermatch.sources.tables import read_table

UNDETERMINED = "und"
_models: dict[str, Model | None] = {}


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text as one 32-bit number; zeros stand before the text."""
    found = data.astype(np.uint32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in (1, 2, 3):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[: len(data) - back]
        for i in range(back):
            before[np.minimum(starts + i, len(data) - 1)[starts + i < len(data)]] = 0
        found |= before << np.uint32(8 * back)
    return found


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over whole texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                for _, data, offsets in text_slices(batch.column(1).filter(pa.array(langs == lang))):
                    gram, n = np.unique(grams(data, offsets), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Code lengths in bits for each known context and byte, one column per language."""

    langs: list[str]
    node: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame, least: int = 8) -> Model:
        """Build the context trees; contexts of three bytes seen fewer than ``least`` times are left out."""
        langs = sorted(counts["lang"].unique())
        gram, column = counts["gram"].to_numpy(np.int64), np.searchsorted(langs, counts["lang"])
        weight = counts["n"].to_numpy(float)
        parent = np.full((1, 256, len(langs)), 1 / 256)
        layers, node = [], np.zeros(1 << 24, np.int32)
        known, first = np.zeros(1, np.int64), 0
        for order in range(4):
            context = (gram >> 8) & ((1 << 8 * order) - 1)
            contexts, place = np.unique(context, return_inverse=True)
            keep = np.bincount(place, weight) >= (least if order == 3 else 1)
            n = np.zeros((len(contexts), 256, len(langs)), np.float32)
            np.add.at(n, (place, gram & 255, column), weight)
            contexts, n = contexts[keep], n[keep]
            total, kinds = n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True)
            shorter = parent[np.searchsorted(known, contexts & ((1 << 8 * max(order - 1, 0)) - 1))]
            seen = np.where(n > 0, n, kinds * shorter) / np.maximum(total + kinds, 1)
            parent = np.where(total > 0, seen, shorter).astype(np.float32)
            layers.append(parent)
            known, ids = contexts, np.arange(first, first + len(contexts), dtype=np.int32)
            first += len(contexts)
            node.reshape(-1, 1 << 8 * order)[:, contexts] = ids
        return cls(langs, node, -np.log2(np.concatenate(layers)).reshape(-1, len(langs)))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of every text under every language."""
        gram = grams(data, offsets)
        sums = np.zeros((len(data) + 1, len(self.langs)))
        np.cumsum(self.bits[self.node[gram >> np.uint32(8)] * np.int64(256) + data], axis=0, out=sums[1:])
        return sums[offsets[1:]] - sums[offsets[:-1]]


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows with a text for each non-null ``lang``, chosen by a hash of the id."""
    docs = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return docs.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))


def predict(docs: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the posterior under equal priors) to ``doc_id`` and the text's verdict.

    ``und`` with score 0 stands for a missing text, one without letters, or a
    model that knows no language.
    """
    frozen, name = docs.sparkSession.sparkContext.broadcast(counts), uuid.uuid4().hex

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _models:
            _models.clear()
            _models[name] = Model.of(frozen.value) if len(frozen.value) else None
        model = _models[name]
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            lang, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            for row, data, offsets in text_slices(batch.column(1)) if model else ():
                bits = model.code_lengths(data, offsets)
                rows = slice(row, row + len(bits))
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                lang[rows] = np.where(letters[rows], np.array(model.langs, object)[best], UNDETERMINED)
                score[rows] = np.where(letters[rows], chance, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(scored, "doc_id long, lang_pred string, score double")


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 2000) -> DataFrame:
    """Train on about ``per_language`` labelled texts of each language and name the language of every text in ``docs``."""
    counts = count_grams(sample_labelled(labelled, per_language)).toPandas()
    return predict(docs, counts)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs, docs.where(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
