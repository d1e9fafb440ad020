"""Ranked lexical search of many short items in a whole corpus.

The corpus is scored in tiles.  A tile of documents becomes a dense matrix of
term impacts over the terms that a block of items uses, and one matrix product
gives the scores of all items in all its documents.  Impacts and weights are
whole numbers held as float64; a product covers only as many terms as keep every
partial sum below 2**53, so scores are exact and equal scores are real ties.

The score is a BM25 in whole numbers.  With N documents that hold a term, L terms
in them, and n terms in one document: ``m = 75 + 25 * n * N // L``, a term that
occurs tf times in it has the impact ``10**9 * tf // (1000 * tf + 12 * m)``, and a
term of df documents has the weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.text import LAST_ID, id_order
from ledgermatch.llm.top_k import Best, ranked
from ledgermatch.sources.tables import read_table

#: A term: a run of ASCII letters, digits and bytes of other characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

TILE_DOCS, TILE_TERMS, TILE_ITEMS = 1024, 4096, 256
#: No impact reaches this, so weights of a product may add up to ``LARGEST_SUM``.
IMPACT_BOUND = 10**6
LARGEST_SUM = (2**53 - 1) // IMPACT_BOUND
#: Terms of items that one pass over the corpus looks for; more items take more passes.
TERMS_PER_PASS = 500_000


def count_terms(text: bytes) -> Counter:
    """Occurrences of each term; only A-Z are lower-cased."""
    return Counter(map(re.Match.group, TERM.finditer(text.lower())))


def _binary_text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, n).  Repeated rows count once; different texts under one id form one item.

    A missing id becomes ``LAST_ID``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                found = count_terms(text.as_py())
                ids = batch.column(0).take(pa.array([row] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["item_id", "term", "n"])

    rows = items.select(id_order("item_id").alias("item_id"), _binary_text()).distinct()
    return rows.mapInArrow(split, "item_id long, term binary, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


def term_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """(documents with a term, all their terms, documents that hold each of ``terms``), from one pass over the corpus."""
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, held, n, length = known.value, np.zeros(len(known.value), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                found = count_terms(text.as_py())
                n, length = n + bool(found), length + found.total()
                held[[places[term] for term in found.keys() & places.keys()]] += 1
        some = np.flatnonzero(held)
        values = [np.append(some, [-1, -2]), np.append(held[some], [n, length])]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["place", "n"])

    found = docs.select(_binary_text()).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(found["place"].tolist(), found["n"].tolist()))
    return counts.pop(-1, 0), counts.pop(-2, 0), np.array([counts.get(i, 0) for i in range(len(terms))], np.int64)


@dataclass
class Tile:
    """Weights of some terms (sorted) in a block of items; they add up to at most ``LARGEST_SUM`` for any item."""

    terms: np.ndarray
    weights: np.ndarray

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores (items x documents) from the impacts of terms in documents."""
        column = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        own = self.terms[column] == term
        impacts = np.zeros((n_docs, len(self.terms)))
        impacts[doc[own], column[own]] = impact[own]
        return (self.weights @ impacts.T).astype(np.int64)


def weight_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray, n_items: int) -> list[Tile]:
    """Cut the weights of a block of items into tiles; a weight above ``LARGEST_SUM`` is spread over several."""
    tiles, columns, total = [], {}, 0

    def close() -> None:
        if columns:
            order = sorted(columns)
            tiles.append(Tile(np.array(order), np.stack([columns[t] for t in order], axis=1).astype(float)))

    order = np.argsort(term, kind="stable")
    terms, starts = np.unique(term[order], return_index=True)
    for t, own in zip(terms.tolist(), np.split(order, starts[1:])):
        left = np.zeros(n_items, np.int64)
        left[item[own]] = weight[own]
        while left.any():
            taken = np.minimum(left, LARGEST_SUM)
            if total + taken.max() > LARGEST_SUM or len(columns) == TILE_TERMS:
                close()
                columns, total = {}, 0
            columns[t], total, left = taken, total + int(taken.max()), left - taken
    close()
    return tiles


def best_documents(docs: DataFrame, terms: pd.DataFrame, k: int) -> DataFrame:
    """(item_id, place, score): for each item a few documents that hold its ``k`` best.

    ``terms`` holds the terms of the items of one pass: item_id, term and n.
    """
    vocabulary = sorted({bytes(term) for term in terms["term"]})
    places = {term: i for i, term in enumerate(vocabulary)}
    term = np.array([places[bytes(term)] for term in terms["term"]], np.int64)
    ids, item = np.unique(terms["item_id"].to_numpy(np.int64), return_inverse=True)
    n_docs, length, held = term_statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((places, ids, item, term, terms["n"].to_numpy(np.int64) * weight[term]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, item, term, weights = shared.value
        blocks = []
        for first in range(0, len(ids), TILE_ITEMS):
            own, n_items = item // TILE_ITEMS == first // TILE_ITEMS, min(TILE_ITEMS, len(ids) - first)
            blocks.append((ids[first : first + n_items], weight_tiles(item[own] - first, term[own], weights[own], n_items), Best(k, np.ones(n_items, np.int64))))
        for batch in batches:
            doc_places = batch.column(0).to_numpy()
            for start in range(0, len(batch), TILE_DOCS):
                texts = batch.column(1).slice(start, TILE_DOCS)
                doc, found_terms, impact = impacts(texts, known, n_docs, length)
                for _, tiles, best in blocks:
                    if tiles:
                        scores = sum(tile.scores(doc, found_terms, impact, len(texts)) for tile in tiles)
                        query, row = np.nonzero(scores >= best.least[:, None])
                        best.add(query, doc_places[start + row], scores[query, row])
        for own_ids, _, best in blocks:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (own_ids[best.query], best.place, best.score)], ["item_id", "place", "score"])

    return docs.select(id_order().alias("place"), _binary_text()).mapInArrow(score, "item_id long, place long, score long")


def impacts(texts: pa.Array, places: dict[bytes, int], n_docs: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, impact) of every known term in some texts."""
    doc, term, times, norm = [], [], [], []
    for row, text in enumerate(texts):
        found = count_terms(text.as_py())
        known = found.keys() & places.keys()
        if known:
            m = 75 + 25 * found.total() * n_docs // length
            doc.extend([row] * len(known))
            norm.extend([12 * m] * len(known))
            term.extend([places[t] for t in known])
            times.extend([found[t] for t in known])
    tf = np.array(times, np.int64)
    return np.array(doc, np.int64), np.array(term, np.int64), 10**9 * tf // (1000 * tf + np.array(norm, np.int64))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0.

    Equal scores are ordered by doc_id, missing ids last.  A missing or empty text
    holds no term; an item without terms, or empty tables, give no rows.  Only
    ``doc_id``, ``item_id`` and ``text`` are read.  The terms of at most about
    ``TERMS_PER_PASS`` item terms are on the driver at once.
    """
    terms = item_terms(items)
    passes = max(1, math.ceil(terms.count() / TERMS_PER_PASS))
    found = None
    for number in range(passes):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        if len(own):
            best = best_documents(docs, own, k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    item_id, doc_id = (F.when(F.col(c) < LAST_ID, F.col(c)).alias(name) for c, name in (("item_id", "item_id"), ("place", "doc_id")))
    return ranked(found, "item_id", k).select(item_id, "rank", doc_id, "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best ``documents`` for each ``benchmark`` item: where a test set may have leaked into the corpus."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
