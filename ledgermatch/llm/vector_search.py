"""Nearest neighbours by inner product, found with one-bit codes.

Every vector is moved by a common centre, turned by a random rotation into more
dimensions, and reduced to the signs of its coordinates.  Two numbers per vector
correct the estimate of an inner product that these bits give, and bound its
error.  The estimates of many queries and codes come from one matrix product; only
vectors whose upper bound reaches the query's k-th best score so far are measured
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.top_k import Best, ranked
from ledgermatch.sources.tables import read_table

#: Numbers of all queries that one pass over the vectors takes; more queries take more passes.
QUERY_NUMBERS_PER_PASS = 1 << 22
#: Queries and vectors that are compared at once, and numbers of the pairs that are measured at once.
TILE_QUERIES, TILE_VECTORS, PAIR_NUMBERS = 256, 4096, 1 << 22
#: Bits of a code for each number of a vector: more bits cost more to compare and leave fewer vectors to measure.
BITS_PER_NUMBER = 4
#: One in so many vectors is searched first, which gives every query a score to beat.
FIRST_LOOK = 8
SAMPLE_NUMBERS_PER_TASK = 1 << 23


def clean_vectors(ids: pa.Array, column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) of the rows that have an id and a usable vector: ``size`` finite numbers, not all of them 0."""
    usable = pc.fill_null(pc.and_(pc.equal(pc.list_value_length(column), size), pc.is_valid(ids)), False)
    numbers = pc.fill_null(column.filter(usable).flatten().cast(pa.float64()), math.nan)
    vectors = numbers.to_numpy(zero_copy_only=False).reshape(-1, size)
    keep = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    return ids.filter(usable).to_numpy(zero_copy_only=False).astype(np.int64)[keep], vectors[keep]


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` numbers into the dimensions of a code, the same in every task."""
    bits = size * BITS_PER_NUMBER
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0].T


@dataclass
class Codes:
    """Packed one-bit codes of some vectors with the numbers that correct and bound their estimates.

    The product of a vector and a query, both seen from the centre, is about
    ``scale`` times the sum of the query's rotated coordinates with the code's
    signs; one standard error is ``spread`` times the query's length.
    """

    bits: np.ndarray
    scale: np.ndarray
    spread: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> Codes:
        moved = vectors - centre
        turned = moved @ turn
        size, length2 = turned.shape[1], np.square(moved).sum(axis=1)
        scale = length2 / np.maximum(np.abs(turned).sum(axis=1), np.finfo(float).tiny)
        missed = np.maximum(scale * scale * size - length2, 0)
        # The last term covers the rounding of 32-bit products.
        spread = np.sqrt(missed / max(size - 1, 1)) + 1e-5 * np.sqrt(length2)
        return cls(np.packbits(turned >= 0, axis=1), scale, spread, moved @ centre)

    def factors(self, size: int) -> np.ndarray:
        """One row per vector: signs times scale, spread and offset."""
        signs = np.unpackbits(self.bits, axis=1, count=size).astype(np.float32) * 2 - 1
        return np.column_stack([signs * self.scale[:, None], self.spread, self.offset]).astype(np.float32)


class Queries:
    """A tile of queries with the best vectors found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray, best: Best, sureness: float):
        self.ids, self.vectors, self.best = ids, vectors, best
        turned = (vectors - centre) @ turn
        self.error = sureness * np.linalg.norm(turned, axis=1)
        self.factors = np.column_stack([turned, self.error, np.ones(len(turned))]).astype(np.float32)
        self.centred = vectors @ centre

    def search(self, ids: np.ndarray, vectors: np.ndarray, factors: np.ndarray) -> None:
        """Measure the vectors that may be among the best; ``factors`` are those of their codes."""
        bounds = self.factors @ factors.T
        least = self.best.least - self.centred
        if len(ids) > self.best.k and np.isinf(least).any():
            # So many vectors surely reach the lower bound of rank k + 1, the query itself perhaps among them.
            lower = bounds - 2 * np.outer(self.error, factors[:, -2]).astype(np.float32)
            least = np.maximum(least, np.partition(lower, -self.best.k - 1, axis=1)[:, -self.best.k - 1])
        query, row = np.nonzero(bounds >= least[:, None].astype(np.float32))
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        at_once = max(PAIR_NUMBERS // vectors.shape[1], 1)
        for start in range(0, len(query), at_once):
            q, r = query[start : start + at_once], row[start : start + at_once]
            self.best.add(q, ids[r], np.einsum("ij,ij->i", self.vectors[q], vectors[r]))


def fewer_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out all but the ``k + 1`` smallest ids of equal vectors: no query can have the others among its ``k`` best."""
    _, kind = np.unique(vectors.view(np.dtype((np.void, 8 * vectors.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, kind))
    kind = kind[order]
    kept = np.sort(order[np.arange(len(kind)) - np.searchsorted(kind, kind) <= k])
    return ids[kept], vectors[kept]


def scan(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int, sureness: float) -> DataFrame:
    """(query_id, place, score): from every task up to ``k`` vectors per query that reach the score ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, queries, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, least = shared.value
        centre, turn = queries.mean(axis=0), rotation(queries.shape[1])
        cuts = [slice(start, start + TILE_QUERIES) for start in range(0, len(queries), TILE_QUERIES)]
        tiles = [Queries(query_ids[own], queries[own], centre, turn, Best(k, least[own]), sureness) for own in cuts]
        for batch in batches:
            for start in range(0, len(batch), TILE_VECTORS):
                part = batch.slice(start, TILE_VECTORS)
                ids, found = fewer_copies(*clean_vectors(part.column(0), part.column(1), queries.shape[1]), k)
                factors = Codes.of(found, centre, turn).factors(turn.shape[1])
                for tile in tiles:
                    tile.search(ids, found, factors)
        for tile in tiles:
            columns = (tile.ids[tile.best.query], tile.best.place, tile.best.score)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["query_id", "place", "score"])

    return vectors.mapInArrow(search, "query_id long, place long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sureness: float = 2.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query, without itself.

    Both tables hold ``vec_id`` and ``embedding``; other columns are not read.
    Equal scores are ordered by vec_id.  Rows without an id, and vectors that are
    missing, zero, of another length than most, or hold a missing or non-finite
    number take no part.  A repeated row is a vector of its own, but vectors under
    one id never find each other.  ``sureness`` says how many standard errors an estimate
    may be off before its vector is lost; scores themselves are always exact.

    Queries come in passes of at most ``QUERY_NUMBERS_PER_PASS`` numbers, which are
    sent to all tasks; the vectors stay where they are read.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for t in (vectors, queries))
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    result = spark.createDataFrame([], "query_id long, place long, score double")
    size = common["size"] if common else 0
    passes = math.ceil(queries.count() * size / QUERY_NUMBERS_PER_PASS)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_LOOK)) == 0)
    sample = sample.repartition(math.ceil((common["count"] if common else 0) * size / FIRST_LOOK / SAMPLE_NUMBERS_PER_TASK) or 1)
    for number in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).distinct().toArrow().combine_chunks()
        ids, points = clean_vectors(own.column(0).combine_chunks(), own.column(1).combine_chunks(), size)
        if not len(ids):
            continue
        order = np.argsort(ids, kind="stable")
        ids, points, least = ids[order], points[order], np.full(len(ids), -np.inf)
        first = ranked(scan(sample, ids, points, least, k, sureness), "query_id", k).where(F.col("rank") == k).toPandas()
        least[np.searchsorted(ids, first["query_id"].to_numpy(np.int64))] = first["score"]
        result = result.unionByName(scan(vectors, ids, points, least, k, sureness))
    return ranked(result, "query_id", k).select("query_id", "rank", F.col("place").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
