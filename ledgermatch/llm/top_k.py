"""The best few matches of many queries, kept while tiles of candidates stream by."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 256


class Best:
    """The ``k`` best candidates so far of each query; equal scores go to the smaller place.

    ``least`` is the score that a query's next candidate must reach.
    """

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.query = self.place = np.zeros(0, np.int64)
        self.score = np.zeros(0, least.dtype)

    def add(self, query: np.ndarray, place: np.ndarray, score: np.ndarray) -> None:
        reached = score >= self.least[query]
        query, place, score = (np.append(old, new[reached]) for old, new in ((self.query, query), (self.place, place), (self.score, score)))
        order = np.lexsort((place, -score, query))
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.place, self.score = (a[rank < self.k] for a in (query, place, score))


def ranked(found: DataFrame, query: str, k: int, order: Sequence[str] = ("place",)) -> DataFrame:
    """Number the ``k`` highest scores of each query from 1, ties by ``order``, and drop the rest.

    Every task sends up to ``k`` candidates of a query, so they are cut down in
    salted parts before one task sees all that is left of a query.
    """
    best = [F.desc("score"), *[F.asc(c) for c in order]]
    found = found.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)))
    for keys in ([query, "salt"], [query]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= k)
    return found.drop("salt")
