"""Mixing a corpus to target weights with soft domain membership.

A classifier with one model per domain, trained on a bounded sample of the labelled
documents, gives every document a probability for each domain.  Projected gradient descent
then fits one rate of at least zero per document, so that the expected tokens of
every domain meet their targets.  Each step is one aggregation over the corpus;
a rate is a function of the document's probabilities, so no state is kept.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.text import RangeHasher, Words, byte_values, text_slices
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

FEATURE_BITS = 18
PREFIX_BYTES = 5
SHARPNESS = 6
DOMAINS = ("clean", "poor", "toxic")
TARGETS = {"clean": 0.98, "poor": 0.02, "toxic": 0.0}


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed features of every text (whole words and their first bytes), each text's range of them, and its words."""
    words = Words.of(data, offsets)
    prefixes = RangeHasher(byte_values(data))(words.starts, np.minimum(words.ends, words.starts + PREFIX_BYTES))
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    ids = np.concatenate([words.hashes, prefixes]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique((np.tile(text, 2) << FEATURE_BITS) | ids.astype(np.int64))
    edges = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.int64) << FEATURE_BITS)
    return keys & ((1 << FEATURE_BITS) - 1), edges, counts


def scores(ids: np.ndarray, edges: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Membership of every domain for each text: what its own model says, sharpened and scaled to a sum of 1.

    Without sharpening, small doubts about many clean texts would add up to more
    than a rare domain holds, and clean texts would go to make up for them.
    """
    sums = np.zeros((len(ids) + 1, weights.shape[1]))
    np.cumsum(weights[ids], axis=0, out=sums[1:])
    chance = _logistic(sums[edges[1:]] - sums[edges[:-1]] + bias) ** SHARPNESS
    return chance / chance.sum(axis=1, keepdims=True)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit(ids: np.ndarray, edges: np.ndarray, domain: np.ndarray, n_domains: int, least: int = 5, steps: int = 60, rate: float = 0.15, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of one logistic model per domain over hashed features, by full-batch Adagrad.

    ``ids`` and ``edges`` are the texts' features.  A feature counts by the log of its rate in
    the domain over its rate elsewhere, so a few telling words outweigh many common
    ones; features of fewer than ``least`` texts are left out, since they would only be learned by heart.
    """
    weights, bias = np.zeros((1 << FEATURE_BITS, n_domains)), np.zeros(n_domains)
    text = np.repeat(np.arange(len(domain)), np.diff(edges))
    held = np.stack([np.bincount(ids[domain[text] == k], minlength=1 << FEATURE_BITS) for k in range(n_domains)], axis=1)
    used = np.flatnonzero(held.sum(axis=1) >= least)
    if not len(used):
        return weights, bias
    held, size = held[used], np.bincount(domain, minlength=n_domains)
    telling = np.log((held + 1) / (size + 2)) - np.log((held.sum(axis=1, keepdims=True) - held + 1) / (len(domain) - size + 2))
    known = np.isin(ids, used)
    place, text = np.searchsorted(used, ids[known]), text[known]
    for k in range(n_domains):
        value, own = telling[place, k], domain == k
        w, b, seen, seen_bias = np.zeros(len(used)), 0.0, 1e-8, 1e-8
        for _ in range(steps):
            error = _logistic(np.bincount(text, value * w[place], len(domain)) + b) - own
            slope = np.bincount(place, value * error[text], len(used)) + decay * len(domain) * w
            seen, seen_bias = seen + slope**2, seen_bias + error.sum() ** 2
            w, b = w - rate * slope / np.sqrt(seen), b - rate * error.sum() / np.sqrt(seen_bias)
        weights[used, k], bias[k] = w * telling[:, k], b
    return weights, bias


def labelled_features(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, each text's range of them, and domain of every row of (text, domain); the texts stay on the executors."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                ids, edges, _ = features(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(row, len(lists))], ["ids", "domain"])

    found = texts.select("text", "domain").mapInArrow(listed, "ids array<int>, domain int").toArrow()
    lists = found.column(0).combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.append(0, np.cumsum(sizes)).astype(np.int64), found.column(1).to_numpy().astype(np.int64)


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain number) from quality and toxic flags; a document labelled twice keeps its worse label."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    return labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(domain).alias("domain"))


def classify(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """Add ``n_tokens`` (words) and ``chance``, an array with a probability for each domain, to every row.

    At most about ``sample`` labelled documents train the classifier, chosen by a
    hash of their ids.  A missing text has no tokens.
    """
    domains = label_domains(labels)
    share = int((1 << 20) * min(1.0, sample / max(domains.count(), 1)))
    chosen = domains.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    model = fit(*labelled_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), len(DOMAINS))
    frozen = docs.sparkSession.sparkContext.broadcast(tuple(x.astype(np.float32) for x in model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = frozen.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                ids, edges, words = features(data, offsets)
                chance = scores(ids, edges, weights, bias)
                part = batch.slice(row, len(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words, pa.int64()), pa.array(list(chance), pa.list_(pa.float64()))], ["row", "n_tokens", "chance"]
                )

    row = F.struct(*[c for c in docs.columns if c != "text"])
    kind = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    return docs.select(row.alias("row"), "text").mapInArrow(scored, f"row {kind}, n_tokens long, chance array<double>").select("row.*", "n_tokens", "chance")


def rate_of(residuals: list[list[float]], most: float) -> Column:
    """The rate after the given steps from 1, kept between 0 and ``most`` at each step."""
    if not residuals:
        return F.lit(1.0)

    def step(rate: Column, residual: Column) -> Column:
        slope = sum((F.col("chance")[k] * residual[k] for k in range(len(DOMAINS))), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate - slope))

    steps = F.array(*[F.array(*[F.lit(float(x)) for x in residual]) for residual in residuals])
    return F.aggregate(steps, F.lit(1.0), step)


def fit_rates(rows: DataFrame, targets: Mapping[str, float] = TARGETS, most: float = 4.0, steps: int = 25, close: float = 0.005) -> Column:
    """Rates at which the expected tokens of every domain meet the target weights.

    A domain's error counts relative to its own size, however rare it is.  The
    total is set by the first domain, which keeps the tokens it has.  Plain steps
    settle the documents that surely belong to a domain.  What then remains of an
    error is doubt spread over many documents, which steps scaled by the curvature
    remove.  If no rates meet all targets, those of the plain steps stay, with a warning.
    """
    domains, pairs = range(len(DOMAINS)), [(j, k) for j in range(len(DOMAINS)) for k in range(j + 1)]

    def measure() -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain at the present rates, and how they change with a step."""
        tokens = [F.col("n_tokens") * F.col("chance")[k] for k in domains]
        held = [F.sum(tokens[k] * F.col("_rate")) for k in domains]
        moves = (F.col("_rate") > 0) & (F.col("_rate") < most)
        bends = [F.sum(F.when(moves, tokens[j] * F.col("chance")[k])) for j, k in pairs]
        found = np.array([x or 0.0 for x in rows.withColumn("_rate", rate_of(taken, most)).agg(*held, *bends).first()])
        curve = np.zeros((len(DOMAINS), len(DOMAINS)))
        for (j, k), value in zip(pairs, found[len(DOMAINS) :]):
            curve[j, k] = curve[k, j] = value
        return found[: len(DOMAINS)], curve

    taken, plain, before = [], None, np.inf
    held, curve = measure()
    goal = np.array([targets[d] for d in DOMAINS]) * held[0] / targets[DOMAINS[0]]
    size = np.maximum(np.maximum(held, goal), 1.0)
    while (error := np.abs((held - goal) / size).max()) >= close:
        if len(taken) == steps:
            warnings.warn(f"no rates meet the target weights: a domain is off by {error:.0%} of its tokens", stacklevel=2)
            return rate_of(taken[:plain], most)
        if plain is None and error > 0.9 * before:
            plain = len(taken)
        step = (held - goal) / size if plain is None else np.linalg.solve(curve + np.diag(0.001 * size), held - goal)
        taken.append(step.tolist())
        before = error
        held, curve = measure()
    return rate_of(taken, most)


def copies(rate: Column, row: Column, near: float = 0.05) -> Column:
    """Whole copies of a document: the rate if it is within ``near`` of a whole number, else one more for its share of documents."""
    lot = F.pmod(row, F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.when(F.abs(rate - F.round(rate)) <= near, F.round(rate)).otherwise(F.floor(rate + lot)).cast("int")


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Every row's columns but the text, with ``n_tokens``, ``chance``, ``rate`` and ``copies``."""
    rows = materialize(classify(docs, labels), "domains")
    rate = fit_rates(rows, targets)
    return rows.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), F.xxhash64("doc_id", "n_tokens")))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate and copies of every document for a corpus of mostly clean text without toxic text."""
    mixed = mix(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    chances = [F.col("chance")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS)]
    return mixed.select(F.col("doc_id").cast("long"), "n_tokens", *chances, "rate", "copies")
