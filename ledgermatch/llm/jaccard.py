"""Join of near-duplicate documents by the Jaccard similarity of their word n-grams.

A document's set holds its distinct shingles of five lower-cased words.  Equal
sets are one class.  Classes that agree on one of 40 band keys (four minimum
hashes each) share a tile; two sets at the threshold share none with a
probability below 3e-7.  Within a tile, only sets of fitting size meet, the bits
in which their hashed bitmaps differ bound the overlap from above, and what
passes is compared exactly on the sorted hashes.

Tiles of near copies are not expanded into pairs: every class is first compared
with a few leaders of its tiles, and only classes that are still in different
components meet afterwards, in the first tile that they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.text import LAST_ID, RangeHasher, Words, id_order, mix, signed, text_slices, windows
from ledgermatch.session import materialize, temporary_copies
from ledgermatch.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, HASHES_PER_BAND = 40, 4
BITMAP_LONGS = 8
#: Leaders that a class is compared with in each turn, before all that are still apart meet.
LEADERS = (1, 2, 4, 8)
_draw = np.random.default_rng(9)
_FACTORS = _draw.integers(0, 1 << 31, BANDS * HASHES_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, BANDS * HASHES_PER_BAND, dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text and each text's range of them; a shorter text is one shingle."""
    words = Words.of(data, offsets, lower=True)
    hasher, counts = RangeHasher(words.hashes), np.diff(words.bounds)
    starts, text = windows(words.bounds, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    hashes = np.concatenate([hasher(starts, starts + width), hasher(words.bounds[short], words.bounds[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def band_keys(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of band keys for every text; none may be empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(edges) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(edges) - 1, band, np.uint64)
        for i in range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND):
            key = mix(key + np.minimum.reduceat(short * _FACTORS[i] + _OFFSETS[i], edges[:-1]))
        keys[:, band] = key
    return keys


def bitmaps(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For every text, 64-bit numbers whose bits say which hash places an odd number of shingles take."""
    bits = 64 * BITMAP_LONGS
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    counts = np.bincount(text * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=(len(edges) - 1) * bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(-1, BITMAP_LONGS)


def signatures(docs: DataFrame) -> DataFrame:
    """(place, tie, n, class, bands, bits) for every row; an empty text has n = 0 and no class."""

    def signed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(2)):
                hashes, edges = shingle_sets(data, offsets)
                n = np.diff(edges)
                full = np.flatnonzero(n)
                names, bands, bits = [None] * len(n), [None] * len(n), [None] * len(n)
                if len(full):
                    tight = np.append(edges[full], edges[-1])
                    total = mix(np.add.reduceat(mix(hashes), tight[:-1]) + n[full].astype(np.uint64))
                    for i, name, keys, bitmap in zip(full, signed(total).tolist(), signed(band_keys(hashes, tight)), bitmaps(hashes, tight)):
                        names[i], bands[i], bits[i] = name, keys, bitmap
                part = batch.slice(row, len(n))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
                    ["place", "tie", "n", "class", "bands", "bits"],
                )

    schema = "place long, tie long, n long, class long, bands array<long>, bits array<long>"
    return docs.select(id_order().alias("place"), F.xxhash64("text").alias("tie"), "text").mapInArrow(signed_rows, schema)


def sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(class, n, bits, hashes) with the sorted shingle hashes as bytes, read again from one document of each class."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(3)):
                hashes, edges = shingle_sets(data, offsets)
                part = batch.slice(row, len(offsets) - 1)
                sets = [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sets, pa.binary())], ["class", "n", "bits", "hashes"])

    texts = docs.select(id_order().alias("place"), F.xxhash64("text").alias("tie"), "text")
    # Repeated rows go while the join still has them side by side, so that no hashes are shuffled.
    found = texts.join(classes, ["place", "tie"]).dropDuplicates(["place", "tie"]).select("class", "n", "bits", "text")
    return found.mapInArrow(hashed, "class long, n long, bits array<long>, hashes binary")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps allow a similarity of ``percent``: the overlap is at most half of what sizes leave after the differing bits."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP_LONGS)), F.lit(0))
    fits = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    return fits & ((100 + percent) * (sizes - differ) >= 2 * percent * sizes)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose exact similarity is at least ``percent`` per cent."""

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = sets.alias("x"), sets.alias("y")
    met = pairs.join(left, F.col("a") == F.col("x.class")).join(right, F.col("b") == F.col("y.class")).where(may_link("x", "y", percent))
    return met.select("a", "b", "x.hashes", F.col("y.hashes").alias("others")).mapInArrow(exact, "a long, b long")


def merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components (class, component) that links connect; each takes the smallest number it can reach."""
    turn = 0
    while True:
        a, b = (components.select(F.col("class").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
        ends = links.join(a, "a").join(b, "b").where("of_a <> of_b")
        lower = ends.groupBy(F.greatest("of_a", "of_b").alias("component")).agg(F.min(F.least("of_a", "of_b")).alias("lower"))
        lower = materialize(lower, f"hooks_{turn}")
        if lower.isEmpty():
            return components
        moved = components.join(lower, "component", "left")
        components = materialize(moved.select("class", F.coalesce("lower", "component").alias("component")), f"components_{turn}")
        turn += 1


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(place, tie, n_shingles, component, group) for every row.

    ``place`` is the id, or 2**63-1 where it is missing; ``tie`` is a hash of the
    text.  ``component`` is the smallest place that links reach; groups whose ids are
    missing or repeated can share it, but never ``group``.  Empty and missing texts
    have no shingles and no group, and stay alone.  Repeated rows are linked copies.
    """
    with temporary_copies() as keep:
        return keep(_grouped(docs, percent), "groups")


def _tiled(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All rows, their classes, the classes that share a tile, and the tiles (class, band, key) of several classes.

    Band keys and bitmaps take most of the space, so only classes with a neighbour keep them.
    """
    with temporary_copies() as keep:
        signed_rows = materialize(signatures(docs), "signatures")
        first = F.min(F.struct("place", "tie", "n", "bits", "bands")).alias("first")
        classes = signed_rows.where("n > 0").groupBy("class").agg(first, F.count(F.lit(1)).alias("size"))
        classes = materialize(classes.select("class", "first.*", "size"), "all_classes")
        same = Window.partitionBy("key")
        tiles = classes.select("class", F.posexplode("bands").alias("band", "key"))
        shared = F.min("class").over(same) < F.max("class").over(same)
        tiles = keep(tiles.withColumn("shared", shared).where("shared").drop("shared"), "tiles")
        near = keep(classes.join(tiles.select("class").distinct(), "class", "left_semi").drop("size"), "near")
        rows = keep(signed_rows.select("place", "tie", "n", "class"), "rows")
        return rows, keep(classes.select("class", "place", "size"), "classes"), near, tiles


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    rows, classes, near, tiles = _tiled(docs)
    same = Window.partitionBy("key")
    components = near.select("class", F.col("class").alias("component"))
    sets = materialize(sets_of(docs, near.select("place", "tie", "class", "n", "bits")), "sets")

    for turn, most in enumerate(LEADERS):
        lot = F.struct(F.xxhash64("class", F.lit(turn)).alias("lot"), "class", "component")
        met = tiles.join(components, "class").withColumn("leader", F.min(lot).over(same)).where("component <> leader.component")
        leaders = F.slice(F.array_sort(F.collect_set("leader")), 1, most)
        pairs = met.groupBy("class").agg(leaders.alias("leaders")).select(F.col("class").alias("a"), F.explode("leaders.class").alias("b"))
        components = merge(components, materialize(linked(pairs, sets, percent), f"links_{turn}"))

    placed = tiles.join(components, "class")
    apart = F.min("component").over(same) < F.max("component").over(same)
    mixed = placed.withColumn("apart", apart).where("apart").drop("apart").join(near.select("class", "n", "bits", "bands"), "class")
    mixed = materialize(mixed, "mixed")
    x, y = mixed.alias("x"), mixed.alias("y")
    fits = (F.col("x.class") < F.col("y.class")) & (F.col("x.component") != F.col("y.component")) & may_link("x", "y", percent)
    before = [F.slice(f"{name}.bands", F.lit(1), F.col("x.band")) for name in "xy"]
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & fits & ~F.arrays_overlap(*before))
    pairs = met.select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
    components = merge(components, materialize(linked(pairs, sets, percent), "links"))

    named = classes.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = materialize(named, "named")
    # Only components of several rows need a look at their smallest id; sums are combined before they are shuffled.
    least = named.groupBy("component").agg(F.min("place").alias("least"), F.sum("size").alias("rows")).where("rows > 1").drop("rows")
    least = named.join(least, "component")
    found = rows.join(least.select("class", "least", F.col("component").alias("group")), "class", "left")
    return found.select("place", "tie", F.col("n").alias("n_shingles"), F.coalesce("least", "place").alias("component"), F.coalesce("group", "class").alias("group"))


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates(docs, percent)
    linked_rows = groups.where("n_shingles > 0")
    kept = linked_rows.groupBy("group").agg(F.min(F.struct("place", "tie")).alias("first")).select("first.*")
    alone = groups.where("n_shingles = 0").select("place", "tie")
    rows = docs.withColumns({"_place": id_order(), "_tie": F.xxhash64("text")})
    kept = kept.unionByName(alone).distinct().select(F.col("place").alias("_place"), F.col("tie").alias("_tie"))
    first_of_equal = Window.partitionBy("_place", "_tie").orderBy(F.lit(1))
    return rows.join(kept, ["_place", "_tie"]).withColumn("_n", F.row_number().over(first_of_equal)).where("_n = 1").select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates (75 % of common five-word shingles or more)."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    known = [F.when(F.col(c) != LAST_ID, F.col(c)).alias(name) for c, name in (("place", "doc_id"), ("component", "component_id"))]
    return groups.select(known[0], "n_shingles", known[1])
