"""Balanced label propagation: equal texts move towards one shard while shards stay even.

Documents start in a shard by hash.  Equal texts are linked.  In every round
each part of a group of links asks for the shard that holds most of its group;
requests beyond a shard's room are turned down by lot, and the last round grants
them all.  At the end every shard gets the same number of documents, at most one
apart: what overfills a shard moves in whole groups, and documents without links
fill the gaps.
All steps are DataFrame operations.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table

ROWS_PER_BLOCK = 2_000
#: Groups below this part of a shard are placed in bundles, so that the table of sizes stays small.
PARTS_PER_SHARD = 100


def number_rows(df: DataFrame, within: str, order: str, total: int) -> DataFrame:
    """Add ``n``, a gapless number from 0 in every value of ``within``, with equal ``order`` values side by side.

    Rows are numbered in blocks by a hash of ``order``; the blocks' first numbers
    come from a table with one row per block, so no task sees a whole shard.
    """
    df = df.withColumn("block", F.pmod(F.xxhash64(order), F.lit(max(1, -(-total // ROWS_PER_BLOCK)))))
    sizes = df.groupBy(within, "block").agg(F.count(F.lit(1)).alias("block_rows"))
    before = F.sum("block_rows").over(Window.partitionBy(within).orderBy("block")) - F.col("block_rows")
    place = F.row_number().over(Window.partitionBy(within, "block").orderBy(order)) - 1
    return df.join(sizes.select(within, "block", before.alias("first")), [within, "block"]).withColumn("n", F.col("first") + place).drop("block", "first")


def place_groups(sizes: list[tuple[int, int, int]], capacity: list[int]) -> tuple[dict[int, int], list[tuple[int, int, int]], list[int]]:
    """Shards for groups given as (name, rows, present shard), the largest first.

    A group stays where it is if there is room, or moves as a whole to the shard with
    the most room.  Returns the shards of whole groups, (name, shard, rows) for the
    parts of groups that no shard can take, and the room that is left.
    """
    room, whole, parts = list(capacity), {}, []
    for name, rows, present in sorted(sizes, key=lambda group: (-group[1], group[0])):
        shard = present if rows <= room[present] else room.index(max(room))
        if rows <= room[shard]:
            whole[name] = shard
            room[shard] -= rows
            continue
        while rows:
            shard = room.index(max(room))
            part = min(rows, room[shard])
            parts.append((name, shard, part))
            room[shard], rows = room[shard] - part, rows - part
    return whole, parts, room


def _by_shard(values: list[int], shard: str = "shard") -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def granted(flows: dict[tuple[int, int], int], shards: int, capacity: int) -> list[float]:
    """The share of requests that each shard can grant; ``flows`` has the rows by (present, wanted) shard.

    A shard's room counts the rows that the others let leave it, so full shards
    can exchange rows.
    """
    load = [sum(n for (i, _), n in flows.items() if i == j) for j in range(shards)]
    asked = [sum(n for (i, k), n in flows.items() if k == j != i) for j in range(shards)]
    share = [1.0] * shards
    for _ in range(50):
        left = [sum(n * share[k] for (i, k), n in flows.items() if i == j != k) for j in range(shards)]
        share = [min(1.0, max(0.0, capacity - load[j] + left[j]) / max(asked[j], 1)) for j in range(shards)]
    return share


def propagate(cells: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Move cells (parts of a group that started in one shard, with ``n`` rows) towards their group's main shard."""
    for turn in range(rounds):
        held = cells.groupBy("text_key", "shard").agg(F.sum("n").alias("held"))
        tie = F.pmod(F.col("shard") + F.col("text_key"), F.lit(shards))
        wanted = held.groupBy("text_key").agg(F.max_by("shard", F.struct("held", tie)).alias("wanted"))
        asked = cells.join(wanted, "text_key")
        flows = {(f["shard"], f["wanted"]): f["n"] for f in asked.groupBy("shard", "wanted").agg(F.sum("n").alias("n")).collect()}
        if all(present == wanted for present, wanted in flows):
            break
        chance = granted(flows, shards, capacity) if turn < rounds - 1 else [1.0] * shards
        lot = F.pmod(F.xxhash64("text_key", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        moved = F.when(lot < _by_shard(chance, "wanted"), F.col("wanted")).otherwise(F.col("shard"))
        cells = materialize(asked.select("text_key", "origin", "n", moved.alias("shard")), f"round_{turn}")
    return cells


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Put every row in a shard: adds ``size``, ``text_crc32``, ``shard`` and ``slot``; the text is not kept.

    Shards differ by at most one row.  Equal texts share a shard unless no
    shard has room for all of them.  A missing text counts as an empty one, of size 1; missing
    ids and repeated rows are rows like any other.  No rows in, none out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows.withColumn("origin", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), "sizes")
    total = rows.count()
    capacity = [(total * (j + 1)) // shards - (total * j) // shards for j in range(shards)]
    cells = rows.groupBy("text_key", "origin").agg(F.count(F.lit(1)).alias("n"))
    groups = cells.groupBy("text_key").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    linked = materialize(cells.join(groups.select("text_key"), "text_key").withColumn("shard", F.col("origin")), "cells")
    settled = propagate(linked, shards, min(capacity), rounds)

    small = max(1, min(capacity) // PARTS_PER_SHARD)
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(PARTS_PER_SHARD)) * shards + F.col("present")
    groups = settled.groupBy("text_key").agg(F.sum("n").alias("group_size"), F.min("shard").alias("present"))
    groups = materialize(groups.withColumn("name", F.when(F.col("group_size") > small, F.col("text_key")).otherwise(bundle)), "groups")
    sizes = {r["name"]: (r["rows"], r["present"]) for r in groups.groupBy("name").agg(F.sum("group_size").alias("rows"), F.min("present").alias("present")).collect()}
    whole, parts, room = place_groups([(name, *size) for name, size in sizes.items()], capacity)

    # Rows of groups in parts, then rows without links, are numbered in one line that is cut into the shards' gaps.
    filled = [0] * shards
    for name, shard in whole.items():
        filled[shard] += sizes[name][0]
    starts, cuts, end = {}, [], 0
    for name, shard, n in [*parts, *((None, j, n) for j, n in enumerate(room))]:
        starts.setdefault(name, end)
        cuts.append((end + n, shard, filled[shard] - end))
        filled[shard], end = filled[shard] + n, end + n
    names = [*whole, *(name for name in starts if name is not None)]
    columns = {"name": names, "shard": [whole.get(name) for name in names], "start": [starts.get(name) for name in names]}
    table = pa.table(columns, pa.schema([("name", pa.int64()), ("shard", pa.int32()), ("start", pa.int64())]))
    places = F.broadcast(docs.sparkSession.createDataFrame(table))
    rows = rows.join(groups.join(places, "name").select("text_key", "group_size", "shard", "start"), "text_key", "left")

    columns = ["doc_id", "size", "text_crc32"]
    kept = number_rows(rows.where("shard is not null"), "shard", "row", total)
    near = F.when(F.col("group_size") > small, F.col("row")).otherwise(F.col("text_key"))
    free = rows.where("shard is null").withColumns({"start": F.coalesce("start", F.lit(starts[None])), "near": near})
    at = F.col("start") + F.col("n")
    gap = F.coalesce(*[F.when(at < upper, F.struct(F.lit(shard).alias("shard"), (at + shift).alias("slot"))) for upper, shard, shift in cuts])
    free = number_rows(free, "start", "near", total).select(*columns, gap.alias("gap")).select(*columns, "gap.shard", F.col("gap.slot").cast("long").alias("slot"))
    return kept.select(*columns, "shard", F.col("n").cast("long").alias("slot")).unionByName(free)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus in 8 shards whose row counts differ by at most one."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
