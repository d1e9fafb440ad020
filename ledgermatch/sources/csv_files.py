"""Reading CSV files as they are uploaded.

Files are read as text, one row per line, and then split and typed by
:mod:`ledgermatch.sources.uploads`, so files and stored upload lines follow
the same lenient rules.  A large file is read as many byte blocks in
parallel.  A line's number is the count of lines in the file's earlier blocks
plus its place inside its own block: a small table with one row per block
holds those counts, so no task ever holds more than one block of a file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.sources.records import join_records
from ledgermatch.sources.uploads import split_lines, typed_ledger

# Lines per file are numbered below this; the file's rank sits above it.
LINES_PER_FILE = 1 << 40

# The per-block table is broadcast up to this many rows (about 200 bytes each);
# past it the planner joins it by shuffle.
MAX_BROADCAST_BLOCKS = 100_000


def read_csv_lines(spark: SparkSession, paths: Sequence[str], side: str, upload_id: int) -> DataFrame:
    """The lines of ``paths`` (files of one side of one upload) in the upload-lines layout.

    ``line_id`` increases in file order: files in the order given, lines in
    the order written.
    """
    return reduce(DataFrame.unionByName, [_file_lines(spark, path, side, upload_id, rank) for rank, path in enumerate(paths)])


def _file_lines(spark: SparkSession, path: str, side: str, upload_id: int, rank: int) -> DataFrame:
    return _number_lines(spark.read.text(path)).select(
        (F.lit(rank * LINES_PER_FILE) + F.col("line_no")).cast("long").alias("line_id"),
        F.lit(upload_id).cast("long").alias("upload_id"),
        "file_name",
        F.lit(side).alias("side"),
        "line_no",
        "line",
    )


def _number_lines(text: DataFrame) -> DataFrame:
    """Lines of text files with ``file_name`` and ``line_no`` (1-based, in the order written).

    A byte block is read whole by one task, in order, so the monotonically
    increasing id runs without gaps over the lines of one block; its smallest
    value gives each line's place in the block.  The per-block table has at
    most one row per file plus one per input split, both known from the file
    listing before any task runs; it is broadcast when that bound is small.
    """
    lines = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"))
    earlier = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select("file_name", "block", "first_seq", F.coalesce(earlier, F.lit(0)).alias("lines_before"))
    most_blocks = len(text.inputFiles()) + text.rdd.getNumPartitions()
    if most_blocks <= MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name",
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).cast("int").alias("line_no"),
        "line",
    )


def _read_side(spark: SparkSession, paths: Sequence[str], side: str, upload_id: int) -> tuple[DataFrame, DataFrame]:
    """Each file by itself, record by record; a line break inside a quoted field becomes one newline."""
    sides = [typed_ledger(split_lines(join_records(_file_lines(spark, path, side, upload_id, rank))), side) for rank, path in enumerate(paths)]
    return tuple(reduce(DataFrame.unionByName, frames) for frames in zip(*sides))


def read_register(spark: SparkSession, paths: Sequence[str], upload_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(typed register ledger, quarantine) from register CSV files of one upload."""
    return _read_side(spark, paths, "register", upload_id)


def read_portal(spark: SparkSession, paths: Sequence[str], upload_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """(typed portal ledger, quarantine) from portal CSV files of one upload."""
    return _read_side(spark, paths, "portal", upload_id)
