"""Session helpers: where intermediate tables go, and a local session for scripts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Copies that the innermost block of temporary_copies has written so far.
_copies: ContextVar[list | None] = ContextVar("copies", default=None)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, or None when it names none."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


@contextmanager
def shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when the query ends, not when the JVM next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and continue from the written copy.

    Cuts the lineage so later steps plan against a short scan and survive lost
    executors without recomputing earlier steps.  The copy is a Parquet table
    under the session's checkpoint folder; without one, the rows are persisted
    to memory and disk instead.  Copies are deleted when the session's process ends.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root.rstrip('/')}/ledgermatch/{uuid.uuid4().hex}/{name}"
    with shuffle_files_deleted(spark):
        df.write.mode("errorifexists").parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    if _copies.get() is not None:
        _copies.get().append((files, target))
    return spark.read.parquet(path)


@contextmanager
def temporary_copies() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the copies that :func:`materialize` writes inside the block as soon as it ends.

    Gives a function that writes the block's result, which stays.  Nothing else
    from inside may be used afterwards, as its rows may be gone.
    """
    outer, made = _copies.get(), []
    _copies.set(made)

    def keep(result: DataFrame, name: str) -> DataFrame:
        _copies.set(outer)
        return materialize(result, name)

    try:
        yield keep
    finally:
        _copies.set(outer)
        for files, target in made:
            files.delete(target, True)


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for command-line runs; the web UI stays off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgermatch")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if scratch:
        builder = builder.config(CHECKPOINT_SETTING, f"{scratch}/checkpoints")
    return builder.getOrCreate()
