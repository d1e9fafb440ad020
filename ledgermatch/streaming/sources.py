"""Streaming reads of the named tables and where stream state is kept."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of its files (new files arrive as new batches).

    The schema is taken from the table as it stands.  A table stored as a
    single file is watched through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def progress_location(output: str, source: str) -> str:
    """Checkpoint folder of a stream from ``source``: beside its output, so every output has its own progress."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output.rstrip('/')}_progress/{tag}"


def run_to_end(query) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
