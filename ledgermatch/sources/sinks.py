"""Writing report tables and logs.

Report tables are partitioned by run and written with dynamic partition
overwrite, so a rerun or a restart replaces exactly the runs it carries and
never appends a run twice.  The count log is append-only, as a log is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def default_table_location(spark: SparkSession, name: str, source: str = "") -> str:
    """Folder for a table written when the caller names none: under the session's warehouse.

    ``source`` (the input folder) picks a sub-folder, so jobs over different
    inputs never share output tables.
    """
    root = spark.conf.get(WAREHOUSE_SETTING)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{root.rstrip('/')}/ledgermatch/{name}/{tag}"


def write_table(df: DataFrame, path: str, *, partition_by: str | None = None, fmt: str = "parquet", ordered: bool = False) -> None:
    """Write ``df`` to ``path``; with ``partition_by`` only the partitions in ``df`` are replaced.

    Rows of one partition value are brought together on their way to the files, so
    a small one gets one file and a large one several.  ``ordered`` rows stay as dealt.
    """
    if partition_by is not None and not ordered:
        df = df.hint("rebalance", partition_by)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_report(tables: dict[str, DataFrame], folder: str, *, partition_by: str | None = "run_id", fmt: str = "parquet") -> dict[str, str]:
    """Write each named, sorted report table to its own folder under ``folder``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(df, path, partition_by=partition_by, fmt=fmt, ordered=True)
        paths[name] = path
    return paths


def append_count_log(counts: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Append count rows to the log at ``target`` and return the appended rows as written."""
    counts.write.format(fmt).mode("append").save(target)
    return counts
