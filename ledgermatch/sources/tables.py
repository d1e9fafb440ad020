"""Named Parquet tables under one data folder.

Each reader selects only the columns its callers use, so the Parquet scan
reads nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTER_COLUMNS = (
    "row_id",
    "run_id",
    "gstin",
    "invoice_date",
    "customer_name",
    "invoiceno",
    "ctinno",
    "taxablevalue",
    "cgst",
    "sgst",
    "igst",
    "uploaded_at",
)

PORTAL_COLUMNS = (
    "row_id",
    "run_id",
    "gstin",
    "period",
    "ctinno",
    "customer_name",
    "counter_filing_status",
    "invoiceno",
    "invoice_value",
    "invoice_date",
    "placeofsupply",
    "invoicetype",
    "reversecharge",
    "num",
    "rate",
    "taxablevalue",
    "igst",
    "cgst",
    "sgst",
    "cess",
    "downloaded_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps at ``path``, with the columns and types of ``schema``; empty before its first write."""
    empty = spark.createDataFrame([], schema)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


def register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's purchase register lines."""
    return read_table(spark, data_dir, "register_lines")


def portal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax portal's record of the same purchases."""
    return read_table(spark, data_dir, "portal_lines")
