"""From a raw corpus to packed training sequences.

Each stage takes all documents that the one before kept and returns documents
with the same columns; the last returns the places of their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.jaccard import one_of_each
from ledgermatch.llm.mixing import mix
from ledgermatch.llm.packing import pack_documents
from ledgermatch.llm.passages import remove_passages
from ledgermatch.llm.quality import passing_documents
from ledgermatch.session import materialize
from ledgermatch.sources.tables import read_table


def _narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that no operator's own columns clash with them."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_present"), *others).alias("others"))


def _wide(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again; ``n_chars``, if there is one, counts the text as it is now."""
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the standard quality policy rejects."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _wide(one_of_each(_narrow(docs)), docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that is nothing else goes."""
    return _wide(remove_passages(_narrow(docs)).where("n_removed = 0 or n_removed < n_words"), docs)


def target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that clean, poor and toxic text have their target weights."""
    rows = _narrow(docs).withColumn("kept_text", F.col("text"))
    mixed = mix(rows, read_table(spark, sf_dir, "labels")).withColumnRenamed("kept_text", "text").where("copies > 0")
    return _wide(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("target_weights", target_weights),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written once and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
