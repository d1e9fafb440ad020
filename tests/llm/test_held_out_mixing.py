"""Mixing on documents whose labels the classifier has not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgermatch.llm import mixing


def test_unseen_toxic_text_goes_and_clean_text_stays(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    seen = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    mixed = mixing.mix(docs.select("doc_id", "text"), labels.where(seen))
    unseen = mixed.join(mixing.label_domains(labels).where(~seen), "doc_id")
    gone = {r.domain: r.gone for r in unseen.groupBy("domain").agg(F.avg((F.col("copies") == 0).cast("int")).alias("gone")).collect()}
    assert gone[mixing.DOMAINS.index("clean")] <= 0.01
    assert gone[mixing.DOMAINS.index("toxic")] > 0.5


def test_missing_texts_empty_tables_and_odd_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "some text"), (2, ""), (3, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (3, None, None), (None, 1, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    assert mixing.mix(docs, labels).count() == 4
    assert mixing.mix(docs, labels.limit(0)).count() == 4
    assert mixing.mix(docs.limit(0), labels).count() == 0
