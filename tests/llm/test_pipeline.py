"""The corpus pipeline as a whole, and its stages on tables with other columns.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_run_and_pack_every_kept_token(spark, data_root):
    placed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    ends = placed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("used <> end or end > 2048").count() == 0 < ends.count()


def test_stages_keep_other_columns(spark, data_root):
    draw = random.Random(3)
    texts = [" ".join(f"word{draw.randrange(3000)}" for _ in range(120)) + "." for _ in range(30)]
    rows = [(i, text, i, i + 1, i + 2, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, n_tokens long, _n long, `group` string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.collect()} <= set(rows), name
        assert name == "target_weights" or kept.count() == 30, name
