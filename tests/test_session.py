"""Written copies: what they leave behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgermatch.session import SHUFFLE_CLEANUP_SETTING, materialize, temporary_copies


def shuffles_on_disk(spark) -> int:
    """Shuffle blocks that Spark's block manager still holds."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return sum(blocks.apply(i).name().startswith("shuffle_") for i in range(blocks.size()))


def test_copies_leave_no_shuffle_files(spark):
    before, setting = shuffles_on_disk(spark), spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    copy = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffles_on_disk(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == setting
    assert copy.count() == 7


def test_result_outlives_the_copies_it_was_made_from(spark):
    with temporary_copies() as keep:
        inner = materialize(spark.range(10), "inner")
        result = keep(inner.where("id > 4"), "result")
    assert result.count() == 5
    assert not any("inner" in f for f in result.inputFiles())
