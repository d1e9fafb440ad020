"""Pairing lines of two ledgers by key and position.

The k-th line of a key on one side meets the k-th line of the same key on
the other side, so pairs never multiply rows.  Positions come from
:func:`ledgermatch.operators.ordinals.keyed_positions`, which stays bounded
however large a key is; the pairing join's key includes the position, so a
hot key spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.ordinals import DEFAULT_BUCKET_WIDTH, keyed_positions


def occurrence_number(
    df: DataFrame, keys: Sequence[str], *, order: str = "row_id", out: str = "occurrence", width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Adds ``out``: 1 + the number of lines with the same ``keys`` and a smaller ``order``."""
    ranked = keyed_positions(df, keys, order=order, side=None, width=width, prefix="__occ_")
    return ranked.withColumnRenamed("__occ_k", out).drop("__occ_n_own")


def group_total(
    df: DataFrame, keys: Sequence[str], amount: str, *, out: str = "group_total", width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the lines sharing ``keys``, on each of them."""
    summed = keyed_positions(df, keys, side=None, value=amount, width=width, prefix="__gt_")
    return summed.withColumnRenamed("__gt_t_own", out).drop("__gt_k", "__gt_n_own")


def pair_by_occurrence(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    order: str = "row_id",
    out: str = "partner_value",
) -> DataFrame:
    """Every ``left`` line with ``value`` of the ``right`` line of the same key and position (null if none)."""
    keys = list(keys)
    lpos = occurrence_number(left, keys, order=order, out="__k")
    rpos = occurrence_number(right.select(*keys, order, value), keys, order=order, out="__k")
    partners = rpos.select(*keys, "__k", F.col(value).alias(out), F.col(order).alias(f"partner_{order}"))
    return lpos.join(partners, on=[*keys, "__k"], how="left").withColumnRenamed("__k", "occurrence")


def flag_counterpart_exists(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, order: str = "row_id", out: str = "has_counterpart"
) -> DataFrame:
    """Adds ``out`` to ``left``: the other side has a line with the same key at the line's position."""
    paired = pair_by_occurrence(left, right.withColumn("__one", F.lit(1)), keys, "__one", order=order, out="__p")
    return paired.withColumn(out, F.col("__p").isNotNull()).drop("__p", f"partner_{order}", "occurrence")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct key combinations of ``df`` (a semi-join's right side)."""
    return df.select(*keys).distinct()
