"""Exact positions and totals within key groups, safe for very large groups.

A window partitioned by a key sends the whole key to one task.  When one key
holds a large share of the rows (missing supplier ids all become ``'0'``, one
supplier dominates a run, or one line is copied many times) that task carries
the job.  The functions here therefore split every key into *buckets* of the
ordering column: ``bucket = floor(row_id / width)``.  Because ``row_id`` is
unique per side, a bucket holds at most ``width`` lines of a side, so each
window partition is bounded no matter how hot the key is.

Positions inside a bucket come from ``row_number``; the bucket's offset is the
number of the key's lines in earlier buckets, computed on a small table with
one row per (key, bucket, side) — at most (row_id span / width) rows per key.
Totals per key and per side, and the other side's totals, come from the same
small table.  The small table is joined back on exactly the columns the lines
were partitioned by, so the lines shuffle once per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines of one side per bucket; bounds the rows one window partition sorts.
DEFAULT_BUCKET_WIDTH = 1 << 20

SIDE = "Datasource"
SIDES = ("Invoice", "Portal")


def order_bucket(order: Column, width: int) -> Column:
    """Bucket of the ordering value: consecutive ranges of ``width`` values."""
    return F.floor(order / F.lit(width)).cast("long")


def keyed_positions(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order: str = "row_id",
    side: str | None = SIDE,
    sides: tuple[str, str] = SIDES,
    value: str | None = None,
    eligible: str | None = None,
    width: int = DEFAULT_BUCKET_WIDTH,
    prefix: str = "",
    extend: Callable[[DataFrame], DataFrame] | None = None,
    with_first: bool = False,
) -> DataFrame:
    """Positions and totals of each line within its key, per side.

    ``keys`` must not hold nulls (fill them first); ``side`` splits the lines
    into the two ledgers.  Adds, under ``prefix``:

    * ``k`` — 1 + the number of lines of the same key and side with a smaller ``order``;
    * ``n_own`` / ``n_other`` — line counts of the key on the line's side and on the other;
    * ``t_own`` / ``t_other`` — sums of ``value`` likewise (when ``value`` is given; 0 if none);
    * ``first`` — smallest ``order`` of the key on the line's side (when ``with_first``);
    * ``k_elig_other`` — smallest ``k`` among the other side's lines where ``eligible``
      holds, null if there are none (when ``eligible`` is given).

    With ``side=None`` (or ``side`` inside ``keys``) the lines form one ledger
    and only ``k``, ``n_own``, ``t_own`` and the eligibility minimum of the
    same ledger are meaningful; the ``other`` columns are then absent.

    ``extend`` may add columns to the small per-(key, bucket, side) table
    before it is joined back; its ``__off`` column is 0 on exactly one row per
    key and side.
    """
    keys = list(keys)
    two_sided = side is not None and side not in keys
    b, lrn = "__bucket", "__lrn"
    part = [*keys, b, side] if two_sided else [*keys, b]
    by_side = [*keys, side] if two_sided else keys

    lines = df.withColumn(b, order_bucket(F.col(order), width)).repartition(*part)
    lines = lines.withColumn(lrn, F.row_number().over(Window.partitionBy(*part).orderBy(order)))

    aggs = [F.count(F.lit(1)).alias("__bn")]
    if value is not None:
        aggs.append(F.sum(value).alias("__bt"))
    if eligible is not None:
        aggs.append(F.min(F.when(F.col(eligible), F.col(lrn))).alias("__be"))
    if with_first:
        aggs.append(F.min(order).alias("__bf"))
    buckets = lines.groupBy(*part).agg(*aggs).repartition(*keys)

    per_side = Window.partitionBy(*by_side)
    earlier = per_side.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn(
        "__off", F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).cast("long")
    )
    side_cols = [F.sum("__bn").over(per_side).alias("__n")]
    if value is not None:
        side_cols.append(F.sum("__bt").over(per_side).alias("__t"))
    if eligible is not None:
        side_cols.append(F.min(F.col("__off") + F.col("__be")).over(per_side).alias("__ek"))
    if with_first:
        side_cols.append(F.min("__bf").over(per_side).alias(f"{prefix}first"))
    buckets = buckets.select(*part, "__off", *side_cols)

    out = [F.col("__off"), F.col("__n").cast("long").alias(f"{prefix}n_own")]
    if with_first:
        out.append(F.col(f"{prefix}first"))
    if value is not None:
        out.append(F.col("__t").alias(f"{prefix}t_own"))
    if eligible is not None and not two_sided:
        out.append(F.col("__ek").cast("long").alias(f"{prefix}k_elig_own"))
    if two_sided:
        per_key = Window.partitionBy(*keys)
        own_is_first = F.col(side) == F.lit(sides[0])

        def other(col: str, agg=F.max) -> Column:
            first = agg(F.when(F.col(side) == sides[0], F.col(col))).over(per_key)
            second = agg(F.when(F.col(side) == sides[1], F.col(col))).over(per_key)
            return F.when(own_is_first, second).otherwise(first)

        out.append(F.coalesce(other("__n"), F.lit(0)).cast("long").alias(f"{prefix}n_other"))
        if value is not None:
            out.append(F.coalesce(other("__t"), F.lit(0)).alias(f"{prefix}t_other"))
        if eligible is not None:
            out.append(other("__ek", F.min).cast("long").alias(f"{prefix}k_elig_other"))
    buckets = buckets.select(*part, *out)
    if extend is not None:
        buckets = extend(buckets)

    joined = lines.join(buckets, on=part, how="inner")
    return joined.withColumn(f"{prefix}k", (F.col(lrn) + F.col("__off")).cast("long")).drop(
        b, lrn, "__off"
    )


def window_positions(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order: str = "row_id",
    side: str | None = SIDE,
    sides: tuple[str, str] = SIDES,
    value: str | None = None,
    eligible: str | None = None,
    prefix: str = "",
    with_first: bool = False,
) -> DataFrame:
    """The same columns as :func:`keyed_positions`, from window functions alone.

    For lines already partitioned so that each key sits in one partition (for
    example by supplier, when no supplier is large): every window then runs
    on a local sort and nothing shuffles.  One window spec per key serves
    both sides: lines are ordered by side, then by ``order``, so a line's
    position on its side is its row number less the count of the first side
    when it belongs to the second; the totals use the whole frame of the
    same spec.
    """
    keys = list(keys)
    two_sided = side is not None and side not in keys
    if not two_sided:
        ordered = Window.partitionBy(*keys).orderBy(order)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        cols = {
            f"{prefix}k": F.row_number().over(ordered).cast("long"),
            f"{prefix}n_own": F.count(F.lit(1)).over(whole).cast("long"),
        }
        if value is not None:
            cols[f"{prefix}t_own"] = F.sum(value).over(whole)
        if with_first:
            cols[f"{prefix}first"] = F.min(order).over(whole)
        out = df.withColumns(cols)
        if eligible is not None:
            out = out.withColumn(
                f"{prefix}k_elig_own", F.min(F.when(F.col(eligible), F.col(f"{prefix}k"))).over(whole)
            )
        return out

    is_second = F.col(side) == F.lit(sides[1])
    ordered = Window.partitionBy(*keys).orderBy(is_second, F.col(order))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def on_side(which: int, expr: Column) -> Column:
        return F.when(F.col(side) == F.lit(sides[which]), expr)

    n_first = F.count(on_side(0, F.lit(1))).over(whole)
    n_second = F.count(on_side(1, F.lit(1))).over(whole)
    cols = {
        "__rn": F.row_number().over(ordered),
        "__n0": n_first,
        "__n1": n_second,
    }
    if value is not None:
        cols["__t0"] = F.coalesce(F.sum(on_side(0, F.col(value))).over(whole), F.lit(0))
        cols["__t1"] = F.coalesce(F.sum(on_side(1, F.col(value))).over(whole), F.lit(0))
    if with_first:
        cols["__f0"] = F.min(on_side(0, F.col(order))).over(whole)
        cols["__f1"] = F.min(on_side(1, F.col(order))).over(whole)
    out = df.withColumns(cols)

    def mine(c0: str, c1: str) -> Column:
        return F.when(is_second, F.col(c1)).otherwise(F.col(c0))

    def theirs(c0: str, c1: str) -> Column:
        return F.when(is_second, F.col(c0)).otherwise(F.col(c1))

    k = F.when(is_second, F.col("__rn") - F.col("__n0")).otherwise(F.col("__rn")).cast("long")
    result = {
        f"{prefix}k": k,
        f"{prefix}n_own": mine("__n0", "__n1").cast("long"),
        f"{prefix}n_other": theirs("__n0", "__n1").cast("long"),
    }
    if value is not None:
        result[f"{prefix}t_own"] = mine("__t0", "__t1")
        result[f"{prefix}t_other"] = theirs("__t0", "__t1")
    if with_first:
        result[f"{prefix}first"] = mine("__f0", "__f1")
    out = out.withColumns(result)
    if eligible is not None:
        elig_k = F.when(F.col(eligible), F.col(f"{prefix}k"))
        first_min = F.min(on_side(0, elig_k)).over(whole)
        second_min = F.min(on_side(1, elig_k)).over(whole)
        out = out.withColumn(
            f"{prefix}k_elig_other", F.when(is_second, first_min).otherwise(second_min).cast("long")
        )
    return out.drop("__rn", "__n0", "__n1", "__t0", "__t1", "__f0", "__f1")
