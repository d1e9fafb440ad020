"""For each line, the most similar line of another table, without forming all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The day of a missing date, and the distance to it: further than any real one.
NO_DAY = -(1 << 30)
NO_DISTANCE = 1 << 30


def day_number(date: Column) -> Column:
    """Days since 1970, ``NO_DAY`` for a missing date, so that days can be compared as keys."""
    return F.coalesce(F.date_diff(date, F.lit("1970-01-01").cast("date")), F.lit(NO_DAY))


def nearest_lines(wanted: DataFrame, known: DataFrame, keys: Sequence[str], within: int | None = None) -> DataFrame:
    """The line of ``known`` that is nearest to each distinct (``keys``, ``tax``, ``day``) of ``wanted``.

    Nearest is the smallest difference of ``tax``, then the fewest days, then the
    smallest ``row_id``.  Adds ``near``, a struct of ``difference``, ``days``, ``row_id`` and ``tax``;
    combinations without any line (``within`` that difference) are left out.

    Both tables are first reduced to distinct amounts, each with its days, and the
    next amounts below and above come from one sorted pass.  With ``within``, that
    pass is cut into ranges of amounts, so a supplier of any size spreads over tasks.
    """
    per_day = known.groupBy(*keys, "tax", "day").agg(F.min("row_id").alias("row_id"))
    amounts = per_day.groupBy(*keys, "tax").agg(F.collect_list(F.struct("day", "row_id")).alias("lines"))
    asked = wanted.select(*keys, "tax", "day").distinct().withColumn("lines", F.lit(None).cast(amounts.schema["lines"].dataType))
    amounts, group = amounts.withColumn("day", F.lit(None).cast("int")), list(keys)
    if within is not None:
        group.append("__range")
        own = F.floor(F.col("tax") / within)
        amounts = amounts.withColumn("__range", F.explode(F.array(own - 1, own, own + 1)))
        asked = asked.withColumn("__range", own)

    order = Window.partitionBy(*group).orderBy("tax", F.col("lines").isNull())
    amount = F.when(F.col("lines").isNotNull(), F.struct("tax", "lines"))
    below = F.last(amount, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(amount, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    both = amounts.unionByName(asked).withColumns({"__below": below, "__above": above}).where("lines is null")

    def closest(side: str) -> Column:
        def of_line(line: Column) -> Column:
            dated = (F.col("day") != NO_DAY) & (line["day"] != NO_DAY)
            days = F.when(dated, F.abs(F.col("day") - line["day"])).otherwise(NO_DISTANCE)
            return F.struct(days.alias("days"), line["row_id"].alias("row_id"))

        line, tax = F.array_min(F.transform(F.col(f"{side}.lines"), of_line)), F.col(f"{side}.tax")
        found = F.struct(F.abs(F.col("tax") - tax).alias("difference"), line["days"].alias("days"), line["row_id"].alias("row_id"), tax.alias("tax"))
        return F.when(F.col(side).isNotNull(), found)

    near = both.select(*keys, "tax", "day", F.least(closest("__below"), closest("__above")).alias("near")).where("near is not null")
    return near if within is None else near.where(F.col("near.difference") <= within)
