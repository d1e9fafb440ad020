"""Joining the physical lines of CSV files into records.

A quoted field may hold line breaks, so whether a line starts a record depends on
all lines before it.  Still, no task reads a whole file.  A line maps the state
before it (inside quotes or not) to the state after it, and there are only four such
maps: two always end in one state, one keeps the state, one swaps it.  So the
state after a line is the last fixed one, swapped once for every swapping line
since; that is a running count and a running last value.  Blocks of lines are
scanned by themselves for both possible states at their start, and a small table
with one row per block settles which of the two holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermatch.sources.uploads import FILE_KEY, IN_QUOTES

# Lines of one file that one task scans in order.
BLOCK_LINES = 1 << 20

# A line, with a comma in front, whose last field opens with a quote that never closes.
_LEFT_OPEN = rf'^(?:,(?:"{IN_QUOTES}"[^,]*+|(?!")[^,]*+))*+,"{IN_QUOTES}\z'


def left_open(line: Column, inside: bool = False) -> Column:
    """Whether a quoted field is open at the end of the line, which starts ``inside`` one or between fields."""
    return F.concat(F.lit(',"' if inside else ","), line).rlike(_LEFT_OPEN)


def _run_states(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Adds ``after_closed`` and ``after_open``: the state after each row if the rows start closed, and if they start open.

    Reads ``from_closed`` and ``from_open``, the state after the row itself in either case.
    """
    swaps = F.when(F.col("from_closed") & ~F.col("from_open"), 1).otherwise(0)
    rows = rows.withColumn("__swapped", F.sum(swaps).over(order) % 2 == 1)
    fixed = F.col("from_closed") == F.col("from_open")
    rows = rows.withColumn("__base", F.when(fixed, F.col("from_closed") != F.col("__swapped")))
    base = F.last("__base", ignorenulls=True).over(order)
    return rows.withColumns(
        {
            "after_closed": F.coalesce(base, F.lit(False)) != F.col("__swapped"),
            "after_open": F.coalesce(base, F.lit(True)) != F.col("__swapped"),
        }
    ).drop("__swapped", "__base")


def place_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Adds to every line ``first`` (line_no and line_id of its record's first line), ``whole`` and ``unclosed``.

    ``whole`` lines are records by themselves.  ``unclosed`` holds for all lines
    of a file that ends inside a quoted field.
    """
    file = list(FILE_KEY)
    place = F.struct("line_no", "line_id")
    rows = lines.withColumns(
        {
            "__block": F.floor(F.col("line_no") / block_lines),
            "from_closed": left_open(F.col("line")),
            "from_open": left_open(F.col("line"), inside=True),
        }
    )
    order = Window.partitionBy(*file, "__block").orderBy("line_no", "line_id")
    rows = _run_states(rows, order)
    before_closed, before_open = F.lag("after_closed", 1, False).over(order), F.lag("after_open", 1, True).over(order)
    rows = rows.withColumns({"before_closed": before_closed, "before_open": before_open})
    rows = rows.withColumns(
        {f"first_{start}": F.last(F.when(~F.col(f"before_{start}"), place), ignorenulls=True).over(order) for start in ("closed", "open")}
    )

    # One row per block: its own map from the state before it to the state after it, and its last start of a record.
    last = F.max_by(F.struct("after_closed", "after_open", "first_closed", "first_open"), place)
    blocks = rows.groupBy(*file, "__block").agg(last.alias("__last")).select(*file, "__block", "__last.*")
    blocks = blocks.withColumnsRenamed({"after_closed": "from_closed", "after_open": "from_open"})
    by_file = Window.partitionBy(*file).orderBy("__block")
    blocks = _run_states(blocks, by_file).withColumn("starts_open", F.lag("after_closed", 1, False).over(by_file))
    own_first = F.when(F.col("starts_open"), F.col("first_open")).otherwise(F.col("first_closed"))
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.withColumn("__own_first", own_first).select(
        *file,
        "__block",
        "starts_open",
        F.last("__own_first", ignorenulls=True).over(earlier).alias("first_before"),
        F.last("after_closed").over(whole_file).alias("unclosed"),
    )

    def settled(kind: str) -> Column:
        return F.when(F.col("starts_open"), F.col(f"{kind}_open")).otherwise(F.col(f"{kind}_closed"))

    return rows.join(blocks, [*file, "__block"]).select(
        *lines.columns,
        F.coalesce(settled("first"), "first_before").alias("first"),
        (~settled("before") & ~settled("after")).alias("whole"),
        "unclosed",
    )


def join_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Upload lines as records: ``line`` holds the whole record, ``line_no`` and ``last_line`` its first and last line.

    Lines of one record are joined by a newline.  A file that ends inside a
    quoted field gives one row, ``unclosed``: the line in which that field opens.
    """
    columns = ["line_id", "upload_id", "file_name", "side", "line_no", "line"]
    placed = place_lines(lines.select(*columns), block_lines)
    whole = placed.where("whole and not unclosed").select(*columns, F.col("line_no").alias("last_line"), "unclosed")
    split = placed.where("not whole and not unclosed").groupBy(*FILE_KEY, "first").agg(
        F.first("file_name").alias("file_name"),
        F.sort_array(F.collect_list(F.struct("line_no", "line_id", "line"))).alias("lines"),
    )
    split = split.select(
        F.col("first.line_id"),
        "upload_id",
        "file_name",
        "side",
        "first.line_no",
        F.array_join("lines.line", "\n").alias("line"),
        F.element_at("lines", -1)["line_no"].alias("last_line"),
        F.lit(False).alias("unclosed"),
    )
    starts = placed.where((F.col("line_id") == F.col("first.line_id")) & F.col("unclosed")).withColumn("last_line", F.col("line_no"))
    opened = starts.groupBy(*FILE_KEY).agg(F.max_by(F.struct(*split.columns), F.struct("line_no", "line_id")).alias("last"))
    opened = opened.select("last.*")
    return whole.unionByName(split).unionByName(opened)
