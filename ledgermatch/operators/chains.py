"""Following links to the end of their chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize


def chain_ends(links: DataFrame, table: str = "Datasource") -> DataFrame:
    """(``table``, ``row_id``, ``end``) for ``links`` of (``table``, ``row_id``, ``parent``) without circles.

    In each round every line takes over the link of the line it points to, so the
    distance covered doubles: a chain of a thousand links ends after ten rounds.
    """
    links = materialize(links.select(table, "row_id", "parent"), "links")
    while True:
        onward = links.select(table, F.col("row_id").alias("parent"), F.col("parent").alias("next"))
        moved = links.join(onward, [table, "parent"], "left")
        links = materialize(moved.select(table, "row_id", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.select(table, "row_id", F.col("parent").alias("end"))
