"""Joins with lookup tables, and ranks, that stay right and spread out at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage

#: A lookup table of at most this many rows is sent to every executor.
BROADCAST_ROWS = 50_000


def lookup(rows: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Left join with a table that has one row per ``key``.

    The table is counted first.  A small one is broadcast, so that rows with few different
    keys, such as a day type, are not gathered by key; a larger one is joined by a shuffle.
    """
    small = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(table) if small else table, key, "left")


def global_rank(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their 0-based place in the order of columns that tell all rows apart.

    Rows are dealt out by ranges of that order, numbered within each range, and moved up by
    the sizes of the ranges before it, so that no task sorts them all.
    """
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect())
    starts, total = [F.lit(-1), F.lit(0)], 0
    for part, size in sizes:
        starts += [F.lit(part), F.lit(total)]
        total += size
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranged.withColumn(name, (place + F.element_at(F.create_map(*starts), F.col("_range"))).cast("int")
                             ).drop("_range")
