"""Expressions and joins that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but a space or one of the five ASCII control characters
#: tab, line feed, vertical tab, form feed and carriage return.
WORD = "[^ \\t-\\r]+"

#: A lookup table of at most this many rows is sent to every executor.
BROADCAST_ROWS = 50_000


def whole_text(column: str = "text") -> Column:
    """The text, a null one being empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def id_bucket(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus, F.lit(-1))


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of many rows with a stored table that has one row per ``key``.

    Null keys match each other.  The table is counted: up to ``BROADCAST_ROWS`` rows it is
    broadcast and the many rows stay where they are; a larger one is joined by a shuffle,
    whose oversized partitions adaptive execution splits.
    """
    found = table.withColumnRenamed(key, "_lookup_key")
    if table.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    return rows.join(found, rows[key].eqNullSafe(found["_lookup_key"]), "left").drop("_lookup_key")
