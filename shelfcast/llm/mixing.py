"""Mixing sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import WORD, lookup, whole_text
from shelfcast.session import cut_lineage

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)

#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3

#: Draws that are tried for each source.
SEEDS = 32

#: Two rates that differ by less than this are the same; it absorbs rounding in the shares.
ROUNDING = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has ``source`` and ``size``.  The result has one row per source, a null source
    being one of its own: ``source, source_size, target, rate``.  The sum of all sizes is
    shared by weight; a source whose share exceeds ``most_repeats`` times its size stops
    there and the others share the excess by weight, again and again until none is above.

    Sources reach their limit in order of limit per weight.  So the first k of that order
    are at their limit, the rest share what is left, and k is the smallest number for which
    the next source stays within its limit, which is the one with the highest level:
    running sums find it without a loop.  Only the
    table of sources, one row each, is sorted as a whole.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("limit", most_repeats * F.col("source_size"))
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("left_over", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left_over") / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("limit", F.col("weight") * F.coalesce("level", "limit_per_weight")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def _copies(seed: Column) -> Column:
    """Copies of a row with ``doc_id`` and ``rate``: as many as the rate's whole part, and one
    more with a probability equal to its fraction, drawn from the id and the seed."""
    rate = F.col("rate") + ROUNDING
    draw = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / float(2**53)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate) - ROUNDING, 1).otherwise(0)).cast("int")


def source_rates(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                 most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source_targets`` of stored rows ``doc_id, source, size``, with a ``seed`` per source.

    A source with few or very unequal documents can miss its target by chance.  So the words
    that each of ``SEEDS`` seeds would take are summed up, and the source gets the seed that
    comes closest.
    """
    targets = cut_lineage(source_targets(sized, weights, most_repeats))
    misses = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.lit(seed))) - F.first("target")).alias("miss"),
                       F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    seeds = (lookup(sized, targets, "source").groupBy("source")
             .agg(F.array_min(F.array(*misses))["seed"].alias("seed")))
    return cut_lineage(lookup(targets, cut_lineage(seeds), "source"))


def _sizes(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    return cut_lineage(docs.select("doc_id", "source", size.alias("size")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
             most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns are left out.
    Returns ``doc_id, size, source_size, target, copies, taken``.  Draws depend on ids alone,
    so reruns agree and no row moves between tasks.  Rows that share an id share the draw.  A
    null or empty text has size 0 and takes no words.
    """
    sized = _sizes(docs)
    return (lookup(sized, source_rates(sized, weights, most_repeats), "source")
            .withColumn("copies", _copies(F.col("seed")))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
        most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mixed documents themselves: each row of ``docs``, with all its columns, as often
    as ``plan_mix`` takes it."""
    rates = source_rates(_sizes(docs), weights, most_repeats).select("source", "rate", "seed")
    return (lookup(docs.select("doc_id", "source", F.struct("*").alias("row")), rates, "source")
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("seed")))))
            .select("row.*"))
