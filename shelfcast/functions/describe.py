"""The ``describe`` aggregate set: count, mean, sample deviation, min,
linearly interpolated quartiles and max, as one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_aggs(x: Column) -> list[Column]:
    """Aggregates of one measure; ``percentile`` interpolates linearly and is exact."""
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return [F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            q.alias("_q"), F.max(x).alias("max")]


def describe_long(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """One row per group and measure with the describe columns.

    Equal values of a group are counted first.  A running count along the sorted values then
    shows where the quartiles lie, so no buffer has to hold a group: the sort can spill.
    """
    structs = [F.struct(F.lit(name).alias("measure"), c.cast("double").alias("x"))
               for name, c in measures.items()]
    groups = [*keys, "measure"]
    counted = df.select(*keys, F.inline(F.array(*structs))).groupBy(*groups, "x").agg(
        F.when(F.col("x").isNull(), 0).otherwise(F.count("*")).alias("n"))
    group = Window.partitionBy(*groups)
    ranked = (counted.withColumn("upto", F.sum("n").over(group.orderBy("x")))
              .withColumn("total", F.sum("n").over(group))
              .withColumn("centre", F.sum(F.col("x") * F.col("n")).over(group) / F.col("total")))

    def at(place: Column) -> Column:  # the value in this place, from 0, of the sorted values
        return F.min(F.when(F.col("upto") > place, F.col("x")))

    quartiles = []
    for q in (0.25, 0.5, 0.75):
        place = (F.col("total") - 1) * q
        quartiles.append(F.struct(at(F.floor(place)).alias("low"), at(F.ceil(place)).alias("high"),
                                  F.max(place - F.floor(place)).alias("part")).alias(f"q{int(100 * q)}"))
    squares = F.sum(F.col("n") * (F.col("x") - F.col("centre")) ** 2)
    out = ranked.groupBy(*groups).agg(
        F.sum("n").alias("count"), F.first("centre").alias("mean"), squares.alias("squares"), F.min("x").alias("min"),
        *quartiles, F.max("x").alias("max"))
    return out.select(
        *groups, "count", "mean", F.sqrt(F.try_divide("squares", F.nullif(F.col("count") - 1, F.lit(-1)))).alias("std"),
        "min", *[(F.col(f"{q}.low") + F.col(f"{q}.part") * (F.col(f"{q}.high") - F.col(f"{q}.low"))).alias(q)
                 for q in ("q25", "q50", "q75")], "max")
