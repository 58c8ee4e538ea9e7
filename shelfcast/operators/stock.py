"""Deliveries followed until they are sold or past their shelf life."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.panel import KEY, SERIES


def shelf_lives(goods: DataFrame) -> DataFrame:
    """``goodsid, keepdays`` of each goods' latest snapshot; the smallest if several."""
    return (goods.groupBy("goodsid", "date").agg(F.min("keepdays").alias("keepdays")).groupBy("goodsid")
            .agg(F.max_by("keepdays", "date").alias("keepdays")))


def sell_oldest_first(received: list[float], asked: list[float], days: list[int], life: float) -> list[float]:
    """How much of each day's delivery is sold within ``life`` days; all three lists go by day."""
    sold, lots = [0.0] * len(days), deque()
    for now, day in enumerate(days):
        if received[now] > 0:
            lots.append(now)
        while lots and day - days[lots[0]] >= life:
            lots.popleft()
        wanted = asked[now]
        while lots and wanted > 0:
            lot = lots[0]
            taken = min(wanted, received[lot] - sold[lot])
            sold[lot] += taken
            wanted -= taken
            if sold[lot] >= received[lot]:
                lots.popleft()
    return sold


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The deliveries among rows sorted by series and day, with what was sold of them.

    Only a batch and the series that goes on in the next one are held.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        before = rows[SERIES].shift()
        starts = np.flatnonzero((rows[SERIES] != before).any(axis=1))
        if len(starts):
            held = rows.iloc[starts[-1]:]
            yield _deliveries(rows.iloc[:starts[-1]], starts)
    if held is not None:
        yield _deliveries(held, np.array([0, len(held)]))


def _deliveries(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Deliveries of whole series, which begin at ``starts``; the last of these is the end."""
    received, asked, days, life = (rows[c].tolist() for c in ("received", "asked", "day", "life"))
    sold = [x for a, b in pairwise(starts.tolist())
            for x in sell_oldest_first(received[a:b], asked[a:b], days[a:b], life[a])]
    rows = rows.assign(sold=np.array(sold, float))
    return rows.loc[rows["received"] > 0, [*SERIES, "day", "received", "life", "sold"]]


def stock_ledger(purchases: DataFrame, sales: DataFrame, goods: DataFrame) -> DataFrame:
    """``KEY, received, sold, spoiled, on_hand`` of each delivery.

    Sales take from the oldest delivery that may still be sold on their day.  Sales beyond all
    deliveries come from stock of before and are ignored; returns don't restock.  What is left
    spoils when its last day has passed, at the latest on the last day with sales.  Goods
    without a known shelf life keep.
    """
    last = F.lit(sales.agg(F.max("date")).first()[0]).cast("date")
    lots = purchases.where("purchase_qty > 0").select(*KEY, F.col("purchase_qty").alias("received"), F.lit(0.0).alias("asked"))
    sold = (sales.where("sale_qty > 0").select(*KEY, F.lit(0.0).alias("received"), F.col("sale_qty").alias("asked")))
    # A day's delivery asks for nothing and so comes before the day's sale.
    days = (lots.unionByName(sold).join(shelf_lives(goods), "goodsid", "left")
            .select(*SERIES, F.unix_date("date").alias("day"), "asked", "received", F.when(
                F.col("keepdays").isNotNull(), F.greatest("keepdays", F.lit(1)).cast("double")).otherwise(float("inf")).alias("life"))
            .repartition(*SERIES).sortWithinPartitions(*SERIES, "day", "asked", "received"))
    rows = days.mapInPandas(_follow, T.StructType([
        *[days.schema[c] for c in (*SERIES, "day", "received", "life")], T.StructField("sold", T.DoubleType())]))
    rows = rows.withColumn("date", F.date_from_unix_date("day"))
    left = F.round(F.col("received") - F.col("sold"), 3)
    keeps = F.when(F.col("life") < float("inf"), F.col("life").cast("int"))
    spoiled = F.date_add("date", keeps - 1) <= last  # null, and so not spoiled, without a shelf life
    return rows.select(*SERIES, "date", F.round("received", 3).alias("received"), F.round("sold", 3).alias("sold"),
                       F.when(spoiled, left).otherwise(0.0).alias("spoiled"),
                       F.when(spoiled, 0.0).otherwise(left).alias("on_hand"))
