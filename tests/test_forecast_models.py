"""Models of the direct forecast and the factorization machine on made-up rows; schedules and selections."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from shelfcast.operators.panel import select_items
from shelfcast.plans import direct

DAY = dt.date(2024, 12, 2)


def _errors(scored):
    """Mean squared error of the predictions, and of the labels' mean."""
    mean = scored.agg(F.avg("label")).first()[0]
    return scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2),
                      F.avg((F.col("label") - mean) ** 2)).first()


def test_prices_and_stores_describe_an_anchor(spark):
    prices = spark.createDataFrame(
        [(DAY - dt.timedelta(days=d), "K1", 1, disc, p) for d, disc, p in
         ((0, 0.9, 99.0), (1, 0.5, 2.0), (3, 0.0, 4.0), (31, 0.0, 50.0), (2, 0.0, None))],
        "date date, storeid string, goodsid long, discount_degree double, price double")
    found, _ = direct.price_features(prices, [DAY, DAY + dt.timedelta(days=7)])
    got = {r.anchor: (r.price_mean, r.price_last, r.discount_last) for r in found.collect()}
    assert got == {DAY: (3.0, 2.0, 0.5), DAY + dt.timedelta(days=7): (35.0, 99.0, 0.9)}
    stores = spark.createDataFrame([("k1 ", "York ", "N", "super"), ("K2", "york", "N", None), ("K3", "Bath", "S", "hyper")],
                                   "storeid string, city string, state string, type string")
    ranks = {r.storeid: (r.type_rank, r.city_rank, r.state_rank) for r in direct.store_features(stores)[0].collect()}
    assert ranks == {"K1": (1, 1, 0), "K2": (None, 1, 0), "K3": (0, 0, 1)}


def test_a_list_of_goods_restricts_the_panel(spark):
    panel = spark.range(5).withColumnRenamed("id", "goodsid")
    assert sorted(r.goodsid for r in select_items(panel, [1, 3, 9]).collect()) == [1, 3]
    assert select_items(panel, "all").count() == 5
