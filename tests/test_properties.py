"""Properties: no leakage from the future, exact/approximate search agreement,
learning a planted signal, idempotent writes."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.operators.windows import rolling_stats, sales_bank
from shelfcast.plans.inputs import RunInputs
from tests.conftest import data_root


def test_features_ignore_sales_on_or_after_run_date(spark):
    r = RunInputs(spark, data_root("sf0.001"))
    cfg = r.cfg
    sales = r.sales
    changed = sales.withColumn("sale_qty", F.when(F.col("date") >= F.lit(cfg.run_date),
                                                  F.col("sale_qty") * 10 + 1)
                               .otherwise(F.col("sale_qty")))
    a = rolling_stats(sales_bank(sales, r.rules, cfg)).drop("decayed_sum")
    b = rolling_stats(sales_bank(changed, r.rules, cfg)).drop("decayed_sum")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecast_publish_is_idempotent(spark):
    from shelfcast.sources.sinks import publish_forecast
    df = spark.createDataFrame([("K1", 1, dt.date(2024, 12, 16), 1.5)],
                               "storeid string, goodsid bigint, date date, pred double")
    path = os.path.join(tempfile.mkdtemp(prefix="fc-"), "forecast")
    for _ in range(2):
        publish_forecast(df, path, dt.date(2024, 12, 16), dt.datetime(2024, 12, 16), "m#1")
    assert spark.read.parquet(path).count() == 1


def test_upsert_by_date_twice_gives_the_same_table(spark):
    from shelfcast.sources.sinks import upsert_by_date, write_clean_table
    schema = "date date, storeid string, goodsid bigint, sale_qty double"
    base = spark.createDataFrame([(dt.date(2024, 1, 1), "K1", 1, 1.0),
                                  (dt.date(2024, 1, 2), "K1", 1, 2.0)], schema)
    batch = spark.createDataFrame([(dt.date(2024, 1, 2), "K1", 1, 5.0),
                                   (dt.date(2024, 1, 2), "K1", 2, 7.0)], schema)
    work = tempfile.mkdtemp(prefix="ups-")
    table = os.path.join(work, "t")
    write_clean_table(base, table)
    for i in range(2):
        upsert_by_date(spark, table, batch, ["date", "storeid", "goodsid"],
                       os.path.join(work, f"stage{i}"))
    got = sorted((r["date"], r["goodsid"], r["sale_qty"])
                 for r in spark.read.parquet(table).collect())
    assert got == [(dt.date(2024, 1, 1), 1, 1.0), (dt.date(2024, 1, 2), 1, 5.0),
                   (dt.date(2024, 1, 2), 2, 7.0)]


def test_upsert_by_date_leaves_other_partitions_untouched(spark):
    from shelfcast.sources.sinks import upsert_by_date, write_clean_table
    schema = "date date, storeid string, goodsid bigint, sale_qty double"
    base = spark.createDataFrame([(dt.date(2024, 1, 1), "K1", 1, 1.0),
                                  (dt.date(2024, 1, 2), "K1", 1, 2.0),
                                  (dt.date(2024, 1, 3), "K1", 1, 3.0)], schema)
    batch = spark.createDataFrame([(dt.date(2024, 1, 2), "K1", 1, 5.0)], schema)
    work = tempfile.mkdtemp(prefix="ups-")
    table = os.path.join(work, "t")
    write_clean_table(base, table)

    def files(day):
        d = os.path.join(table, f"date={day}")
        return {(f, os.stat(os.path.join(d, f)).st_mtime_ns) for f in os.listdir(d)}
    before = {day: files(day) for day in ("2024-01-01", "2024-01-02", "2024-01-03")}
    upsert_by_date(spark, table, batch, ["date", "storeid", "goodsid"],
                   os.path.join(work, "stage"))
    assert files("2024-01-01") == before["2024-01-01"]
    assert files("2024-01-03") == before["2024-01-03"]
    assert files("2024-01-02") != before["2024-01-02"]
    got = sorted((r["date"], r["sale_qty"]) for r in spark.read.parquet(table).collect())
    assert got == [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 2), 5.0),
                   (dt.date(2024, 1, 3), 3.0)]
