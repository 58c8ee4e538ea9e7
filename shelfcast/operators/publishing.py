"""From the log predictions that model runs hand over to named, published forecasts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import MAX_FORECAST, canon_store, log_target, nan_to_null, restore_target
from shelfcast.functions.joins import lookup
from shelfcast.operators.baseline import WEEKS
from shelfcast.operators.panel import KEY, SERIES, goods_by_day
from shelfcast.operators.weather_record import store_cities


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per series and predicted day of each run date's latest run, possibly several
    if the run repeats a series: ``date_cur, created_at, model_version, KEY, pred_log``."""
    last = runs.groupBy("date_cur").agg(F.max("created_at").alias("last_created_at"))
    days = F.posexplode("pred_log").alias("day", "pred_log")
    return (lookup(runs, last, "date_cur").where("created_at = last_created_at")
            .select("date_cur", "created_at", "model_version", canon_store().alias("storeid"), "goodsid", days)
            .select("date_cur", "created_at", "model_version", F.expr("date_add(date_cur, day)").alias("date"),
                    *SERIES, nan_to_null("pred_log").alias("pred_log")))


def goods_labels(goods: DataFrame, depts: DataFrame) -> DataFrame:
    """``date_cur, goodsid, goodsname`` for each snapshot: department and goods name, or one of
    them, as known two days before the run date."""
    names = depts.select("date", "deptid", F.col("name").alias("dept_name")).distinct()
    label = F.nullif(F.concat_ws(":", "dept_name", "spname"), F.lit(""))
    return (goods.select("date", "deptid", "goodsid", "spname").join(names, ["date", "deptid"], "left")
            .groupBy(F.date_add("date", 2).alias("date_cur"), "goodsid").agg(F.min(label).alias("goodsname")))


def published_forecasts(runs: DataFrame, goods: DataFrame, depts: DataFrame) -> DataFrame:
    """Sales forecasts of the latest run of each run date, one row per key.

    Of several predictions of a key the largest wins, then the smallest model version; a
    missing one counts as no sales.
    """
    best = (latest_runs(runs).groupBy("date_cur", "created_at", *KEY)
            .agg(F.min(F.struct(F.isnull("pred_log").alias("missing"), (-F.col("pred_log")).alias("down"),
                                "model_version")).alias("best")))
    last = best.groupBy("date_cur").agg(F.max("date").alias("last_date"))
    return (lookup(best, last, "date_cur")
            .join(goods_labels(goods, depts), ["date_cur", "goodsid"], "left")
            .select("date_cur", F.col("created_at").alias("time_create"), *KEY, "goodsname",
                    restore_target(F.coalesce(-F.col("best.down"), F.lit(0.0))).alias("pred_sale_volume"),
                    F.concat_ws("#", "best.model_version", F.col("last_date").cast("string")).alias("model_param")))


def horizon_unpivot(runs: DataFrame, plan: DataFrame) -> DataFrame:
    """The prediction for each key and day that a purchase plan asks for, 0 without one."""
    asked = (plan.where("date >= date_cur")
             .select("date_cur", canon_store().alias("storeid"), "goodsid", "date").distinct())
    found = latest_runs(runs).groupBy("date_cur", *KEY).agg(F.max("pred_log").alias("pred_log"))
    return (asked.join(found, ["date_cur", *KEY], "left")
            .select("date_cur", *SERIES, "date", F.coalesce("pred_log", F.lit(0.0)).alias("pred_log")))


def supply_gap(forecasts: DataFrame, plan: DataFrame) -> DataFrame:
    """Forecast demand per run and series beside what the plan of that day delivers."""
    planned = (plan.withColumn("storeid", canon_store()).distinct().groupBy("date_cur", *KEY)
               .agg(F.sum(F.coalesce(nan_to_null("purchase_qty"), F.lit(0.0))).alias("planned")))
    out = (forecasts.join(planned, ["date_cur", *KEY], "left").groupBy("date_cur", *SERIES)
           .agg(F.count("*").alias("n_days"), F.sum("pred_sale_volume").alias("forecast_qty"),
                F.coalesce(F.sum("planned"), F.lit(0.0)).alias("planned_qty"),
                F.count("planned").alias("n_planned_days")))
    return out.withColumn("shortfall", F.greatest(F.col("forecast_qty") - F.col("planned_qty"), F.lit(0.0)))


def forecast_accuracy(forecasts: DataFrame, sales: DataFrame, goods: DataFrame) -> DataFrame:
    """Errors in log space of published forecasts, per model version and days ahead, beside those
    of the weekday mean that each run could have published for its first seven days.

    Only days up to the last one with sales are scored; a key without a sale sold nothing.
    Each forecast asks for its own day and the same weekday of the weeks before the run, so one
    join with the sales serves both the actual value and the weekday mean.
    """
    sold = sales.groupBy(*KEY).agg(F.max(log_target("sale_qty")).alias("sold"))
    scored = (forecasts.where(F.col("date") <= F.lit(sales.agg(F.max("date")).first()[0]))
              .withColumn("lead", F.datediff("date", "date_cur")))
    weeks = F.when(F.col("lead") < 7, F.sequence(F.lit(0), F.lit(WEEKS))).otherwise(F.array(F.lit(0)))
    asked = scored.select("date_cur", *SERIES, "lead", "model_param", "pred_sale_volume", F.explode(weeks).alias("week")
                          ).withColumn("date", F.expr("date_add(date_cur, lead - 7 * week)"))
    total = F.sum(F.when(F.col("week") > 0, F.col("sold")))
    rows = (asked.join(sold, KEY, "left").groupBy("date_cur", *SERIES, "lead", "model_param", "pred_sale_volume")
            .agg(F.coalesce(F.max(F.when(F.col("week") == 0, F.col("sold"))), F.lit(0.0)).alias("actual"),
                 F.least(F.coalesce(total, F.lit(0.0)) / WEEKS, F.lit(math.log1p(MAX_FORECAST))).alias("baseline")))
    weight = F.when(F.min("keepdays") < 3, 1.25).otherwise(1.0)
    weights = goods.groupBy(F.date_add("date", 2).alias("date_cur"), "goodsid").agg(weight.alias("weight"))
    error = F.pow(F.col("actual") - F.log1p("pred_sale_volume"), 2)
    weight = F.coalesce("weight", F.lit(1.0))
    # The parameter ends with "#" and a date of ten characters.
    version = F.expr("left(model_param, length(model_param) - 11)")
    return (rows.join(weights, ["date_cur", "goodsid"], "left").groupBy(version.alias("model_version"), "lead")
            .agg(F.count("*").alias("n_keys"), F.avg(error).alias("mse"),
                 F.sqrt(F.sum(weight * error) / F.sum(weight)).alias("nwrmsle"),
                 F.avg(F.pow(F.col("actual") - F.col("baseline"), 2)).alias("baseline_mse")))


def prices_at_runs(runs: DataFrame, prices: DataFrame, window_days: int = 30) -> DataFrame:
    """``date_cur, storeid, goodsid, unit_price``: each series' price of the day before each run,
    else its mean over the days before.  Runs and prices share one pass along each series."""
    day = F.unix_date("date")
    asked = runs.select(F.col("date_cur").alias("date"), *SERIES).distinct().select("*", F.lit(True).alias("asked"))
    series = Window.partitionBy(*SERIES).orderBy(day)
    price = F.coalesce(F.max("price").over(series.rangeBetween(-1, -1)),
                       F.avg("price").over(series.rangeBetween(-window_days, -1)))
    return (prices.where("price > 0").select("date", *SERIES, "price").unionByName(asked, allowMissingColumns=True)
            .select(F.col("date").alias("date_cur"), *SERIES, "asked", price.alias("unit_price")).where("asked")
            .drop("asked"))


def revenue_outlook(forecasts: DataFrame, sales: DataFrame, prices: DataFrame, goods: DataFrame, depts: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """Forecast and actual revenue per run, day, city and department, with totals as ``ALL``.

    Both quantities are valued at the price known at the run; goods sold in grams are priced by
    the kilogram.  ``n_left_out`` counts forecasts without a price or at the largest possible
    value.  Days after the last one with sales have no actual revenue.
    """
    named = goods_by_day(goods, depts).select(
        F.date_add("date", 2).alias("date_cur"), "goodsid", "unitname",
        F.lower(F.trim(F.coalesce("dept_up2", "dept_up1", "dept_name"))).alias("department"))
    last = F.lit(sales.agg(F.max("date")).first()[0]).cast("date")
    rows = (forecasts.select("date_cur", *KEY, "pred_sale_volume").join(sales.select(*KEY, "sale_qty"), KEY, "left")
            .join(prices_at_runs(forecasts, prices), ["date_cur", *SERIES], "left")
            .join(named, ["date_cur", "goodsid"], "left"))
    rows = lookup(rows, store_cities(stores), "storeid")
    valued = F.col("unit_price").isNotNull() & (F.col("pred_sale_volume") < MAX_FORECAST)
    price = F.when(valued, F.col("unit_price") / F.when(F.col("unitname") == "g", 1000.0).otherwise(1.0))
    sold = F.greatest(F.coalesce("sale_qty", F.lit(0.0)), F.lit(0.0))
    groups = ["date_cur", "date", "city", "department"]
    sums = ["n_rows", "n_left_out", "forecast_revenue", "actual_revenue"]
    cells = rows.groupBy(*groups).agg(
        F.count_if(valued).alias("n_rows"), F.count_if(~valued).alias("n_left_out"),
        F.coalesce(F.sum(price * F.col("pred_sale_volume")), F.lit(0.0)).alias("forecast_revenue"),
        F.coalesce(F.sum(price * sold), F.lit(0.0)).alias("actual_revenue"))
    places = F.array(*[F.struct(city.alias("city"), department.alias("department"))
                       for city in (F.col("city"), F.lit("ALL")) for department in (F.col("department"), F.lit("ALL"))])
    return (cells.select("date_cur", "date", *sums, F.inline(places)).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in sums])
            .withColumn("actual_revenue", F.when(F.col("date") <= last, F.col("actual_revenue"))))
