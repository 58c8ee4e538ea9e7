"""Panel construction: the daily store-by-item table and its side tables.

Large fact tables are always joined on their full key so the hash partitioning
produced by ingestion is reused; only fixed-size tables (calendar, date spines,
department tree) are broadcast explicitly.  Tables that grow with the data are
left to adaptive execution, which broadcasts them only after measuring them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.functions.columns import (aqi_level, canon_store, clean_spname,
                                         day_type_of_weekday, iso_weekday, nan_to_null,
                                         sunday_zero_weekday)
from shelfcast.functions.joins import lookup
from shelfcast.sources.ingest import KEY, conditions_clean, receipts_clean

SERIES = ["storeid", "goodsid"]
WEATHER_MEASURES = ["tem", "windspeed", "pre1h", "rhu", "aqi"]


def in_dates(df: DataFrame, lo: dt.date | None, hi: dt.date | None, c: str = "date") -> DataFrame:
    """Keep ``lo <= c < hi``; literal bounds are pushed into the Parquet scan."""
    if lo is not None:
        df = df.where(F.col(c) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(c) < F.lit(hi))
    return df


def restrict_stores(df: DataFrame, cfg: RunConfig) -> DataFrame:
    if cfg.stores:
        return df.where(F.col("storeid").isin(list(cfg.stores)))
    return df


def daily_panel(prices: DataFrame, sales: DataFrame, purchases: DataFrame,
                cfg: RunConfig) -> DataFrame:
    """Price keys in ``[T-history, T)`` as the spine; sales and purchases attached.

    Absent or null sales, costs, purchase quantities and prices become 0; sale
    keys without a price key are not in the panel.
    """
    lo, hi = cfg.history_start, cfg.run_date
    p = restrict_stores(in_dates(prices, lo, hi), cfg)
    s = in_dates(sales, lo, hi).select(*KEY, "sale_qty")
    u = in_dates(purchases, lo, hi).select(*KEY, "cost", "purchase_qty")
    joined = p.join(s, KEY, "left").join(u, KEY, "left")
    return joined.select(
        *KEY,
        F.coalesce("sale_qty", F.lit(0.0)).alias("sale_qty"),
        F.coalesce("discount_degree", F.lit(0.0)).alias("discount_degree"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("purchase_qty", F.lit(0.0)).alias("purchase_qty"))


def with_rows(panel: DataFrame, rows: DataFrame) -> DataFrame:
    """The panel and those of ``rows`` whose key it lacks; what they don't have is null."""
    missing = rows.join(panel.select(*KEY), KEY, "left_anti")
    return panel.unionByName(missing, allowMissingColumns=True)


def history_start(sales: DataFrame, cfg: RunConfig) -> dt.date:
    """First day of the dense history: the later of ``T-history`` and the
    earliest clean sale in the window (a single scalar aggregate)."""
    row = in_dates(sales, cfg.history_start, cfg.run_date).agg(F.min("date")).first()
    first = row[0] if row and row[0] is not None else cfg.day(-1)
    return max(first, cfg.history_start)


def dense_series(sales: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every historical series on every history date, 0 where no sale.

    Each sale brings the days up to the series' next one, its first also those before it, so
    rows are filled in as they pass and no series is held as a whole.
    """
    start = history_start(sales, cfg)
    days = Window.partitionBy(*SERIES).orderBy("date")
    spans = restrict_stores(in_dates(sales, start, cfg.run_date), cfg).select(
        *SERIES, F.col("date").alias("sold_on"), "sale_qty",
        F.when(F.row_number().over(days) == 1, F.lit(start)).otherwise(F.col("date")).alias("first"),
        F.coalesce(F.lead("date").over(days), F.lit(cfg.run_date)).alias("next"))
    dates = F.explode(F.sequence("first", F.date_sub("next", 1)))
    observed = F.col("date") == F.col("sold_on")
    return (spans.where("first < next").select(*SERIES, "sold_on", "sale_qty", dates.alias("date"))
            .select(*SERIES, "date",
                    F.when(observed, F.coalesce("sale_qty", F.lit(0.0))).otherwise(0.0).alias("sale_qty"),
                    observed.alias("observed")))


def store_conditions(weather: DataFrame, calendar: DataFrame,
                     lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Per store-day: observed weather and air quality with calendar fields.

    Measures are means over distinct rows (nulls become 0 after); the calendar
    is a fixed-size table and is broadcast.
    """
    w = conditions_clean(in_dates(weather, lo, hi), WEATHER_MEASURES, negative_aqi_null=False)
    cal = calendar.select("date", F.col("weekday").alias("cal_weekday"),
                          "term24_name_cn", F.col("holiday_bylaw").alias("cal_holiday"))
    j = w.join(F.broadcast(cal), "date", "left")
    weekday = F.coalesce("cal_weekday", iso_weekday("date")).cast("int")
    out = j.select(
        "storeid", "date",
        *[F.coalesce(m, F.lit(0.0)).alias(m) for m in WEATHER_MEASURES],
        weekday.alias("weekday"), "term24_name_cn",
        F.coalesce("cal_holiday", F.lit("Ordinary_day")).alias("holiday_bylaw"))
    return out.select("*", day_type_of_weekday("weekday").alias("day_type"),
                      aqi_level("aqi").alias("aqi_level"))


def receipt_features(receipts: DataFrame) -> DataFrame:
    """Previous-day till totals, keyed by the day they may be used on."""
    r = receipts_clean(receipts)
    return r.select("storeid", F.date_add("date", 1).alias("date"),
                    F.col("payvalue").alias("payvalue_lag1"),
                    F.col("num_pay").cast("bigint").alias("num_pay_lag1"),
                    F.try_divide(F.col("payvalue"), F.col("num_pay").cast("double"))
                    .alias("avg_ticket_lag1"))


def calendar_features(spark: SparkSession, calendar: DataFrame,
                      lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Per day from the first to the last calendar date (gaps included)."""
    if lo is None or hi is None:
        row = calendar.agg(F.min("date"), F.max("date")).first()
        lo = lo or row[0]
        hi = hi or row[1]
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    cal = calendar.select("date", F.col("holiday_bylaw").alias("cal_holiday"))
    j = days.join(F.broadcast(cal), "date", "left")
    week = sunday_zero_weekday("date")
    return j.select(
        "date", F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
        F.year("date").alias("year"), week.alias("week"),
        *[(week == k).cast("int").alias(f"week_{k}") for k in range(7)],
        F.when(F.weekday("date") < 5, F.lit("work_day")).otherwise(F.lit("weekends"))
        .alias("day_type"),
        F.coalesce("cal_holiday", F.lit("Ordinary_day")).alias("holiday_bylaw"))


def goods_by_day(goods: DataFrame, depts: DataFrame) -> DataFrame:
    """Goods of every snapshot ``date`` with department names.

    One row per date and goods: among its distinct rows the smallest deptid (null last)
    wins.  The department tree is broadcast while it is small.
    """
    best = (goods.groupBy("date", "goodsid")
            .agg(F.min(F.struct(F.col("deptid").isNull().alias("nd"), "deptid", "keepdays",
                                clean_spname("spname").alias("spname"), "unitname")).alias("w"))
            .select("date", "goodsid", "w.deptid", "w.keepdays", "w.spname", "w.unitname"))
    d = (depts.groupBy("date", "deptid")
         .agg(F.min(F.struct("name", "name_up1", "name_up2")).alias("d"))
         .select("date", "deptid", F.col("d.name").alias("dept_name"),
                 F.col("d.name_up1").alias("dept_up1"), F.col("d.name_up2").alias("dept_up2")))
    return lookup(best, d, ["date", "deptid"])


def goods_dimension(goods: DataFrame, depts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Goods of the snapshot at ``T - snapshot_lag`` with department names, one row per goods."""
    of_day = F.col("date") == F.lit(cfg.snapshot_date)
    return goods_by_day(goods.where(of_day), depts.where(of_day)).select(
        "goodsid", "deptid", "keepdays", "spname", "unitname", "dept_name", "dept_up1",
        "dept_up2")


def goods_names(goods: DataFrame, cfg: RunConfig) -> DataFrame:
    """Smallest raw ``spname`` per goods in the snapshot at ``T - snapshot_lag``."""
    return (goods.where(F.col("date") == F.lit(cfg.snapshot_date))
            .groupBy("goodsid").agg(F.min("spname").alias("goodsname")))


def plan_dates(plan: DataFrame, cfg: RunConfig) -> list[dt.date]:
    """Distinct dates of the purchase plan issued on ``T``.

    One issue covers a few days ahead, and in any case no more dates than the
    calendar holds, so the distinct list is small whatever the row count.
    """
    rows = (plan.where((F.col("date_cur") == F.lit(cfg.run_date))
                       & (F.col("date") >= F.lit(cfg.run_date)))
            .select("date").distinct().orderBy("date").collect())
    return [r[0] for r in rows]


def plan_vintage_scan(plan: DataFrame, cfg: RunConfig) -> DataFrame:
    """The plan issued on ``T`` for ``date >= T``, one row per key."""
    issued = plan.where((F.col("date_cur") == F.lit(cfg.run_date))
                        & (F.col("date") >= F.lit(cfg.run_date)))
    norm = issued.select("date", canon_store("storeid").alias("storeid"), "goodsid",
                         nan_to_null("cost").alias("cost"),
                         nan_to_null("purchase_qty").alias("purchase_qty"))
    n_dates = len(plan_dates(plan, cfg))
    agg = (norm.repartition(*KEY).distinct().groupBy(*KEY)
           .agg(F.avg("cost").alias("cost"), F.sum("purchase_qty").alias("purchase_qty")))
    return agg.select(*KEY, "cost", "purchase_qty", F.lit(n_dates).cast("bigint").alias("n_dates"),
                      F.lit(n_dates == cfg.horizon).alias("plan_complete"))


def conditions_timeline(weather: DataFrame, forecast: DataFrame, cfg: RunConfig) -> DataFrame:
    """Observed weather before ``T``, then the forecast issued on ``T``."""
    obs = (weather.where(F.col("date") < F.lit(cfg.run_date))
           .select("date", "storeid", *WEATHER_MEASURES, F.lit("observed").alias("source")))
    fc = (forecast.where((F.col("date_cur") == F.lit(cfg.run_date))
                         & (F.col("date") >= F.lit(cfg.run_date)))
          .select("date", "storeid", *WEATHER_MEASURES, F.lit("forecast").alias("source")))
    both = obs.unionByName(fc)
    out = conditions_clean(both, WEATHER_MEASURES, extra_keys=["source"])
    return out.select("storeid", "date", *WEATHER_MEASURES, "source")


def expand_days(rules: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None
                ) -> DataFrame:
    """One row per rule and covered day, optionally clipped to ``[lo, hi]``."""
    s, e = F.col("start_date"), F.col("end_date")
    if lo is not None:
        s = F.greatest(s, F.lit(lo))
    if hi is not None:
        e = F.least(e, F.lit(hi))
    r = rules.where(s <= e)
    return r.withColumn("date", F.explode(F.sequence(s, e)))


def campaign_days(rules: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None,
                  type_source: DataFrame | None = None) -> DataFrame:
    """Days covered by campaign rules, with the first campaign type and its code.

    The code is the 0-based rank of the type among the distinct non-null types
    of ``type_source`` (the raw promotion table; the rules themselves if absent).
    """
    camp = rules.where(F.col("campaign_type_en").isNotNull())
    days = expand_days(camp, lo, hi)
    per_key = days.groupBy(*KEY).agg(
        F.count_distinct("promo_id").alias("n_campaigns"),
        F.min("campaign_type_en").alias("campaign_type_en"))
    src = camp if type_source is None else type_source
    codes = (src.where(F.col("campaign_type_en").isNotNull())
             .select("campaign_type_en").distinct()
             .select("campaign_type_en",
                     (F.dense_rank().over(_global_order("campaign_type_en")) - 1)
                     .cast("int").alias("campaign_code")))
    return lookup(per_key, codes, "campaign_type_en").select(
        *KEY, "n_campaigns", "campaign_type_en", "campaign_code")


def _global_order(c: str):
    return Window.orderBy(c)


def price_schedule(rules: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None
                   ) -> DataFrame:
    """One scheduled price per key; the latest-starting rule wins, then the
    largest promo_id."""
    pr = rules.where(F.col("price_ok"))
    days = expand_days(pr, lo, hi)
    w = days.groupBy(*KEY).agg(F.max(F.struct(
        "start_date", "promo_id", "price_ordinary", "price_custom", "rule_name")).alias("w"))
    return w.select(*KEY, "w.price_ordinary", "w.price_custom", "w.rule_name", "w.promo_id")


def latest_price(prices: DataFrame, cfg: RunConfig) -> DataFrame:
    """Price on ``T-1`` if positive, else the mean positive price of the window."""
    last = cfg.day(-1)
    p = restrict_stores(in_dates(prices, cfg.day(-cfg.price_window), cfg.run_date), cfg)
    p = p.where(F.col("price") > 0)
    is_last = F.col("date") == F.lit(last)
    agg = p.groupBy(*SERIES).agg(
        F.max(F.when(is_last, F.col("price"))).alias("p_last"),
        F.max(F.when(is_last, F.col("discount_degree"))).alias("d_last"),
        F.avg("price").alias("p_mean"))
    return agg.select(
        *SERIES, F.coalesce("p_last", "p_mean").alias("price"),
        F.when(F.col("p_last").isNotNull(), F.coalesce("d_last", F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("discount_degree"))


def forecast_days(plan: DataFrame, cfg: RunConfig) -> list[dt.date]:
    """The plan's dates if there are exactly ``H``, else ``T..T+H-1``."""
    dates = plan_dates(plan, cfg)
    return dates if len(dates) == cfg.horizon else cfg.forecast_dates


def future_price_grid(prices: DataFrame, plan: DataFrame, rules: DataFrame, cfg: RunConfig
                      ) -> DataFrame:
    """Each current series on each forecast day; non-zero scheduled promotional
    prices take precedence over the base price."""
    days = forecast_days(plan, cfg)
    base = latest_price(prices, cfg)
    grid = base.select(*SERIES, "price", "discount_degree",
                       F.explode(F.array(*[F.lit(d) for d in days])).alias("date"))
    sched = price_schedule(rules, min(days), max(days)).select(*KEY, "price_custom")
    j = grid.join(sched, KEY, "left")
    use = F.col("price_custom").isNotNull() & (F.col("price_custom") != 0)
    return j.select(*KEY, F.when(use, F.col("price_custom")).otherwise(F.col("price")).alias("price"),
                    "discount_degree", F.coalesce(use, F.lit(False)).alias("scheduled"))


def select_items(panel: DataFrame, goods_ids: list[int] | str = "all") -> DataFrame:
    """Restrict the panel to a list of goods (semi join), or keep all goods."""
    if isinstance(goods_ids, str):
        return panel
    spark = panel.sparkSession
    ids = spark.createDataFrame([(int(g),) for g in set(goods_ids)], "goodsid bigint")
    return panel.join(ids, "goodsid", "left_semi").select(*panel.columns)
