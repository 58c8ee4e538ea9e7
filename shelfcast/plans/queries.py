"""Queries over a data folder: each is a function of ``(spark, root)`` that
reads the raw tables under ``root`` and returns the result DataFrame for the
default run configuration.  Parametrised variants are the operator functions
themselves."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.operators import history, publishing, stock, weather_record
from shelfcast.operators import panel as P
from shelfcast.plans.inputs import RunInputs
from shelfcast.session import cut_lineage, lasting_path, stored
from shelfcast.sources import ingest as I
from shelfcast.sources.sinks import keep_rows, publish_forecast, write_clean_table, write_partitioned, write_quarantine

DEFAULT = RunConfig()
UPSERT_CUTOFF = dt.datetime(2024, 12, 1)


def _inputs(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> RunInputs:
    return RunInputs(spark, root, cfg or DEFAULT)


# ---- ingestion -------------------------------------------------------------

def _kept(spark: SparkSession, root: str, name: str, clean: DataFrame) -> DataFrame:
    """``clean``, which is also kept as a lasting table by date; dates that it lacks leave the table."""
    return keep_rows(clean, lasting_path(spark, root, name), ["date"], whole=True)


def _sound(spark: SparkSession, root: str, table: str, ingest: Callable, name: str) -> DataFrame:
    """The clean rows of a raw table; the others are kept in its quarantine with a reason."""
    loaded = ingest(_inputs(spark, root).raw(table))
    write_quarantine(loaded.quarantine, lasting_path(spark, root, f"{name}-quarantine"), DEFAULT.run_date)
    return loaded.clean


def sale_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily sales, kept by date; quarantined rows are kept beside them with a reason."""
    return _kept(spark, root, "sales", _sound(spark, root, "sale_daily", I.sale_ingest, "sales"))


def price_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean shelf prices, kept by date; quarantined rows are kept beside them with a reason."""
    return _kept(spark, root, "prices", _sound(spark, root, "price_daily", I.price_ingest, "prices"))


def purchase_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, one row per key, kept by date."""
    return _kept(spark, root, "purchases", I.purchase_ingest(_inputs(spark, root).raw("purchase_daily")))


def promo_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed promotion rules; those with a malformed or reversed range are kept with a reason."""
    return _sound(spark, root, "promo_plan", I.promo_ingest, "rules").select(
        "promo_id", "storeid", "goodsid", "start_date", "end_date", "campaign_type_en",
        "effect_est", "price_ordinary", "price_custom", "price_ok")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    r = _inputs(spark, root)
    return I.data_quality_report(r.raw("sale_daily"), r.raw("price_daily"),
                                 r.raw("weather_daily"))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return I.late_arrival_audit(_inputs(spark, root).raw("sale_daily"))


# ---- panel and dimensions --------------------------------------------------

def goods_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).goods


def plan_vintage_scan(spark: SparkSession, root: str) -> DataFrame:
    return P.plan_vintage_scan(_inputs(spark, root).raw("purchase_plan"), DEFAULT)


def conditions_timeline(spark: SparkSession, root: str) -> DataFrame:
    r = _inputs(spark, root)
    return P.conditions_timeline(r.raw("weather_daily"), r.raw("condition_forecast"), DEFAULT)


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).panel


def store_conditions(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).conditions


def receipt_features(spark: SparkSession, root: str) -> DataFrame:
    return P.receipt_features(_inputs(spark, root).raw("receipt_daily"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).calendar


def campaign_days(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).campaigns()


def price_schedule(spark: SparkSession, root: str) -> DataFrame:
    return P.price_schedule(_inputs(spark, root).rules)


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_price(_inputs(spark, root).prices, DEFAULT)


def future_price_grid(spark: SparkSession, root: str) -> DataFrame:
    r = _inputs(spark, root)
    return P.future_price_grid(r.prices, r.raw("purchase_plan"), r.rules, DEFAULT)


def dense_series(spark: SparkSession, root: str) -> DataFrame:
    return P.dense_series(_inputs(spark, root).sales, DEFAULT)


def select_items(spark: SparkSession, root: str) -> DataFrame:
    return P.select_items(_inputs(spark, root).panel, "all").select(
        "date", "storeid", "goodsid", "sale_qty", "price")


# ---- baseline forecast -----------------------------------------------------


# ---- profiles and business columns ------------------------------------------


# ---- lags and window features -----------------------------------------------

def segment_lags(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import segment_lags as sl
    return sl(_inputs(spark, root).panel, DEFAULT)


def store_condition_lags(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import store_condition_lags as scl
    return scl(_inputs(spark, root).conditions)


def _bank(spark: SparkSession, root: str):
    from shelfcast.operators.windows import sales_bank
    r = _inputs(spark, root)
    return sales_bank(r.sales, r.rules, DEFAULT, promo_type_source=r.raw("promo_plan"))


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import rolling_stats as rs
    return rs(_bank(spark, root)).drop("decayed_sum")


def decayed_sum(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import rolling_stats as rs
    return rs(_bank(spark, root)).select("storeid", "goodsid", "anchor", "window", "shift",
                                         "decayed_sum")


def promo_split_stats(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import promo_split_stats as ps
    return ps(_bank(spark, root))


def activity_recency(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import activity_recency as ar
    return ar(_bank(spark, root))


def covariate_sums(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import covariate_sums as cs
    return cs(_bank(spark, root))


def upcoming_activity(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import upcoming_activity as ua
    return ua(_bank(spark, root))


def weekday_means(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import weekday_means as wm
    return wm(_bank(spark, root))


def offsets_and_labels(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import offsets_and_labels as ol
    return ol(_bank(spark, root))


def promotion_curve(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.windows import promotion_curve as pc
    return pc(_inputs(spark, root).rules)


# ---- gaps, imputation and similar days ----------------------------------------

def _gaps(r: RunInputs) -> DataFrame:
    from shelfcast.operators.gaps import find_gaps as fg
    return fg(r.panel, r.prices, r.rules, r.cfg)


def find_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _gaps(_inputs(spark, root))


def classify_gaps(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import classify_gaps as cg
    return cg(P.dense_series(_inputs(spark, root).sales, DEFAULT))


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import gap_summary as gs
    return gs(P.dense_series(_inputs(spark, root).sales, DEFAULT))


def impute_sales(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import impute_sales as isales
    r = _inputs(spark, root)
    return isales(r.panel, _gaps(r))


def impute_future_price(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import impute_future_price as ifp
    r = _inputs(spark, root)
    grid = P.future_price_grid(r.prices, r.raw("purchase_plan"), r.rules, DEFAULT)
    return ifp(grid, r.panel)


def refresh_lags(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import impute_sales as isales
    from shelfcast.operators.gaps import refresh_lags as rl
    r = _inputs(spark, root)
    return rl(isales(r.panel, _gaps(r)), r.panel, DEFAULT)


def sale_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales loaded before the cutoff, stored as a date-partitioned table,
    then the later loads merged into it: only the date partitions the batch
    touches are rewritten, and rerunning the merge gives the same table."""
    from shelfcast.session import scratch_path
    from shelfcast.sources.sinks import upsert_by_date
    raw = _inputs(spark, root).raw("sale_daily")
    cut = F.lit(UPSERT_CUTOFF)
    existing = I.sale_ingest(raw.where(F.col("updated_at") < cut)).clean
    batch = I.sale_ingest(raw.where(F.col("updated_at") >= cut)).clean
    table = scratch_path(spark, "sale-clean")
    write_clean_table(existing, table)
    upsert_by_date(spark, table, batch, I.KEY, scratch_path(spark, "sale-upsert-staging"))
    return spark.read.parquet(table).select(*I.KEY, "sale_qty", "updated_at")


LOST_DAY = (DEFAULT.day(-7), DEFAULT.day(-7 - 364))


def patch_lost_day(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.gaps import patch_lost_day as pld
    return pld(_inputs(spark, root).prices, [LOST_DAY])


def _knn_sides(r: RunInputs):
    """Query and candidate vectors: the seven sales lags of each kept key.

    Both sides come from one lag table, stored so the panel and its window pass are
    computed once.  Rows that are on neither side are left out.
    """
    from shelfcast.operators.windows import segment_lags_wide
    wide = segment_lags_wide(r.panel, r.cfg, ("sale_qty",))
    n = min(r.cfg.workday_lags, r.cfg.weekend_lags)
    gaps = _gaps(r).where((F.col("measure") == "sale_qty") & (F.col("period") == "past"))
    vec = stored(wide.select(*I.KEY, "segment", "sale_qty", "price",
                             F.array(*[F.col(f"sale_qty_lag{k}") for k in range(n)]).alias("v"))
                 .join(gaps.select(*I.KEY, F.lit(True).alias("asked")).distinct(), I.KEY, "left")
                 .where("asked or sale_qty > 0"))
    return vec.where("asked").select(*I.KEY, "segment", "v"), vec.where("sale_qty > 0").drop("asked")


# ---- encoding and report formatting -----------------------------------------

def time_split(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.encoding import time_split as ts
    return ts(_inputs(spark, root).panel, DEFAULT)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.encoding import label_encode as le
    return le(_inputs(spark, root).goods)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.encoding import standardize as st
    from shelfcast.operators.encoding import time_split as ts
    r = _inputs(spark, root)
    return st(ts(r.panel, DEFAULT), r.panel)


def _encoding_rows(r: RunInputs) -> DataFrame:
    from shelfcast.operators.encoding import encoding_rows, time_split as ts
    return encoding_rows(ts(r.panel, r.cfg), r.panel, r.conditions, r.goods)


def feature_dictionary(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.encoding import feature_dictionary as fd
    rows = _encoding_rows(_inputs(spark, root))
    return fd(rows.where(F.col("role") == "train"))


def index_value_encode(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.operators.encoding import feature_dictionary as fd
    from shelfcast.operators.encoding import index_value_encode as ive
    rows = _encoding_rows(_inputs(spark, root))
    return ive(rows, fd(rows.where(F.col("role") == "train")))


# ---- models -------------------------------------------------------------------


def neural_regression(spark: SparkSession, root: str) -> DataFrame:
    from shelfcast.plans.direct import neural_forecast
    r = _inputs(spark, root)
    return neural_forecast(r.sales, r.prices, r.rules, r.goods, r.raw("store_master"), DEFAULT, r.raw("promo_plan"))


def direct_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Backtest job: forecasts and validation metrics are written to run-date
    partitions of their tables (a rerun replaces them); returns the forecasts."""
    from shelfcast.plans.direct import direct_forecast
    r = _inputs(spark, root)
    pred, metrics = direct_forecast(r.sales, r.prices, r.rules, r.goods, r.raw("store_master"), DEFAULT,
                                    r.raw("promo_plan"))
    out = lasting_path(spark, root, "direct-forecast")
    keep_rows(metrics, f"{out}/metrics", ["run_date"], run_date=DEFAULT.run_date)
    return keep_rows(pred, f"{out}/forecast", ["run_date"], run_date=DEFAULT.run_date)


# ---- whole jobs -----------------------------------------------------------------


# ---- published forecasts and history ----------------------------------------

def forecast_publish(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of all runs in ``run_prediction``, also kept as a lasting table.

    It is partitioned by run date; publishing a run date again replaces its partition."""
    r = _inputs(spark, root)
    rows = publishing.published_forecasts(r.raw("run_prediction"), r.raw("goods_snapshot"), r.raw("dept_snapshot"))
    return keep_rows(rows.select("date_cur", "time_create", *I.KEY, "goodsname", "pred_sale_volume", "model_param"),
                     lasting_path(spark, root, "forecasts"), ["date_cur"])


def published_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far published forecasts were from the sales that came in, beside the weekday mean."""
    r = _inputs(spark, root)
    return publishing.forecast_accuracy(forecast_publish(spark, root), r.sales, r.raw("goods_snapshot"))


def supply_gap(spark: SparkSession, root: str) -> DataFrame:
    """What each run's forecast exceeds the purchase plan of that day by."""
    return publishing.supply_gap(forecast_publish(spark, root), _inputs(spark, root).raw("purchase_plan"))


def horizon_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """The direct prediction for each key and day that the purchase plans ask for."""
    r = _inputs(spark, root)
    return publishing.horizon_unpivot(r.raw("run_prediction"), r.raw("purchase_plan"))


def segment_split(spark: SparkSession, root: str) -> DataFrame:
    """Two years of the panel with the log target, workdays and weekends told apart."""
    return history.segment_split(_inputs(spark, root).panel, DEFAULT.day(-730))


def entity_lags(spark: SparkSession, root: str) -> DataFrame:
    """The last seven values of goods by sales and of stores by till totals."""
    r = _inputs(spark, root)
    goods = history.entity_lags(r.sales, "goodsid", "sale_qty")
    stores = history.entity_lags(I.receipts_clean(r.raw("receipt_daily")), "storeid", "payvalue")
    return goods.select(F.lit("goods").alias("entity"), "*").union(stores.select(F.lit("store"), "*"))


def goods_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of each goods' department, shelf life and name."""
    return history.goods_history(_inputs(spark, root).raw("goods_snapshot"))


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """How much each past campaign raised daily sales over the four weeks before it."""
    r = _inputs(spark, root)
    return history.campaign_uplift(I.promo_ingest(r.raw("promo_plan")).clean, r.sales)


def refer_export(spark: SparkSession, root: str) -> DataFrame:
    """The supplied fill weights, kept by date in a lasting table beside the fill values."""
    rows = history.fill_weights(_inputs(spark, root).raw("fill_weight"))
    return keep_rows(rows, lasting_path(spark, root, "fill-weights"), ["date"])


# ---- goods, stock, weather and money ------------------------------------------

def revenue_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts in money by city and department, beside what the goods then brought in."""
    r = _inputs(spark, root)
    return publishing.revenue_outlook(forecast_publish(spark, root), r.sales, r.prices, r.raw("goods_snapshot"),
                                      r.raw("dept_snapshot"), r.raw("store_master"))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with what was sold of it, what spoiled and what is left."""
    r = _inputs(spark, root)
    return stock.stock_ledger(r.purchases, r.sales, r.raw("goods_snapshot"))


def conditions_fill(spark: SparkSession, root: str) -> DataFrame:
    """The weather record of every store without missing days; filled values are marked."""
    r = _inputs(spark, root)
    return weather_record.conditions_fill(r.raw("weather_daily"), r.raw("store_master"))
