"""Clean inputs of a run, read once per job with dates pushed into the scans."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.operators import panel as P
from shelfcast.sources import ingest as I
from shelfcast.sources.tables import read_table


class RunInputs:
    """Lazily built clean tables for one run date.

    Facts are cut to the dates the run can use before de-duplication so the
    filter reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: RunConfig | None = None):
        self.spark = spark
        self.root = root
        self.cfg = cfg or RunConfig()

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def sales(self) -> DataFrame:
        return I.sale_ingest(self.raw("sale_daily")).clean

    @cached_property
    def prices(self) -> DataFrame:
        return I.price_ingest(self.raw("price_daily")).clean

    @cached_property
    def purchases(self) -> DataFrame:
        return I.purchase_ingest(self.raw("purchase_daily"))

    @cached_property
    def rules(self) -> DataFrame:
        return I.promo_rules(self.raw("promo_plan"))

    def campaigns(self, lo=None, hi=None) -> DataFrame:
        return P.campaign_days(self.rules, lo, hi, type_source=self.raw("promo_plan"))

    def window_sales(self) -> DataFrame:
        return P.in_dates(self.sales, self.cfg.history_start, self.cfg.run_date)

    @cached_property
    def panel(self) -> DataFrame:
        c = self.cfg
        raw_p = P.in_dates(self.raw("price_daily"), c.history_start, c.run_date)
        raw_s = P.in_dates(self.raw("sale_daily"), c.history_start, c.run_date)
        raw_u = P.in_dates(self.raw("purchase_daily"), c.history_start, c.run_date)
        return P.daily_panel(I.price_ingest(raw_p).clean, I.sale_ingest(raw_s).clean,
                             I.purchase_ingest(raw_u), c)

    @cached_property
    def conditions(self) -> DataFrame:
        return P.store_conditions(self.raw("weather_daily"), self.raw("holiday_calendar"))

    @cached_property
    def conditions_known(self) -> DataFrame:
        """What the run knows of each store's weather: observed before the run date, forecast after."""
        return P.conditions_timeline(self.raw("weather_daily"), self.raw("condition_forecast"), self.cfg)

    @cached_property
    def holidays(self) -> list[dt.date]:
        """Holidays of the run's period; the calendar has one row a day."""
        days = P.in_dates(self.raw("holiday_calendar"), self.cfg.history_start, self.cfg.day(self.cfg.horizon))
        return [r.date for r in days.where("holiday_bylaw not in ('Ordinary_day', 'Makeup_workday')").select("date").distinct().collect()]

    def with_store_days(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the weather of their store and day, and the till totals of the day before;
        for days after the run date these are the totals of the last closed day."""
        closed = P.receipt_features(P.in_dates(self.raw("receipt_daily"), None, self.cfg.run_date))
        return (rows.join(self.conditions_known.drop("source"), ["storeid", "date"], "left")
                .withColumn("_day", F.least("date", F.lit(self.cfg.run_date)))
                .join(closed.withColumnRenamed("date", "_day"), ["storeid", "_day"], "left").drop("_day"))

    @cached_property
    def goods(self) -> DataFrame:
        return P.goods_dimension(self.raw("goods_snapshot"), self.raw("dept_snapshot"), self.cfg)

    @cached_property
    def goods_names(self) -> DataFrame:
        return P.goods_names(self.raw("goods_snapshot"), self.cfg)

    @cached_property
    def calendar(self) -> DataFrame:
        return P.calendar_features(self.spark, self.raw("holiday_calendar"))
