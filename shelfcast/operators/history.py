"""Past values and past states: lags of any entity, validity periods, campaign effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import canon_store, log_target, segment_of, sunday_zero_weekday
from shelfcast.functions.describe import describe_aggs
from shelfcast.operators.panel import KEY, SERIES

#: Days before a campaign that show what would have been sold without it.
BASE_DAYS = 28


def segment_split(panel: DataFrame, first_day) -> DataFrame:
    """Panel rows from ``first_day`` on with the log target, workday and weekend told apart."""
    return panel.where(F.col("date") >= F.lit(first_day)).select(
        *KEY, segment_of("date").alias("segment"), sunday_zero_weekday("date").alias("week"),
        log_target("sale_qty").alias("log_sale"), "discount_degree", "price", "cost", "purchase_qty")


def entity_lags(values: DataFrame, entity: str, measure: str, n_lags: int = 7) -> DataFrame:
    """Previous values of ``measure`` for each ``entity`` along the dates on which any has one.

    Returns ``entity_id, date, before_00 ..``; an absent value is null.  The dates, bounded by
    the calendar, are laid out for each entity, so that a lag is a step of one row.
    """
    daily = (values.groupBy(F.col(entity).cast("string").alias("entity_id"), "date")
             .agg(F.sum(measure).alias("value")).where("value is not null"))
    dates = sorted(r[0] for r in daily.select("date").distinct().collect())
    spine = daily.select("entity_id").distinct().select(
        "entity_id", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")).alias("date"))
    steps = Window.partitionBy("entity_id").orderBy("date")
    lags = [F.lag("value", k + 1).over(steps).alias(f"before_{k:02d}") for k in range(n_lags)]
    return (spine.join(daily, ["entity_id", "date"], "left").select("entity_id", "date", *lags)
            .where(~F.col("date").isin(dates[:n_lags]) if dates else F.lit(False)))


def goods_history(goods: DataFrame) -> DataFrame:
    """Periods in which the department, shelf life and name of a goods stayed the same."""
    attributes = ["deptid", "keepdays", "spname"]
    ordered = F.struct(*[c for a in attributes for c in (F.isnull(a).alias(f"no_{a}"), F.col(a))])
    daily = (goods.groupBy("goodsid", "date").agg(F.min(ordered).alias("state"))
             .select("goodsid", "date", *[f"state.{a}" for a in attributes]))
    steps = Window.partitionBy("goodsid").orderBy("date")
    changed = ~F.lag(F.struct(*attributes)).over(steps).eqNullSafe(F.struct(*attributes))
    periods = (daily.withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(steps))
               .groupBy("goodsid", "period", *attributes)
               .agg(F.min("date").alias("valid_from"), F.count("*").alias("n_snapshots")))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("goodsid").orderBy("valid_from")), 1)
    return periods.select("goodsid", "valid_from", until.alias("valid_to"), *attributes, "n_snapshots")


def campaign_uplift(rules: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean daily sales during each past campaign, and on the same weekdays before it.

    A day before the campaign weighs as often as its weekday occurs in the campaign, divided
    by the four weeks, so one pass over both spans gives both means.
    """
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    held = rules.where(F.col("campaign_type_en").isNotNull()
                       & (F.date_sub("start_date", BASE_DAYS) >= F.lit(first)) & (F.col("end_date") <= F.lit(last)))
    n_days = F.datediff("end_date", "start_date") + 1
    days = held.select("promo_id", *SERIES, "campaign_type_en", "effect_est", "start_date",
                       n_days.cast("long").alias("n_days"),
                       F.explode(F.sequence(F.date_sub("start_date", BASE_DAYS), "end_date")).alias("date"))
    place = F.pmod(F.datediff("date", "start_date"), F.lit(7))
    times = F.floor((F.col("n_days") - 1 - place + 7) / 7)
    qty = F.coalesce("sale_qty", F.lit(0.0))
    during = F.col("date") >= F.col("start_date")
    out = (days.join(sales.select(*KEY, "sale_qty"), KEY, "left")
           .groupBy("promo_id", *SERIES, "campaign_type_en", "n_days", "effect_est")
           .agg((F.sum(F.when(during, qty).otherwise(0.0)) / F.col("n_days")).alias("during_mean"),
                (F.sum(F.when(during, 0.0).otherwise(qty * times)) / (BASE_DAYS // 7) / F.col("n_days"))
                .alias("base_mean")))
    return out.select("promo_id", *SERIES, "campaign_type_en", "n_days", "during_mean", "base_mean",
                      (F.col("during_mean") - F.col("base_mean")).alias("uplift"), "effect_est")


def watched_rows(report: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report rows of the goods on each list, with ``list_name``."""
    return report.join(watchlist.select("goodsid", "list_name").distinct(), "goodsid")


def error_profile(report: DataFrame, watched: DataFrame) -> DataFrame:
    """Distribution of the errors of each forecast day, over all goods (null list) and each list."""
    rows = report.withColumn("list_name", F.lit(None).cast("string")).unionByName(watched)
    long = rows.select("date", "list_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in ("error", "error_rate")])))
    return (long.groupBy("date", "list_name", "measure")
            .agg(F.count("*").alias("n_rows"), F.count_if(F.isnull("x")).alias("n_null"),
                 *describe_aggs(F.col("x")))
            .select("date", "list_name", "measure", "n_rows", "n_null", "mean", "std", "min",
                    *[F.col("_q")[i].alias(f"q{q}") for i, q in enumerate((25, 50, 75))], "max"))


def fill_weights(supplied: DataFrame) -> DataFrame:
    """A supplied table of fill weights in the columns of the fill export, each row once."""
    def number(c: str):
        return F.when(F.trim(c).rlike(r"^[0-9]+(\.[0-9]+)?$"), F.trim(c).cast("double"))

    return supplied.select(
        "date", canon_store().alias("storeid"), F.col("goodsid").cast("string").alias("goodsid"),
        "vacancy_strategy", "refer_strategy", number("weight").alias("refer_weight"),
        number("threshold").alias("refer_threshold")).distinct()
