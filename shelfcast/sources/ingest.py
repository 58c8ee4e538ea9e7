"""Cleaning of the raw nightly loads into keyed tables.

Loads repeat rows, correct earlier rows with later loads, pad store ids and
carry NaN.  Each ingest returns the clean table plus a quarantine table of the
rows (or keys) it refused, with a reason.  Winners are picked with a grouped
``max`` over a struct ordered by priority, which Spark aggregates partially on
the map side, so a key's duplicates never travel through the shuffle twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import canon_store, nan_to_null

KEY = ["date", "storeid", "goodsid"]


class Ingested(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def _quarantine(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reason", F.lit(reason))


def sale_ingest(raw: DataFrame) -> Ingested:
    """One row per key: the latest load wins, then the larger quantity, null last.

    Store ids are trimmed and upper-cased, NaN quantities read as null and rows
    with a null goodsid are quarantined.  Negative quantities (returns) and null
    quantities are kept.
    """
    norm = raw.select(F.col("date"), canon_store("storeid").alias("storeid"),
                      F.col("goodsid"), nan_to_null("sale_qty").alias("sale_qty"),
                      F.col("updated_at"))
    bad = _quarantine(norm.where(F.col("goodsid").isNull()), "null_goodsid")
    good = norm.where(F.col("goodsid").isNotNull())
    clean = (good.groupBy(*KEY)
             .agg(F.max(F.struct("updated_at", "sale_qty")).alias("w"))
             .select(*KEY, F.col("w.sale_qty").alias("sale_qty"),
                     F.col("w.updated_at").alias("updated_at")))
    return Ingested(clean, bad)


def price_ingest(raw: DataFrame) -> Ingested:
    """One row per key: latest load wins, then the larger price (null last).

    A null discount becomes 0.  Null, zero or negative prices are kept as null
    and their keys listed in quarantine.
    """
    norm = raw.select(F.col("date"), canon_store("storeid").alias("storeid"),
                      F.col("goodsid"), nan_to_null("discount_degree").alias("discount_degree"),
                      nan_to_null("price").alias("price"), F.col("updated_at"))
    win = (norm.groupBy(*KEY)
           .agg(F.max(F.struct("updated_at", "price", "discount_degree")).alias("w"))
           .select(*KEY, F.col("w.price").alias("raw_price"),
                   F.col("w.discount_degree").alias("discount_degree")))
    clean = win.select(*KEY, F.coalesce("discount_degree", F.lit(0.0)).alias("discount_degree"),
                       F.when(F.col("raw_price") > 0, F.col("raw_price")).alias("price"))
    bad = (win.where(F.col("raw_price").isNull() | (F.col("raw_price") <= 0))
           .select(*KEY, F.when(F.col("raw_price").isNull(), F.lit("null_price"))
                   .otherwise(F.lit("nonpositive_price")).alias("reason")))
    return Ingested(clean, bad)


def purchase_ingest(raw: DataFrame) -> DataFrame:
    """One row per key over distinct rows: summed quantity, mean cost, max days.

    The rows are hash-partitioned by key once; the de-duplication and the
    per-key aggregate then both reuse that partitioning (one shuffle).
    """
    norm = raw.select(F.col("date"), canon_store("storeid").alias("storeid"),
                      F.col("goodsid"), nan_to_null("cost").alias("cost"),
                      nan_to_null("purchase_qty").alias("purchase_qty"),
                      F.col("purchase_num_of_days"))
    distinct = norm.repartition(*KEY).distinct()
    return (distinct.groupBy(*KEY)
            .agg(F.avg("cost").alias("cost"), F.sum("purchase_qty").alias("purchase_qty"),
                 F.max("purchase_num_of_days").alias("purchase_num_of_days"),
                 F.count(F.lit(1)).alias("n_rows")))


DATE_RANGE_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})$"
PRICE_RE = r"^([0-9]+)@([0-9]+)$"


def promo_ingest(raw: DataFrame) -> Ingested:
    """Typed promotion rules.

    ``date_range`` must be two ISO dates joined by ``_`` with start <= end (both
    included); other rows are quarantined.  ``price_str`` ``ordinary@promotional``
    is in thousandths of the money unit; a malformed string gives null prices
    and ``price_ok = false``.
    """
    s = F.regexp_extract("date_range", DATE_RANGE_RE, 1)
    e = F.regexp_extract("date_range", DATE_RANGE_RE, 2)
    ok_price = F.coalesce(F.col("price_str").rlike(PRICE_RE), F.lit(False))
    parsed = raw.select(
        "promo_id", canon_store("storeid").alias("storeid"), "goodsid", "date_range",
        F.try_to_date(F.nullif(s, F.lit("")), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.nullif(e, F.lit("")), "yyyy-MM-dd").alias("end_date"),
        "campaign_type_en", "campaign_nm_en", nan_to_null("effect_est").alias("effect_est"),
        F.when(ok_price, F.regexp_extract("price_str", PRICE_RE, 1).cast("double") / 1000.0)
        .alias("price_ordinary"),
        F.when(ok_price, F.regexp_extract("price_str", PRICE_RE, 2).cast("double") / 1000.0)
        .alias("price_custom"),
        ok_price.alias("price_ok"), "rule_name")
    valid = (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
             & (F.col("start_date") <= F.col("end_date")))
    reason = (F.when(F.col("start_date").isNull() | F.col("end_date").isNull(),
                     F.lit("malformed_range")).otherwise(F.lit("reversed_range")))
    clean = parsed.where(valid).drop("date_range")
    bad = parsed.where(~valid).select("promo_id", "storeid", "goodsid", "date_range",
                                      reason.alias("reason"))
    return Ingested(clean, bad)


def promo_rules(raw: DataFrame) -> DataFrame:
    """Valid promotion rules, the columns downstream operators use."""
    return promo_ingest(raw).clean.select(
        "promo_id", "storeid", "goodsid", "start_date", "end_date", "campaign_type_en",
        "campaign_nm_en", "effect_est", "price_ordinary", "price_custom", "price_ok",
        "rule_name")


def conditions_clean(raw: DataFrame, measures: list[str], extra_keys: list[str] | None = None,
                     negative_aqi_null: bool = True) -> DataFrame:
    """Per store and day (plus ``extra_keys``): distinct rows, then the mean of
    each measure over its non-null values.  Negative aqi (a sensor error) reads
    as null unless ``negative_aqi_null`` is false."""
    keys = ["storeid", "date"] + list(extra_keys or [])
    cols = [canon_store("storeid").alias("storeid"), F.col("date")]
    cols += [F.col(k) for k in extra_keys or []]
    for m in measures:
        v = nan_to_null(m)
        if m == "aqi" and negative_aqi_null:
            v = F.when(v >= 0, v)
        cols.append(v.alias(m))
    norm = raw.select(*cols)
    return norm.repartition(*keys).distinct().groupBy(*keys).agg(
        *[F.avg(m).alias(m) for m in measures])


def receipts_clean(raw: DataFrame) -> DataFrame:
    """Per store and day: sums of non-null till totals over distinct rows."""
    norm = raw.select(canon_store("storeid").alias("storeid"), "date",
                      nan_to_null("payvalue").alias("payvalue"), "num_pay")
    return (norm.repartition("storeid", "date").distinct().groupBy("storeid", "date")
            .agg(F.sum("payvalue").alias("payvalue"), F.sum("num_pay").alias("num_pay")))


def data_quality_report(sale: DataFrame, price: DataFrame, weather: DataFrame) -> DataFrame:
    """Raw rows failing each check, per table, with the table's total rows.

    Each table's checks come from one aggregation over its raw rows, one over
    its repeated rows and one over its keys; each gives a few long rows
    ``(table_name, check_name, bad_rows)`` and the total is attached by
    table name.  Nothing is collected.
    """
    def long(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.inline(F.array(
            *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows"))
              for c in checks])))

    def repeated(df: DataFrame, table: str) -> DataFrame:
        agg = df.groupBy(*df.columns).count().agg(
            F.sum(F.col("count") - 1).alias("repeated_row"))
        return long(agg, table, ["repeated_row"])

    def superseded(df: DataFrame, table: str, value_cols: list[str]) -> DataFrame:
        norm = df.where(F.col("goodsid").isNotNull()).select(
            "date", canon_store("storeid").alias("storeid"), "goodsid",
            *[nan_to_null(c).alias(c) for c in value_cols], "updated_at")
        per_key = norm.distinct().groupBy(*KEY).count()
        return long(per_key.agg(F.sum(F.col("count") - 1).alias("superseded")), table,
                    ["superseded"])

    q = nan_to_null("sale_qty")
    s_main = sale.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("goodsid").isNull()).alias("null_goodsid"),
        F.count_if(q.isNull()).alias("null_qty"),
        F.count_if(q < 0).alias("negative_qty"),
        F.count_if(F.col("storeid") != canon_store("storeid")).alias("store_not_canonical"))
    p = nan_to_null("price")
    p_main = price.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(p.isNull()).alias("null_price"),
                       F.count_if(p <= 0).alias("nonpositive_price"))
    a = nan_to_null("aqi")
    w_main = weather.agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(a < 0).alias("aqi_negative"),
                         F.count_if(a.isNull()).alias("aqi_null"))

    checks = (long(s_main, "sale_daily", ["null_goodsid", "null_qty", "negative_qty"])
              .unionByName(repeated(sale, "sale_daily"))
              .unionByName(superseded(sale, "sale_daily", ["sale_qty"]))
              .unionByName(long(s_main, "sale_daily", ["store_not_canonical"]))
              .unionByName(long(p_main, "price_daily", ["null_price", "nonpositive_price"]))
              .unionByName(repeated(price, "price_daily"))
              .unionByName(superseded(price, "price_daily", ["discount_degree", "price"]))
              .unionByName(long(w_main, "weather_daily", ["aqi_negative", "aqi_null"]))
              .unionByName(repeated(weather, "weather_daily")))
    totals = (s_main.select(F.lit("sale_daily").alias("table_name"), "total_rows")
              .unionByName(p_main.select(F.lit("price_daily").alias("table_name"), "total_rows"))
              .unionByName(w_main.select(F.lit("weather_daily").alias("table_name"),
                                         "total_rows")))
    return checks.join(totals, "table_name", "inner").select(
        "table_name", "check_name",
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.col("total_rows").cast("bigint"))


def late_arrival_audit(sale: DataFrame) -> DataFrame:
    """Per sales date: raw rows, late rows, the largest delay and corrections.

    delay = days from ``date`` to the UTC day of ``updated_at``, minus 1, so the
    normal next-night load has delay 0.  Corrections are rows beyond the first
    load of their key (store id canonicalised; a null goodsid is its own key).
    """
    utc_day = F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int")
    delay = utc_day - F.unix_date("date") - 1
    per_key = (sale.select("date", canon_store("storeid").alias("storeid"), "goodsid",
                           delay.alias("delay"))
               .groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") >= 1).alias("late"),
                    F.max("delay").alias("max_delay")))
    return (per_key.groupBy("date")
            .agg(F.sum("n").alias("n_rows"), F.sum("late").alias("n_late"),
                 F.max("max_delay").cast("int").alias("max_delay"),
                 F.sum(F.col("n") - 1).alias("n_corrections"))
            .select("date", F.col("n_rows").cast("bigint"), F.col("n_late").cast("bigint"),
                    "max_delay", F.col("n_corrections").cast("bigint")))
