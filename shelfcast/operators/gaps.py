"""Gap detection, classification and imputation.

Gaps are keys whose measure is absent, null or zero.  Runs of missing days are
found with the islands technique (``day index - row_number`` is constant along
a run) inside each series partition, which is bounded by the fixed date span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.operators.panel import KEY, SERIES, latest_price, price_schedule
from shelfcast.operators.profiles import series_means

GAP_CLASSES = (("Outburst_1", 1, 1), ("Outburst_2", 2, 2), ("Outburst_3", 3, 3),
               ("Outburst_long", 4, 7), ("cold_start", 8, 29))
LONG_GAP_CLASS = "not_on_saling"


def find_gaps(panel: DataFrame, prices: DataFrame, rules: DataFrame, cfg: RunConfig,
              past_days: int | None = None) -> DataFrame:
    """Past keys ``[T-L, T)`` and future keys ``T..T+H-1`` of the current series
    whose sales or price is absent, null or 0.

    Future sales are never known, so every future sales key is a gap; future
    prices come from the price schedule.
    """
    lim = cfg.past_gap_days if past_days is None else past_days
    series = latest_price(prices, cfg).select(*SERIES)
    past = [cfg.day(-k) for k in range(lim, 0, -1)]
    future = cfg.forecast_dates
    keys = series.select(*SERIES, F.inline(F.array(
        *[F.struct(F.lit(d).alias("date"), F.lit("past").alias("period")) for d in past],
        *[F.struct(F.lit(d).alias("date"), F.lit("future").alias("period")) for d in future])))
    pan = panel.where(F.col("date").between(F.lit(cfg.day(-lim)), F.lit(cfg.day(-1)))).select(
        *KEY, F.col("sale_qty").alias("p_sale"), F.col("price").alias("p_price"))
    sched = price_schedule(rules, min(future), max(future)).select(
        *KEY, F.col("price_custom").alias("s_price"))
    j = keys.join(pan, KEY, "left").join(sched, KEY, "left")
    is_past = F.col("period") == "past"
    sale = F.when(is_past, F.col("p_sale"))
    price = F.when(is_past, F.col("p_price")).otherwise(F.col("s_price"))

    def gap(v):
        return v.isNull() | (v == 0)
    rows = j.select(*KEY, "period", F.inline(F.array(
        F.struct(F.lit("sale_qty").alias("measure"), gap(sale).alias("is_gap")),
        F.struct(F.lit("price").alias("measure"), gap(price).alias("is_gap")))))
    return rows.where("is_gap").select(
        *KEY, "measure", "period",
        F.concat_ws("_", "measure", "period", F.lit("NaN_type")).alias("gap_type"))


def _runs(dense: DataFrame) -> DataFrame:
    """Dense rows with ``missing`` and, on missing days, run start and length."""
    missing = F.col("sale_qty") == 0
    d = dense.select("*", missing.alias("missing"))
    w = Window.partitionBy(*SERIES, "missing").orderBy("date")
    grp = F.unix_date("date") - F.row_number().over(w)
    d = d.select("*", grp.alias("_grp"))
    rw = Window.partitionBy(*SERIES, "missing", "_grp")
    return d.select(*dense.columns, "missing",
                    F.min("date").over(rw).alias("run_start"),
                    F.count(F.lit(1)).over(rw).cast("int").alias("run_length"))


def gap_class(length) -> F.Column:
    expr = None
    for name, lo, hi in GAP_CLASSES:
        cond = length.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LONG_GAP_CLASS))


def classify_gaps(dense: DataFrame) -> DataFrame:
    """One row per missing day with its run start, length and class."""
    r = _runs(dense).where("missing")
    return r.select(*SERIES, "date", "run_start", "run_length",
                    gap_class(F.col("run_length")).alias("gap_class"))


def gap_summary(dense: DataFrame) -> DataFrame:
    """Per series: dense days, days without a row, missing days, longest run."""
    r = _runs(dense)
    return r.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(~F.col("observed")).alias("n_absent"),
        F.count_if(F.col("missing")).alias("n_missing"),
        F.coalesce(F.max(F.when(F.col("missing"), F.col("run_length"))), F.lit(0))
        .cast("int").alias("longest_run"))


def keyed_upsert(existing: DataFrame, patch: DataFrame, key: list[str],
                 insert_only: bool = False) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``patch``, plus the patch.

    With ``insert_only`` the patch only adds keys that ``existing`` lacks.
    """
    cols = existing.columns
    if insert_only:
        return existing.unionByName(patch.join(existing.select(*key), key, "left_anti")
                                    .select(*cols))
    return existing.join(patch.select(*key), key, "left_anti").unionByName(patch.select(*cols))


def impute_sales(panel: DataFrame, gaps: DataFrame, insert_only: bool = False) -> DataFrame:
    """Past sales gaps get the series mean sales and mean price (series with a
    profile only); other columns come from the panel row, or 0 if absent."""
    means = series_means(panel)
    g = gaps.where((F.col("measure") == "sale_qty") & (F.col("period") == "past")).select(*KEY)
    patch = (g.join(means, SERIES, "inner")
             .join(panel.select(*KEY, "discount_degree", "cost", "purchase_qty"), KEY, "left")
             .select(*KEY, F.col("mean_sale_qty").alias("sale_qty"),
                     F.coalesce("discount_degree", F.lit(0.0)).alias("discount_degree"),
                     F.col("mean_price").alias("price"),
                     F.coalesce("cost", F.lit(0.0)).alias("cost"),
                     F.coalesce("purchase_qty", F.lit(0.0)).alias("purchase_qty"),
                     F.lit(True).alias("imputed")))
    base = panel.select(*KEY, "sale_qty", "discount_degree", "price", "cost", "purchase_qty",
                        F.lit(False).alias("imputed"))
    return keyed_upsert(base, patch, KEY, insert_only)


def impute_future_price(grid: DataFrame, panel: DataFrame) -> DataFrame:
    """Missing (null or 0) future prices become the series mean price."""
    means = series_means(panel).select(*SERIES, "mean_price")
    j = grid.join(means, SERIES, "left")
    fill = (F.col("price").isNull() | (F.col("price") == 0)) & F.col("mean_price").isNotNull()
    return j.select(*KEY, F.when(fill, F.col("mean_price")).otherwise(F.col("price")).alias("price"),
                    "discount_degree", fill.alias("imputed"))


def refresh_lags(imputed: DataFrame, panel: DataFrame, cfg: RunConfig) -> DataFrame:
    """Segment lags rebuilt from the imputed panel; the label stays observed."""
    from shelfcast.operators.windows import segment_lags
    observed = panel.select(*KEY, F.col("sale_qty").alias("label"))
    # Labels are joined to the keys, before each of them becomes a row per lag.
    rows = imputed.drop("imputed").join(observed, KEY, "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    return segment_lags(rows, cfg, carried=("label",))


def patch_lost_day(prices: DataFrame, mapping: list[tuple]) -> DataFrame:
    """Replace the rows of each lost day L by the rows of its donor day D.

    ``mapping`` is a short list of ``(lost, donor)`` date pairs; it is a
    parameter-sized table and is broadcast.
    """
    spark = prices.sparkSession
    m = spark.createDataFrame(mapping, "lost date, donor date")
    kept = prices.join(F.broadcast(m.select(F.col("lost").alias("date"))), "date", "left_anti")
    donors = prices.join(F.broadcast(m), prices["date"] == m["donor"], "inner").select(
        F.col("lost").alias("date"), *[c for c in prices.columns if c != "date"])
    return kept.unionByName(donors.select(*prices.columns))
