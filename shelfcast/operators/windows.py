"""Lag and window features.

Two patterns are used:

* **Range frames** for lags along a spine (segment dates, calendar days): one
  sort per series partition evaluates every lag as a frame
  ``rangeBetween(-k, -k)``, which is exact even where a series skips dates.
* **Anchor windows** for the trailing-window bank: each series' dense daily
  history is gathered once into a bounded array (the date span is fixed), the
  70 days before each anchor are sliced out, and every statistic is an array
  expression in a single projection.  No per-window shuffle or self-join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import RunConfig
from shelfcast.functions.columns import segment_of
from shelfcast.operators.panel import (KEY, SERIES, campaign_days, history_start, in_dates,
                                       restrict_stores)

WINDOW_SIZES = (1, 2, 3, 5, 7, 14, 20, 30, 60)
RECENCY_SIZES = (1, 2, 3, 4, 5, 7, 14, 20, 30, 60)
DECAY = 0.9
LOOKBACK = 70
N_ANCHORS = 10


# ---- lags along a spine ----------------------------------------------------

def segment_spine(panel: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Distinct panel dates numbered within their segment (a fixed-size table).

    Days from ``run_date`` on share one number, so that each of them sees the same last
    known days."""
    d = panel.select("date").distinct().select("date", segment_of("date").alias("segment"))
    known = F.col("date") if run_date is None else F.least("date", F.lit(run_date))
    return d.select("date", "segment",
                    F.dense_rank().over(Window.partitionBy("segment").orderBy(known)).alias("seg_idx"))


def segment_lags_wide(panel: DataFrame, cfg: RunConfig,
                      measures: tuple[str, ...] = ("sale_qty", "price", "cost")) -> DataFrame:
    """Per panel key: ``<measure>_lag<k>`` for k = 0 (newest) .. n-1 of its segment.

    Lag k is the series value on the (k+1)-th spine date before the row's date
    in the same segment, 0 if the series has no row there; rows on the first n
    spine dates of a segment are dropped.
    """
    spine = F.broadcast(segment_spine(panel, cfg.run_date))
    j = panel.join(spine, "date", "inner")
    n_max = max(cfg.workday_lags, cfg.weekend_lags)
    w = Window.partitionBy(*SERIES, "segment").orderBy("seg_idx")
    cols = []
    for k in range(n_max):
        frame = w.rangeBetween(-(k + 1), -(k + 1))
        for m in measures:
            cols.append(F.coalesce(F.max(m).over(frame), F.lit(0.0)).alias(f"{m}_lag{k}"))
    out = j.select(*KEY, "segment", "seg_idx", *[c for c in panel.columns if c not in KEY],
                   *cols)
    n_seg = (F.when(F.col("segment") == "workday", F.lit(cfg.workday_lags))
             .otherwise(F.lit(cfg.weekend_lags)))
    return out.where(F.col("seg_idx") > n_seg)


def segment_lags(panel: DataFrame, cfg: RunConfig,
                 measures: tuple[str, ...] = ("sale_qty", "price", "cost"), carried: tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per kept panel key and lag; the panel's ``carried`` columns are repeated in each."""
    wide = segment_lags_wide(panel, cfg, measures)
    n_seg = (F.when(F.col("segment") == "workday", F.lit(cfg.workday_lags))
             .otherwise(F.lit(cfg.weekend_lags)))
    n_max = max(cfg.workday_lags, cfg.weekend_lags)
    structs = [F.struct(F.lit(k).alias("lag"),
                        *[F.col(f"{m}_lag{k}").alias(m) for m in measures])
               for k in range(n_max)]
    long = wide.select(*KEY, "segment", *carried, n_seg.alias("_n"), F.inline(F.array(*structs)))
    return long.where(F.col("lag") < F.col("_n")).select(*KEY, "segment", "lag", *measures, *carried)


def store_condition_lags(conditions: DataFrame, lags: int = 7, short_lags: int = 3
                         ) -> DataFrame:
    """Per store-day and lag k: conditions of the same store k calendar days back.

    Temperature, AQI and rain for k = 1..lags; wind and the workday flag for
    k <= short_lags (null beyond).  A missing store-day gives 0.
    """
    w = Window.partitionBy("storeid").orderBy(F.unix_date("date"))
    c = conditions.select("storeid", "date", "tem", "aqi", "pre1h", "windspeed",
                          (F.col("day_type") == "work_day").cast("int").alias("workday"))
    cols, structs = [], []
    for k in range(1, lags + 1):
        f = w.rangeBetween(-k, -k)
        short = k <= short_lags
        for m in ("tem", "aqi", "pre1h"):
            cols.append(F.coalesce(F.max(m).over(f), F.lit(0.0)).alias(f"{m}_{k}"))
        if short:
            cols.append(F.coalesce(F.max("windspeed").over(f), F.lit(0.0)).alias(f"windspeed_{k}"))
            cols.append(F.coalesce(F.max("workday").over(f), F.lit(0)).alias(f"workday_{k}"))
        structs.append(F.struct(
            F.lit(k).alias("lag"), *[F.col(f"{m}_{k}").alias(m) for m in ("tem", "aqi", "pre1h")],
            (F.col(f"windspeed_{k}") if short else F.lit(None).cast("double")).alias("windspeed"),
            (F.col(f"workday_{k}") if short else F.lit(None).cast("int")).alias("workday")))
    wide = c.select("storeid", "date", *cols)
    return wide.select("storeid", "date", F.inline(F.array(*structs)))


# ---- anchor window bank ----------------------------------------------------

@dataclass(frozen=True)
class BankFrame:
    """Anchored windows of one level: rows of (entity keys, anchor, W, CW, CF, CO, LAB).

    W / CW: the ``LOOKBACK`` values of y / c before the anchor, newest first
    (element 1 is age 1).  CF: c on t+1..t+horizon.  CO: c on t+o for
    o = -H..H-1.  LAB: y on t..t+H-1, null on or after the run date.
    """
    df: DataFrame
    keys: tuple[str, ...]
    horizon: int


def default_anchors(cfg: RunConfig, n: int = N_ANCHORS, step: int = 7) -> list[dt.date]:
    return [cfg.day(-step * k) for k in range(0, n + 1)]


def _dense_array(m: Column, n: int, default: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.coalesce(F.element_at(m, i), default))


def series_arrays(y_rows: DataFrame, keys: list[str], origin: dt.date, end: dt.date,
                  c_rows: DataFrame | None, c_end: dt.date, members_from: dt.date | None = None
                  ) -> DataFrame:
    """Per entity: ``y`` over ``[origin, end)`` and ``c`` over ``[origin, c_end)``.

    ``y_rows`` has (keys, date, y); entities are those with a row in
    ``[members_from, end)``; only rows from ``origin`` on enter the array.
    ``c_rows`` has (keys, date, c).
    """
    lo = members_from or origin
    y = in_dates(y_rows, lo, end).groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("date") >= F.lit(origin),
               F.struct(F.datediff("date", F.lit(origin)), F.col("y"))))).alias("ym"))
    ny = (end - origin).days
    nc = (c_end - origin).days
    out = y.select(*keys, _dense_array(F.col("ym"), ny, F.lit(0.0)).alias("y"))
    if c_rows is None:
        return out.select("*", F.array_repeat(F.lit(0.0), nc).alias("c"))
    c = in_dates(c_rows, origin, c_end).groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct(F.datediff("date", F.lit(origin)), F.col("c").cast("double")))).alias("cm"))
    j = out.join(c, list(keys), "left")
    empty = F.map_from_arrays(F.array().cast("array<int>"), F.array().cast("array<double>"))
    return j.select(*keys, "y", _dense_array(F.coalesce("cm", empty), nc, F.lit(0.0)).alias("c"))


def anchor_bank(arrays: DataFrame, keys: list[str], origin: dt.date, run_date: dt.date,
                anchors: list[dt.date], horizon: int) -> BankFrame:
    """Cut the per-entity arrays at each anchor (anchor positions are literals)."""
    ny = (run_date - origin).days
    structs = []
    for t in anchors:
        p = (t - origin).days
        if p < LOOKBACK:
            raise ValueError("origin must lie LOOKBACK days before the first anchor")
        lab = [F.element_at("y", p + o + 1) if p + o < ny else F.lit(None).cast("double")
               for o in range(horizon)]
        structs.append(F.struct(
            F.lit(t).alias("anchor"),
            F.reverse(F.slice("y", p - LOOKBACK + 1, LOOKBACK)).alias("W"),
            F.reverse(F.slice("c", p - LOOKBACK + 1, LOOKBACK)).alias("CW"),
            F.slice("c", p + 2, horizon).alias("CF"),
            F.slice("c", p - horizon + 1, 2 * horizon).alias("CO"),
            F.array(*lab).alias("LAB")))
    df = arrays.select(*keys, F.inline(F.array(*structs)))
    return BankFrame(df, tuple(keys), horizon)


def sales_bank(sales: DataFrame, rules: DataFrame, cfg: RunConfig,
               anchors: list[dt.date] | None = None, promo_type_source: DataFrame | None = None
               ) -> BankFrame:
    """Series-level bank: y = dense clean sales, c = campaign coverage (known ahead)."""
    anchors = anchors or default_anchors(cfg)
    start = history_start(sales, cfg)
    origin = min(anchors) - dt.timedelta(days=LOOKBACK)
    c_end = cfg.day(cfg.horizon + 1)
    y_rows = restrict_stores(in_dates(sales, start, cfg.run_date), cfg).select(
        *SERIES, "date", F.coalesce("sale_qty", F.lit(0.0)).alias("y"))
    c_rows = campaign_days(rules, origin, c_end, promo_type_source).select(
        *SERIES, "date", F.lit(1.0).alias("c"))
    arrays = series_arrays(y_rows, SERIES, origin, cfg.run_date, c_rows, c_end, start)
    return anchor_bank(arrays, SERIES, origin, cfg.run_date, anchors, cfg.horizon)


# ---- statistics over a newest-first window ----------------------------------

def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


# Array lambdas (``transform``, ``aggregate``) are evaluated row by row outside
# whole-stage code generation, and the bank asks for about a hundred of them
# per row.  The statistics are therefore computed by an Arrow-batched kernel
# over the bank's partitions: each batch's windows form one NumPy matrix and
# every statistic is one vectorised call.  No shuffle is added; the bank stays
# partitioned as it was built.

def _bank_matrix(pdf, col: str):
    import numpy as np
    return np.stack([np.asarray(v, dtype=np.float64) for v in pdf[col].to_numpy()])


def _rolling_kernel(keys: list[str], sizes, shifts):
    import numpy as np
    import pandas as pd

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            w = _bank_matrix(pdf, "W")
            parts = []
            for n in sizes:
                decay = DECAY ** np.arange(n)
                for sh in shifts:
                    sl = w[:, sh:sh + n]
                    mean = sl.sum(axis=1) / n
                    part = pdf[[*keys, "anchor"]].copy()
                    part["window"] = np.int32(n)
                    part["shift"] = np.int32(sh)
                    part["mean"] = mean
                    part["median"] = np.median(sl, axis=1)
                    part["min"] = sl.min(axis=1)
                    part["max"] = sl.max(axis=1)
                    if n > 1:
                        part["std"] = np.sqrt(((sl - mean[:, None]) ** 2).sum(axis=1) / (n - 1))
                        part["mean_diff"] = (sl[:, 0] - sl[:, n - 1]) / (n - 1)
                    else:
                        part["std"] = np.nan
                        part["mean_diff"] = np.nan
                    part["decayed_sum"] = sl @ decay
                    parts.append(part)
            out = pd.concat(parts, ignore_index=True)
            for c in ("std", "mean_diff"):
                out[c] = out[c].astype(object).where(out[c].notna(), None)
            yield out
    return run


def rolling_stats(bank: BankFrame, sizes=WINDOW_SIZES, shifts=(0, 7)) -> DataFrame:
    """Mean, median, min, max, sample deviation, mean change and decayed sum of
    y over each trailing window, also shifted a week back.

    ``std`` and ``mean_diff`` are null for a one-day window.
    """
    keys = list(bank.keys)
    key_fields = [f for f in bank.df.schema.fields if f.name in (*keys, "anchor")]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("window", T.IntegerType()), T.StructField("shift", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ("mean", "median", "min", "max", "std", "mean_diff", "decayed_sum")])
    src = bank.df.select(*keys, "anchor", "W")
    return src.mapInPandas(_rolling_kernel(keys, sizes, shifts), schema=schema)


def _promo_split_kernel(keys: list[str], sizes):
    import numpy as np
    import pandas as pd

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            w, cw = _bank_matrix(pdf, "W"), _bank_matrix(pdf, "CW")
            parts = []
            for n in sizes:
                decay = DECAY ** np.arange(n)
                y, on = w[:, :n], cw[:, :n] > 0
                part = pdf[[*keys, "anchor"]].copy()
                part["window"] = np.int32(n)
                for name, mask in (("promo", on), ("other", ~on)):
                    cnt = mask.sum(axis=1)
                    tot = np.where(mask, y, 0.0).sum(axis=1)
                    with np.errstate(invalid="ignore", divide="ignore"):
                        part[f"{name}_mean"] = np.where(cnt > 0, tot / np.maximum(cnt, 1), np.nan)
                    part[f"{name}_decayed"] = np.where(mask, y, 0.0) @ decay
                parts.append(part)
            out = pd.concat(parts, ignore_index=True)
            for c in ("promo_mean", "other_mean"):
                out[c] = out[c].astype(object).where(out[c].notna(), None)
            yield out[[*keys, "anchor", "window", "promo_mean", "promo_decayed",
                       "other_mean", "other_decayed"]]
    return run


def promo_split_stats(bank: BankFrame, sizes=WINDOW_SIZES) -> DataFrame:
    """Mean and decayed sum of y on days with c > 0 and on the other days; the
    mean is null when no such day falls in the window, the sum 0."""
    keys = list(bank.keys)
    key_fields = [f for f in bank.df.schema.fields if f.name in (*keys, "anchor")]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("window", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in
           ("promo_mean", "promo_decayed", "other_mean", "other_decayed")])
    src = bank.df.select(*keys, "anchor", "W", "CW")
    return src.mapInPandas(_promo_split_kernel(keys, sizes), schema=schema)


def _recency(a: Column, n: int, variable: str) -> Column:
    sl = F.slice(a, 1, n)
    pos = F.transform(sl, lambda x: x > 0)
    first_hit = F.array_position(pos, True).cast("int")
    last_hit = F.array_position(F.reverse(pos), True).cast("int")
    return F.struct(
        F.lit(n).alias("window"), F.lit(variable).alias("variable"),
        F.size(F.filter(sl, lambda x: x > 0)).cast("int").alias("count"),
        F.when(first_hit > 0, first_hit).otherwise(F.lit(n)).alias("last"),
        F.when(last_hit > 0, F.lit(n) - last_hit + 1).otherwise(F.lit(0)).alias("first"))


def activity_recency(bank: BankFrame, sizes=RECENCY_SIZES) -> DataFrame:
    """Positive days, and the smallest and largest age of a positive day."""
    structs = [_recency(F.col(a), n, v) for n in sizes for a, v in (("W", "y"), ("CW", "c"))]
    return bank.df.select(*bank.keys, "anchor", F.inline(F.array(*structs)))


def horizon_slices(h: int) -> tuple[int, int, int]:
    """Forward slice lengths H, H%2 + round(H/2) - 1 and H-2."""
    return h, h % 2 + round(h / 2) - 1, h - 2


def covariate_sums(bank: BankFrame) -> DataFrame:
    """c summed over the past 20, 30, 60 days and over the next horizon slices."""
    def fwd(m: int) -> Column:
        return _sum(F.slice("CF", 1, m)) if m > 0 else F.lit(0.0)
    a, b, c = horizon_slices(bank.horizon)
    return bank.df.select(*bank.keys, "anchor",
                          *[_sum(F.slice("CW", 1, n)).alias(f"past_{n}") for n in (20, 30, 60)],
                          fwd(a).alias("next_a"), fwd(b).alias("next_b"), fwd(c).alias("next_c"))


def upcoming_activity(bank: BankFrame) -> DataFrame:
    """Promotion over offsets 1..H-1: count, first and last positions."""
    h = bank.horizon
    base = h - 1
    nxt = F.slice("CF", 1, h - 1) if h > 1 else F.array().cast("array<double>")
    pos = F.transform(nxt, lambda x: x > 0)
    earliest = F.array_position(pos, True).cast("int")
    latest_rev = F.array_position(F.reverse(pos), True).cast("int")
    latest = F.size(pos) - latest_rev + 1
    return bank.df.select(
        *bank.keys, "anchor", F.size(F.filter(nxt, lambda x: x > 0)).cast("int").alias("count"),
        F.when(earliest > 0, F.lit(h) - earliest).otherwise(F.lit(0)).alias("first"),
        F.when(latest_rev > 0, F.lit(base) - (latest - 1)).otherwise(F.lit(base)).alias("last"))


def weekday_means(bank: BankFrame, short: int = 4, long: int = 10) -> DataFrame:
    """Mean y on the weekday of t+o over the previous 4 and 10 weeks, o = 0..6."""
    structs = []
    for o in range(7):
        def mean_k(k_max: int) -> Column:
            total = None
            for k in range(1, k_max + 1):
                v = F.element_at("W", 7 * k - o)
                total = v if total is None else total + v
            return total / F.lit(float(k_max))
        structs.append(F.struct(F.lit(o).alias("offset"), mean_k(short).alias("mean_4"),
                                mean_k(long).alias("mean_20")))
    return bank.df.select(*bank.keys, "anchor", F.inline(F.array(*structs)))


def offsets_and_labels(bank: BankFrame) -> DataFrame:
    """Recent y lags, c around the anchor and the H labels, one row per offset."""
    h = bank.horizon
    structs = []
    for i, o in enumerate(range(-h, h)):
        y = F.element_at("W", -o) if -(h - 1) <= o <= -1 else F.lit(None).cast("double")
        lab = F.element_at("LAB", o + 1) if o >= 0 else F.lit(None).cast("double")
        structs.append(F.struct(F.lit(o).alias("offset"), y.alias("y"),
                                F.element_at("CO", i + 1).alias("c"), lab.alias("label")))
    return bank.df.select(*bank.keys, "anchor", F.inline(F.array(*structs)))


# ---- promotion curve --------------------------------------------------------

def promotion_curve(rules: DataFrame) -> DataFrame:
    """Poisson effect curve per campaign group over a stretched length.

    Length ``L = floor(1.5 n)`` for n <= 7 days, else n; day k gets
    ``m^k e^-m / k!`` computed in log space (``k log m - m - log k!``), exact
    for every k; ``m = 0`` gives 1 at k = 0 and 0 after.
    """
    camp = rules.where(F.col("effect_est").isNotNull())
    g = camp.groupBy("storeid", "goodsid", "start_date", "end_date").agg(
        F.min("effect_est").alias("m"))
    n = F.datediff("end_date", "start_date") + 1
    length = F.when(n <= 7, F.floor(n * 1.5)).otherwise(n).cast("int")
    rows = g.select("*", F.posexplode(F.array_repeat(F.lit(0), length)).alias("k", "_z"))
    k = F.col("k")
    log_fact = F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0),
                           lambda acc, i: acc + F.log(i.cast("double")))
    log_fact = F.when(k == 0, F.lit(0.0)).otherwise(log_fact)
    m = F.col("m")
    effect = (F.when(m == 0, F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
              .otherwise(F.exp(k * F.log(m) - m - log_fact)))
    return rows.select("storeid", "goodsid", "start_date", "end_date", k.cast("int").alias("k"),
                       F.date_add("start_date", k).alias("date"), effect.alias("effect"))
