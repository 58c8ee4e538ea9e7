"""Direct multi-horizon backtest job.

Window features are cut at weekly anchors from one per-series array pass and joined
with the series' latest prices and the store's attributes.  One weighted boosted-tree
model per horizon step, all in one Spark job, is fitted on that one table until the
validation error stops falling.  Metrics are computed at the anchor ``T-H`` and the
forecast is scored at ``T``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import RunConfig
from shelfcast.functions.columns import MAX_FORECAST, canon_store
from shelfcast.functions.joins import global_rank
from shelfcast.operators import boosting
from shelfcast.operators.boosting import BoostedModels, Boosting
from shelfcast.operators.panel import SERIES
from shelfcast.operators.windows import LOOKBACK, BankFrame, sales_bank
from shelfcast.session import cut_lineage

DIRECT_HISTORY = 180
MEAN_SIZES = (3, 7, 14, 30, 60)

#: Prices this many days before an anchor describe it.
PRICE_DAYS = 30

SETTINGS = Boosting(rate=0.05, depth=8, leaves=31, min_weight=20, row_share=0.7, feature_share=0.8, rounds=10_000,
                    patience=125)


def direct_anchors(cfg: RunConfig, n_train: int = 10) -> dict[str, list[dt.date]]:
    h = cfg.horizon
    return {"score": [cfg.run_date], "validation": [cfg.day(-h)],
            "train": [cfg.day(-h - 7 * k) for k in range(1, n_train + 1)]}


def _feature_names(horizon: int) -> list[tuple[str, str]]:
    """(name, type) of the anchor features, in output order."""
    out = []
    for n in MEAN_SIZES:
        out += [(f"mean_{n}", "double"), (f"decayed_{n}", "double"), (f"max_{n}", "double"),
                (f"days_{n}", "int")]
    for o in range(7):
        out += [(f"wd{o}_mean_4", "double"), (f"wd{o}_mean_10", "double")]
    out += [("promo_14", "double"), ("promo_60", "double")]
    out += [(f"promo_next{h + 1}", "double") for h in range(horizon)]
    return out


def _padded(values, width: int):
    """Rows of possibly short or null-holding arrays as a float matrix (NaN pads)."""
    m = np.full((len(values), width), np.nan)
    for i, v in enumerate(values):
        if v is None:
            continue
        a = np.asarray(v, dtype=np.float64)[:width]
        m[i, :len(a)] = a
    return m


def _anchor_kernel(keys: list[str], horizon: int, prefix: str):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            w = _padded(pdf["W"].to_numpy(), LOOKBACK)
            lw = np.log1p(np.maximum(w, 0.0))
            cw = _padded(pdf["CW"].to_numpy(), LOOKBACK)
            cf = np.nan_to_num(_padded(pdf["CF"].to_numpy(), horizon), nan=0.0)
            lab = _padded(pdf["LAB"].to_numpy(), horizon)
            out = pdf[[*keys, "anchor"]].copy()
            for n in MEAN_SIZES:
                sl = lw[:, :n]
                out[f"{prefix}mean_{n}"] = sl.sum(axis=1) / n
                out[f"{prefix}decayed_{n}"] = sl @ (0.9 ** np.arange(n))
                out[f"{prefix}max_{n}"] = sl.max(axis=1)
                out[f"{prefix}days_{n}"] = (w[:, :n] > 0).sum(axis=1).astype(np.int32)
            for o in range(7):
                for kmax in (4, 10):
                    idx = [7 * k - o - 1 for k in range(1, kmax + 1)]
                    out[f"{prefix}wd{o}_mean_{kmax}"] = lw[:, idx].sum(axis=1) / kmax
            for n in (14, 60):
                out[f"{prefix}promo_{n}"] = cw[:, :n].sum(axis=1)
            for h in range(horizon):
                out[f"{prefix}promo_next{h + 1}"] = cf[:, h]
            llab = np.log1p(np.maximum(lab, 0.0))
            out["labels"] = [[None if np.isnan(x) else float(x) for x in row] for row in llab]
            yield out
    return run


def anchor_features(bank: BankFrame, prefix: str = "") -> tuple[DataFrame, list[str]]:
    """Wide feature columns of each (entity, anchor) on log sales: trailing
    means, decayed sums, maxima and sale days, same-weekday means over 4 and
    10 weeks, promotion days behind and ahead, and the log labels.

    Computed by an Arrow-batched NumPy kernel over the bank's partitions
    (array lambdas would run interpreted, row by row); no shuffle is added.
    """
    keys = list(bank.keys)
    feats = _feature_names(bank.horizon)
    names = [prefix + n for n, _ in feats]
    kinds = {"double": T.DoubleType(), "int": T.IntegerType()}
    key_fields = [f for f in bank.df.schema.fields if f.name in (*keys, "anchor")]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField(prefix + n, kinds[t]) for n, t in feats]
        + [T.StructField("labels", T.ArrayType(T.DoubleType()))])
    src = bank.df.select(*keys, "anchor", "W", "CW", "CF", "LAB")
    return src.mapInPandas(_anchor_kernel(keys, bank.horizon, prefix), schema=schema), names


def price_features(prices: DataFrame, anchors: list[dt.date]) -> tuple[DataFrame, list[str]]:
    """Mean and latest price, and latest discount, of each series in the days before each anchor."""
    before = F.filter(F.array(*map(F.lit, anchors)), lambda a: (F.col("date") < a)
                      & (F.col("date") >= F.date_sub(a, PRICE_DAYS)))
    recent = (prices.where((F.col("price") > 0) & (F.col("date") >= min(anchors) - dt.timedelta(days=PRICE_DAYS)))
              .select(*SERIES, "date", "price", "discount_degree", F.explode(before).alias("anchor")))
    return (recent.groupBy(*SERIES, "anchor").agg(
        F.avg("price").alias("price_mean"), F.max_by("price", "date").alias("price_last"),
        F.max_by("discount_degree", "date").alias("discount_last")), ["price_mean", "price_last", "discount_last"])


def store_features(stores: DataFrame) -> tuple[DataFrame, list[str]]:
    """Type, city and state of each store as ranks of their names; null without one."""
    out = stores.groupBy(canon_store("storeid").alias("storeid")).agg(
        *[F.min(F.upper(F.trim(c))).alias(c) for c in ("type", "city", "state")])
    for c in ("type", "city", "state"):
        out = out.join(global_rank(out.select(c).where(f"{c} is not null").distinct(), [c], f"{c}_rank"), c, "left")
    return out.select("storeid", "type_rank", "city_rank", "state_rank"), ["type_rank", "city_rank", "state_rank"]


def direct_feature_table(sales: DataFrame, prices: DataFrame, rules: DataFrame, goods: DataFrame, stores: DataFrame,
                         cfg: RunConfig, promo_types: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    c = cfg.with_(history_days=DIRECT_HISTORY)
    anchors = direct_anchors(c)
    all_anchors = anchors["score"] + anchors["validation"] + anchors["train"]
    bank = sales_bank(sales, rules, c, all_anchors, promo_types)
    feats, names = anchor_features(bank)
    priced, price_names = price_features(prices, all_anchors)
    placed, store_names = store_features(stores)
    role = (F.when(F.col("anchor") == F.lit(anchors["score"][0]), F.lit("score"))
            .when(F.col("anchor") == F.lit(anchors["validation"][0]), F.lit("validation"))
            .otherwise(F.lit("train")))
    w = goods.select("goodsid", F.when(F.col("keepdays") < 3, F.lit(1.25))
                     .otherwise(F.lit(1.0)).alias("weight"))
    table = (feats.join(w, "goodsid", "left").join(priced, [*SERIES, "anchor"], "left").join(placed, "storeid", "left")
             .select(*feats.columns, *[F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x)
                                       for x in price_names + store_names],
                     role.alias("role"), F.coalesce("weight", F.lit(1.0)).alias("weight")))
    return table, names + price_names + store_names


def horizon_rows(table: DataFrame, horizon: int) -> DataFrame:
    """A row per series, anchor and horizon step, with the step as ``segment`` and its own ``label``."""
    return table.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("horizon")).select(
        "*", F.col("anchor").alias("date"), F.col("horizon").cast("string").alias("segment"),
        F.get("labels", F.col("horizon")).alias("label"))


def fit_direct(rows: DataFrame, names: list[str], seed: int, settings: Boosting = SETTINGS) -> BoostedModels:
    """One weighted model per horizon step, with as many rounds as suit the validation rows best."""
    curve = boosting.choose_rounds(rows.where("role in ('train', 'validation')"), names, settings, seed,
                                   held=F.col("role") == "validation")
    chosen = {r.segment: r.round for r in curve.where("chosen").collect()}
    return boosting.fit(rows.where("role = 'train'"), names, settings, seed, chosen, name="direct")


def direct_metrics(pred: DataFrame, horizon: int) -> DataFrame:
    """Validation MSE and NWRMSLE in log space."""
    e2 = (F.col("prediction") - F.col("label")) ** 2
    per = pred.groupBy(*SERIES).agg(F.sum(e2).alias("se"), F.count(F.lit(1)).alias("n"),
                                    F.max("weight").alias("w"))
    return per.agg((F.sum("se") / F.sum("n")).alias("mse"),
                   F.sqrt(F.sum(F.col("w") * F.col("se")) / F.sum("w") / F.lit(float(horizon)))
                   .alias("nwrmsle"), F.count(F.lit(1)).alias("n_series"))


def direct_forecast(sales: DataFrame, prices: DataFrame, rules: DataFrame, goods: DataFrame, stores: DataFrame,
                    cfg: RunConfig, promo_types: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecast for ``T..T+H-1`` per series and the validation metrics."""
    table, names = direct_feature_table(sales, prices, rules, goods, stores, cfg, promo_types)
    rows = horizon_rows(cut_lineage(table), cfg.horizon)
    scored = cut_lineage(fit_direct(rows, names, cfg.seed).score(rows.where("role != 'train'")).select(
        *SERIES, "role", F.date_add("anchor", F.col("horizon")).alias("date"), "prediction", "label", "weight"))
    metrics = direct_metrics(scored.where("role = 'validation'"), cfg.horizon)
    quantity = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(MAX_FORECAST))
    return scored.where("role = 'score'").select(*SERIES, "date", quantity.alias("pred_sale_qty")), metrics


def neural_forecast(sales: DataFrame, prices: DataFrame, rules: DataFrame, goods: DataFrame, stores: DataFrame,
                    cfg: RunConfig, promo_types: DataFrame | None = None) -> DataFrame:
    """Per-horizon feed-forward networks on standardized anchor features,
    scored at the validation anchor (log space)."""
    from shelfcast.operators.encoding import apply_standardizer, fit_standardizer
    from shelfcast.operators.neural import predict_network, train_network
    table, names = direct_feature_table(sales, prices, rules, goods, stores, cfg, promo_types)
    table = table.where(F.col("role") != "score").cache()
    stats = fit_standardizer(table.where(F.col("role") == "train"), names)
    z = table.select(*SERIES, "anchor", "role", "weight", "labels",
                     F.array(*apply_standardizer(table, stats)).alias("x")).cache()
    out = None
    for h in range(cfg.horizon):
        lab = F.element_at("labels", h + 1)
        part = z.select("*", lab.alias("label")).where(F.col("label").isNotNull())
        mean = part.where(F.col("role") == "train").agg(F.avg("label")).first()[0] or 0.0
        rows = part.select("x", (F.col("label") - F.lit(mean)).alias("y"),
                           F.col("weight").alias("w"),
                           (F.col("role") == "validation").alias("is_val"))
        shape, theta, _hist = train_network(rows, len(names), cfg.seed + h)
        val = z.where(F.col("role") == "validation")
        p = predict_network(val, shape, theta).select(
            *SERIES, F.date_add("anchor", h).alias("date"), F.lit(h).alias("horizon"),
            (F.col("prediction") + F.lit(mean)).alias("prediction"))
        out = p if out is None else out.unionByName(p)
    return out
