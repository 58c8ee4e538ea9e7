"""Time split, encoders and scalers fitted on training rows only.

Fitted statistics (means, deviations) are a handful of scalars and are turned
into literals; dictionaries are small dimension tables joined back with the
join strategy chosen by adaptive execution from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.functions.joins import global_rank, lookup
from shelfcast.functions.columns import segment_of
from shelfcast.operators.panel import KEY

UNSEEN = "<unseen>"
SCALED_MEASURES = ["sale_qty", "price", "discount_degree", "cost", "purchase_qty"]


def lookback_limits(cfg: RunConfig) -> dict[str, int]:
    """Days of history per segment so both keep about as many dates."""
    n = cfg.train_days
    return {"workday": round(2 * n / 7), "weekend": round(5 * n / 7)}


def time_split(panel: DataFrame, cfg: RunConfig) -> DataFrame:
    """Role 'train' or 'validation' per panel key, with disjoint periods."""
    lim = lookback_limits(cfg)
    seg = segment_of("date")
    start = (F.when(seg == "workday", F.lit(cfg.day(-lim["workday"])))
             .otherwise(F.lit(cfg.day(-lim["weekend"]))))
    role = (F.when(F.col("date") >= F.lit(cfg.day(-cfg.valid_days)), F.lit("validation"))
            .otherwise(F.lit("train")))
    return (panel.select(*KEY, seg.alias("segment"))
            .where(F.col("date") >= start)
            .select(*KEY, "segment", role.alias("role")))


def rank_codes(df: DataFrame, column: str) -> DataFrame:
    """0-based rank of each distinct non-null value of ``column`` (code-point order)."""
    vals = df.where(F.col(column).isNotNull()).select(column).distinct()
    return global_rank(vals, [column], f"{column}_code")


def label_encode(goods: DataFrame, columns=("spname", "unitname", "dept_name")) -> DataFrame:
    out = goods.select("goodsid", *columns)
    for c in columns:
        out = out.join(rank_codes(goods, c), c, "left")
    return out.select("goodsid", *[f"{c}_code" for c in columns])


def fit_standardizer(rows: DataFrame, measures=SCALED_MEASURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each measure (nulls as 0) over ``rows``."""
    aggs = []
    for m in measures:
        x = F.coalesce(F.col(m), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{m}_mean"), F.stddev_pop(x).alias(f"{m}_std")]
    r = rows.agg(*aggs).first()
    return {m: (float(r[f"{m}_mean"] or 0.0), float(r[f"{m}_std"] or 0.0)) for m in measures}


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float, float]]) -> list:
    cols = []
    for m, (mu, sd) in stats.items():
        x = F.coalesce(F.col(m), F.lit(0.0))
        z = (x - F.lit(mu)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(z.alias(f"{m}_z"))
    return cols


def standardize(split: DataFrame, panel: DataFrame) -> DataFrame:
    """z-scores of panel measures with statistics of the training rows only."""
    j = split.join(panel, KEY, "inner")
    stats = fit_standardizer(j.where(F.col("role") == "train"))
    return j.select(*KEY, "role", *apply_standardizer(j, stats))


CATEGORICAL_FIELDS = ("storeid", "day_type", "aqi_level", "unitname")
NUMERIC_FIELDS = ("price", "discount_degree", "tem")


def encoding_rows(split: DataFrame, panel: DataFrame, conditions: DataFrame,
                  goods: DataFrame) -> DataFrame:
    """Time-split keys with the fields the dictionary encodes."""
    c = conditions.select("storeid", "date", "day_type", "aqi_level", "tem")
    g = goods.select("goodsid", "unitname")
    return (split.join(panel.select(*KEY, "price", "discount_degree"), KEY, "inner")
            .join(c, ["storeid", "date"], "left").join(g, "goodsid", "left"))


def feature_dictionary(train_rows: DataFrame, categorical=CATEGORICAL_FIELDS,
                       numeric=NUMERIC_FIELDS) -> DataFrame:
    """One index per numeric field and per seen categorical value, plus an
    unseen index per categorical field; fields in name order, no holes."""
    fields = sorted(list(categorical) + list(numeric))
    order = {f: i for i, f in enumerate(fields)}
    seen = (train_rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"), F.lit(0).alias("tail"))
        for f in categorical]))).where("value is not null").distinct())
    fixed = train_rows.sparkSession.createDataFrame(
        [(f, UNSEEN, 1) for f in categorical] + [(f, None, 0) for f in numeric],
        "field string, value string, tail int")
    place = F.element_at(F.create_map(*[x for f in fields for x in (F.lit(f), F.lit(order[f]))]),
                         F.col("field"))
    entries = seen.unionByName(fixed).withColumn("place", place)
    return global_rank(entries, ["place", "tail", "value"], "index").select("field", "value", "index")


def index_value_encode(rows: DataFrame, dictionary: DataFrame, categorical=CATEGORICAL_FIELDS,
                       numeric=NUMERIC_FIELDS) -> DataFrame:
    """Parallel arrays of feature indexes and values per row, fields in name order.

    Seen categorical values are looked up in the dictionary; the one index
    per numeric field and the unseen index per categorical field are read
    once (one small row per field) and used as literals.
    """
    fields = sorted(list(categorical) + list(numeric))
    fixed = {r["field"]: r["index"] for r in dictionary.where(
        F.col("value").isNull() | (F.col("value") == UNSEEN)).select("field", "index").collect()}
    out = rows
    for f in categorical:
        seen = dictionary.where((F.col("field") == f) & (F.col("value") != UNSEEN)).select(
            F.col("value").alias(f"_v_{f}"), F.col("index").alias(f"_i_{f}"))
        out = lookup(out.withColumn(f"_v_{f}", F.col(f).cast("string")), seen, f"_v_{f}")
    idx, val = [], []
    for f in fields:
        if f in categorical:
            idx.append(F.coalesce(F.col(f"_i_{f}"), F.lit(fixed[f])))
            val.append(F.lit(1.0))
        else:
            idx.append(F.lit(fixed[f]))
            val.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)))
    return out.select(*KEY, F.array(*idx).alias("feat_index"), F.array(*val).alias("feat_value"))
