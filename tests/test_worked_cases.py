"""Small hand-computed cases for the operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.config import RunConfig
from shelfcast.functions.columns import aqi_level, comfort_index
from shelfcast.functions.describe import describe_long
from shelfcast.operators import windows as W
from shelfcast.operators.gaps import classify_gaps, impute_sales
from shelfcast.operators.panel import future_price_grid, latest_price, price_schedule

D = dt.date
PANEL_SCHEMA = ("date date, storeid string, goodsid bigint, sale_qty double, "
                "discount_degree double, price double, cost double, purchase_qty double")


def panel_rows(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_segment_lags_follow_the_segment_spine(spark):
    days = [(D(2024, 11, 28), 1.0), (D(2024, 11, 29), 2.0), (D(2024, 11, 30), 9.0),
            (D(2024, 12, 1), 8.0), (D(2024, 12, 2), 3.0)]
    panel = panel_rows(spark, [(d, "K1", 1, q, 0.0, 1.0, 0.0, 0.0) for d, q in days])
    cfg = RunConfig(run_date=D(2024, 12, 3), workday_lags=2, weekend_lags=2)
    out = {(r["date"], r["lag"]): r["sale_qty"]
           for r in W.segment_lags(panel, cfg).collect()}
    assert out[(D(2024, 12, 2), 0)] == 2.0
    assert out[(D(2024, 12, 2), 1)] == 1.0
    assert (D(2024, 11, 29), 0) not in out


def _bank(spark, y_oldest_first, c_oldest_first=None):
    n = len(y_oldest_first)
    w = list(reversed(y_oldest_first)) + [0.0] * (W.LOOKBACK - n)
    c = list(reversed(c_oldest_first or [0.0] * n)) + [0.0] * (W.LOOKBACK - n)
    df = spark.createDataFrame(
        [("K1", 1, D(2024, 12, 16), w, c, [0.0] * 3, [0.0] * 6, [None] * 3)],
        "storeid string, goodsid bigint, anchor date, W array<double>, CW array<double>, "
        "CF array<double>, CO array<double>, LAB array<double>")
    return W.BankFrame(df, ("storeid", "goodsid"), 3)


def test_rolling_stats_and_decayed_sum(spark):
    r = W.rolling_stats(_bank(spark, [1.0, 0.0, 4.0]), sizes=(3,), shifts=(0,)).first()
    assert r["mean"] == pytest.approx(1.666667, abs=1e-6)
    assert r["median"] == 1.0
    assert r["std"] == pytest.approx(2.081666, abs=1e-6)
    assert r["mean_diff"] == pytest.approx(1.5)
    assert r["decayed_sum"] == pytest.approx(4.81)


def test_promo_split_stats(spark):
    r = W.promo_split_stats(_bank(spark, [1.0, 0.0, 4.0], [1.0, 0.0, 0.0]), sizes=(3,)).first()
    assert (r["promo_mean"], r["promo_decayed"]) == (pytest.approx(1.0), pytest.approx(0.81))
    assert (r["other_mean"], r["other_decayed"]) == (pytest.approx(2.0), pytest.approx(4.0))


def test_activity_recency(spark):
    rows = W.activity_recency(_bank(spark, [0.0, 5.0, 0.0, 2.0, 0.0]), sizes=(5,)).collect()
    y = [r for r in rows if r["variable"] == "y"][0]
    c = [r for r in rows if r["variable"] == "c"][0]
    assert (y["count"], y["last"], y["first"]) == (2, 2, 4)
    assert (c["count"], c["last"], c["first"]) == (0, 5, 0)


def test_promotion_curve_is_poisson(spark):
    rules = spark.createDataFrame(
        [(1, "K1", 1, D(2024, 1, 1), D(2024, 1, 3), 2.0)],
        "promo_id bigint, storeid string, goodsid bigint, start_date date, end_date date, "
        "effect_est double")
    got = [r["effect"] for r in W.promotion_curve(rules).orderBy("k").collect()]
    assert got == pytest.approx([0.135335, 0.270671, 0.270671, 0.180447], abs=1e-6)


RULE_SCHEMA = ("promo_id bigint, storeid string, goodsid bigint, start_date date, "
               "end_date date, price_ordinary double, price_custom double, price_ok boolean, "
               "rule_name string")


def test_price_schedule_expands_ranges(spark):
    from shelfcast.sources.ingest import promo_ingest
    raw = spark.createDataFrame(
        [(1, "K1", 1, "2001-10-01_2001-10-03", None, None, None, "3980@3500", "r"),
         (2, "K1", 2, "2001-10-03_2001-10-01", None, None, None, "3980@3500", "r")],
        "promo_id bigint, storeid string, goodsid bigint, date_range string, "
        "campaign_type_en string, campaign_nm_en string, effect_est double, price_str string, "
        "rule_name string")
    rows = price_schedule(promo_ingest(raw).clean).collect()
    assert len(rows) == 3
    assert {(r["price_ordinary"], r["price_custom"]) for r in rows} == {(3.98, 3.5)}


def test_latest_price_and_future_grid(spark):
    cfg = RunConfig(run_date=D(2024, 12, 16))
    prices = spark.createDataFrame(
        [(D(2024, 12, 1), "K1", 1, 0.0, 2.0), (D(2024, 12, 5), "K1", 1, 0.0, 4.0)],
        "date date, storeid string, goodsid bigint, discount_degree double, price double")
    assert latest_price(prices, cfg).first()["price"] == 3.0
    rules = spark.createDataFrame([(1, "K1", 1, D(2024, 12, 17), D(2024, 12, 17), 6.0, 5.0,
                                    True, "r")], RULE_SCHEMA)
    plan = spark.createDataFrame([], "date date, storeid string, goodsid bigint, cost double, "
                                     "purchase_qty double, date_cur date")
    grid = future_price_grid(prices, plan, rules, cfg).orderBy("date").collect()
    assert [r["price"] for r in grid] == [3.0, 5.0, 3.0]


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, -1.0), (1, 2.0), (1, 3.0), (1, 4.0)], "g int, x double")
    r = describe_long(df, ["g"], {"x": F.abs("x")}).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)


def test_aqi_levels_and_comfort_index(spark):
    df = spark.createDataFrame([(-1.0,), (50.0,), (50.1,), (300.0,), (301.0,)], "aqi double")
    assert [r[0] for r in df.select(aqi_level("aqi")).collect()] == [None, "I", "II", "IV", "V"]
    w = spark.createDataFrame([(20.0, 50.0, 2.0), (45.0, 50.0, 2.0)],
                              "tem double, rhu double, windspeed double")
    got = [r[0] for r in w.select(comfort_index()).collect()]
    assert got[0] == pytest.approx(28.3692, abs=1e-4) and got[1] is None


def test_gap_classes_follow_run_length(spark):
    start = D(2024, 1, 1)
    pattern = [1] + [0] * 1 + [1] + [0] * 3 + [1] + [0] * 7 + [1] + [0] * 8 + [1] + [0] * 30 + [1]
    rows = [("K1", 1, start + dt.timedelta(days=i), float(v), v > 0)
            for i, v in enumerate(pattern)]
    dense = spark.createDataFrame(rows, "storeid string, goodsid bigint, date date, "
                                        "sale_qty double, observed boolean")
    got = {r["run_length"]: r["gap_class"] for r in classify_gaps(dense).collect()}
    assert got == {1: "Outburst_1", 3: "Outburst_3", 7: "Outburst_long", 8: "cold_start",
                   30: "not_on_saling"}


def test_impute_sales_patch_wins_unless_insert_only(spark):
    panel = panel_rows(spark, [(D(2024, 12, 13), "K1", 1, 2.0, 0.0, 1.0, 0.0, 0.0),
                               (D(2024, 12, 14), "K1", 1, 0.0, 0.0, 1.0, 0.0, 0.0),
                               (D(2024, 12, 15), "K1", 1, 4.0, 0.0, 1.0, 0.0, 0.0)])
    gaps = spark.createDataFrame([(D(2024, 12, 14), "K1", 1, "sale_qty", "past")],
                                 "date date, storeid string, goodsid bigint, measure string, "
                                 "period string")
    got = [r["sale_qty"] for r in impute_sales(panel, gaps).orderBy("date").collect()]
    assert got == [2.0, 3.0, 4.0]
    same = [r["sale_qty"] for r in impute_sales(panel, gaps, insert_only=True)
            .orderBy("date").collect()]
    assert same == [2.0, 0.0, 4.0]


def test_nwrmsle_formula(spark):
    from shelfcast.plans.direct import direct_metrics
    rows = [("K1", 1, 1.0, 0.0, 1.25), ("K1", 1, 0.0, 0.0, 1.25),
            ("K2", 2, 0.0, 0.0, 1.0), ("K2", 2, 2.0, 0.0, 1.0)]
    pred = spark.createDataFrame(rows, "storeid string, goodsid bigint, prediction double, "
                                       "label double, weight double")
    r = direct_metrics(pred, 2).first()
    assert r["mse"] == pytest.approx(1.25)
    assert r["nwrmsle"] == pytest.approx(1.080123, abs=1e-6)
    assert math.isclose(r["n_series"], 2)


def test_csv_round_trip_keeps_declared_types(spark, tmp_path):
    import datetime as dt
    from shelfcast.sources.tables import SCHEMAS, conform, read_csv_table, write_csv
    rows = [(dt.date(2024, 1, 2), "K01007", 5, 1.5, dt.datetime(2024, 1, 3, 2)),
            (dt.date(2024, 1, 2), " k01007", None, None, dt.datetime(2024, 1, 9, 3))]
    df = spark.createDataFrame(rows, SCHEMAS["sale_daily"])
    write_csv(df, str(tmp_path / "sale"))
    back = read_csv_table(spark, str(tmp_path / "sale"), "sale_daily")
    assert back.schema == SCHEMAS["sale_daily"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    loose = df.select(*[F.col(c).cast("string") for c in df.columns])
    assert conform(loose, "sale_daily").schema == SCHEMAS["sale_daily"]


def test_anchor_features_match_direct_formulas(spark):
    import numpy as np
    from shelfcast.plans.direct import MEAN_SIZES, anchor_features
    rng = np.random.RandomState(5)
    rows = []
    for g in range(1, 7):
        w = [float(x) for x in rng.choice([0.0, 0.0, 1.0, 2.5, 7.0, -1.0], W.LOOKBACK)]
        cw = [float(x) for x in rng.choice([0.0, 1.0], W.LOOKBACK)]
        cf = [1.0, 0.0] if g % 2 else [1.0, 0.0, 1.0]     # a short array pads with 0
        lab = [3.0, None, 0.0] if g % 3 else None
        rows.append(("K1", g, D(2024, 12, 16), w, cw, cf, [0.0] * 6, lab))
    df = spark.createDataFrame(rows, "storeid string, goodsid bigint, anchor date, "
                                     "W array<double>, CW array<double>, CF array<double>, "
                                     "CO array<double>, LAB array<double>")
    out, names = anchor_features(W.BankFrame(df, ("storeid", "goodsid"), 3), "s_")
    got = {r["goodsid"]: r for r in out.collect()}
    for _, g, _, w, cw, cf, _, lab in rows:
        r = got[g]
        lw = [math.log1p(max(x, 0.0)) for x in w]
        for n in MEAN_SIZES:
            assert r[f"s_mean_{n}"] == pytest.approx(sum(lw[:n]) / n)
            assert r[f"s_decayed_{n}"] == pytest.approx(sum(x * 0.9 ** i
                                                            for i, x in enumerate(lw[:n])))
            assert r[f"s_max_{n}"] == pytest.approx(max(lw[:n]))
            assert r[f"s_days_{n}"] == sum(1 for x in w[:n] if x > 0)
        for o in range(7):
            for k in (4, 10):
                want = sum(lw[7 * j - o - 1] for j in range(1, k + 1)) / k
                assert r[f"s_wd{o}_mean_{k}"] == pytest.approx(want)
        assert r["s_promo_14"] == sum(cw[:14]) and r["s_promo_60"] == sum(cw[:60])
        assert [r[f"s_promo_next{h}"] for h in (1, 2, 3)] == (cf + [0.0])[:3]
        want_lab = None if lab is None else [None if x is None else math.log1p(max(x, 0.0))
                                             for x in lab]
        assert r["labels"] == (want_lab if lab is not None else [None, None, None])
    assert names == [c for c in out.columns if c.startswith("s_")]
