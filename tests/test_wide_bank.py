"""The wide window bank against the long forms of its statistics."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import windows as W
from shelfcast.operators.wide_bank import wide_bank


@pytest.fixture(scope="module")
def bank(spark):
    """Invented histories: ordinary, without sales, and without promotion."""
    rng = random.Random(4)
    days = lambda n, share: [float(rng.randint(1, 9)) if rng.random() < share else 0.0 for _ in range(n)]
    rows = [("K1", g, dt.date(2024, 12, 2), days(70, y), days(70, c), days(3, c), days(6, c), [1.0, 0.0, None])
            for g, (y, c) in enumerate([(0.7, 0.4), (0.0, 0.4), (0.7, 0.0), (0.05, 0.05)])]
    df = spark.createDataFrame(rows, "storeid string, goodsid long, anchor date, W array<double>, CW array<double>, "
                                     "CF array<double>, CO array<double>, LAB array<double>")
    return W.BankFrame(df, ("storeid", "goodsid"), 3)


def _same(a, b):
    return a == b if a is None or b is None else a == pytest.approx(b)


def test_columns_equal_the_long_forms(bank):
    wide = {r.goodsid: r for r in wide_bank(bank, "x_", log=False).collect()}
    long = [(W.rolling_stats(bank), lambda r: f"{{}}_{r.window}{'_week_ago' if r['shift'] else ''}",
             {"mean": "mean", "median": "median", "min": "min", "max": "max", "std": "std",
              "mean_diff": "mean_diff", "decayed_sum": "decayed"}),
            (W.promo_split_stats(bank), lambda r: f"{{}}_{r.window}",
             {"promo_mean": "on_mean", "promo_decayed": "on_decayed", "other_mean": "off_mean",
              "other_decayed": "off_decayed"}),
            (W.activity_recency(bank), lambda r: f"{r.variable}_{{}}_{r.window}",
             {"count": "days", "last": "last", "first": "first"}),
            (W.covariate_sums(bank), lambda r: "{}",
             {c: c for c in ("past_20", "past_30", "past_60", "next_a", "next_b", "next_c")}),
            (W.upcoming_activity(bank), lambda r: "ahead_{}", {"count": "days", "first": "first", "last": "last"}),
            (W.weekday_means(bank), lambda r: f"weekday_{r.offset}_{{}}", {"mean_4": "mean_4", "mean_20": "mean_10"})]
    for frame, name, columns in long:
        for r in frame.collect():
            for old, new in columns.items():
                column = "x_" + name(r).format(new)
                if column in wide[r.goodsid]:
                    assert _same(wide[r.goodsid][column], r[old]), (column, r)
                else:
                    assert r.window == 1
    assert wide[0].x_labels == [1.0, 0.0, None]


def test_sales_are_taken_as_logs(bank):
    row = wide_bank(bank, covariate=False).where("goodsid = 0").first()
    want = bank.df.where("goodsid = 0").select(F.log1p(F.element_at("W", 1))).first()[0]
    assert row.mean_1 == pytest.approx(want) and "past_20" not in row
