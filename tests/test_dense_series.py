"""Dense daily series and what is computed from them, in Spark alone."""

import datetime as dt
import math

import pytest

from shelfcast.config import RunConfig
from shelfcast.operators.gaps import classify_gaps, gap_summary
from shelfcast.operators.panel import dense_series

CFG = RunConfig(run_date=dt.date(2024, 3, 11), history_days=7)
COLUMNS = "date date, storeid string, goodsid long, sale_qty double"


def day(n):
    return dt.date(2024, 3, n)


@pytest.fixture(scope="module")
def sales(spark):
    """Monday 4 to Sunday 10 March; one quantity is null, one key comes twice."""
    rows = [(day(4), "A", 1, 2.0), (day(7), "A", 1, None), (day(8), "A", 1, 3.0),
            (day(6), None, 2, 5.0), (day(6), None, 2, 5.0), (day(11), "A", 1, 9.0)]
    return spark.createDataFrame(rows, COLUMNS)


def in_spark_alone(rows):
    """The rows, after a look at the plan: arrays of whole series would go through Python."""
    found = rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    return found


def test_every_day_of_every_series(sales):
    got = {(r.storeid, r.date.day): (r.sale_qty, r.observed) for r in in_spark_alone(dense_series(sales, CFG))}
    want = {(s, n): (0.0, False) for s in ("A", None) for n in range(4, 11)}
    assert got == want | {("A", 4): (2.0, True), ("A", 7): (0.0, True), ("A", 8): (3.0, True), (None, 6): (5.0, True)}
    assert dense_series(sales, CFG).count() == 14


def test_gaps_are_classified_row_by_row(sales):
    got = {(r.storeid, r.date.day): (r.run_length, r.gap_class) for r in in_spark_alone(classify_gaps(dense_series(sales, CFG)))}
    assert got == {("A", n): (3, "Outburst_3") for n in (5, 6, 7)} | {(None, n): (2, "Outburst_2") for n in (4, 5)} | {
        ("A", n): (2, "Outburst_2") for n in (9, 10)} | {(None, n): (4, "Outburst_long") for n in (7, 8, 9, 10)}


def test_gap_summary_counts_row_by_row(sales):
    got = {r.storeid: tuple(r)[2:] for r in in_spark_alone(gap_summary(dense_series(sales, CFG)))}
    assert got == {"A": (7, 4, 5, 3), None: (7, 6, 6, 4)}
