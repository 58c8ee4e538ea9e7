"""Stock, season groups and launch forecasts on made-up sales."""

import datetime as dt
import random

import numpy as np
import pytest
from shelfcast.operators.stock import stock_ledger

DAY = dt.date(2024, 1, 1)
LOTS = "date date, storeid string, goodsid bigint, purchase_qty double"
SALES = "date date, storeid string, goodsid bigint, sale_qty double"
SHELF = "date date, goodsid bigint, keepdays int"


def day(n):
    return DAY + dt.timedelta(days=n)


def ledger(spark, lots, sales, shelf):
    out = stock_ledger(spark.createDataFrame(lots, LOTS), spark.createDataFrame(sales, SALES),
                       spark.createDataFrame(shelf, SHELF))
    return {(r.storeid, r.goodsid, r.date): (r.received, r.sold, r.spoiled, r.on_hand) for r in out.collect()}


def test_oldest_deliveries_are_sold_first_and_spoil(spark):
    lots = [(day(0), "K1", 1, 5.0), (day(1), "K1", 1, 4.0), (day(0), "K1", 2, 3.0), (day(0), "K1", 3, None)]
    sales = [(day(0), "K1", 1, 3.0), (day(1), "K1", 1, 4.0), (day(1), "K1", 2, -1.0), (day(2), "K2", 1, 9.0)]
    got = ledger(spark, lots, sales, [(DAY, 1, 2), (DAY, 1, 3), (DAY, 2, None)])
    assert got == {("K1", 1, day(0)): (5.0, 5.0, 0.0, 0.0), ("K1", 1, day(1)): (4.0, 2.0, 2.0, 0.0),
                   ("K1", 2, day(0)): (3.0, 0.0, 0.0, 3.0)}


def test_ledger_equals_selling_piece_by_piece(spark):
    rng = random.Random(3)
    lots = [(day(d), "K1", g, float(rng.randint(1, 6))) for g in range(6) for d in range(40) if rng.random() < 0.4]
    sales = [(day(d), "K1", g, float(rng.randint(-1, 5))) for g in range(6) for d in range(40) if rng.random() < 0.7]
    keeps = {g: k for g, k in enumerate([0, 1, 2, 5, 30, None])}
    last = max(s[0] for s in sales)
    want = {}
    for g, keep in keeps.items():
        pieces = [[d, False] for d, _, good, n in sorted(lots) if good == g for _ in range(int(n))]
        until = {p[0]: p[0] + dt.timedelta(days=max(keep, 1) - 1) if keep is not None else dt.date.max for p in pieces}
        for d, _, good, n in sorted(sales):
            for _ in range(int(n) if good == g and n > 0 else 0):
                piece = next((p for p in pieces if not p[1] and p[0] <= d <= until[p[0]]), None)
                if piece:
                    piece[1] = True
        for d in until:
            mine = [p[1] for p in pieces if p[0] == d]
            rest = float(mine.count(False))
            spoiled = until[d] <= last
            want["K1", g, d] = (float(len(mine)), float(sum(mine)), rest * spoiled, rest * (not spoiled))
    assert ledger(spark, lots, sales, [(DAY, g, k) for g, k in keeps.items()]) == want
