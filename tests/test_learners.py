"""Search, ranks and the network trainer on small inputs with known answers."""

import numpy as np
import pandas as pd

from shelfcast.functions.joins import global_rank
from shelfcast.operators import neural
from shelfcast.operators.neural import forward, train_network


def test_global_rank_counts_over_all_ranges(spark):
    values = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as value").repartition(6)
    got = {r.value: r["rank"] for r in global_rank(values, ["value"], "rank").collect()}
    assert got == {v: i for i, v in enumerate(sorted(got))} and len(got) == 5000


def test_network_learns_and_ignores_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(neural, "BLOCK_ROWS", 500)  # several partitions, some of more than a block
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 3))
    y = np.abs(x[:, 0]) - 0.5 * x[:, 1]
    rows = spark.createDataFrame(
        [(v.tolist(), float(t), 1.0, i % 5 == 0) for i, (v, t) in enumerate(zip(x, y))],
        "x array<double>, y double, w double, is_val boolean")
    found, before = [], spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for size in ("50", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        shape, theta, history = train_network(rows, 3, seed=1, epochs=25, lr=0.01, batch=64)
        found.append(theta)
        loss = np.mean((forward(shape, theta, x[::5]) - y[::5]) ** 2)
        assert loss < 0.1 * y.var()
        assert np.isclose(loss, min(h[1] for h in history), rtol=1e-6)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert np.allclose(*found)


def test_rows_arrive_in_blocks_of_bounded_size(monkeypatch):
    monkeypatch.setattr(neural, "BLOCK_ROWS", 7)
    rows = pd.DataFrame({"x": [[float(i)] for i in range(50)], "y": 0.0, "w": 1.0, "is_val": False})
    for size in (1, 7, 20, 50):
        blocks = list(neural._blocks(rows.iloc[i:i + size] for i in range(0, 50, size)))
        assert [len(x) for x, *_ in blocks] == [7] * 7 + [1]
        assert np.concatenate([x for x, *_ in blocks]).ravel().tolist() == list(range(50))
