"""Data-parallel feed-forward regressor trained with parameter averaging.

Each epoch broadcasts the current weights and Adam's moments; every partition
reads its rows block by block, runs Adam over their mini-batches and returns its new state with
its row count and the validation loss of the incoming weights.  The states are
averaged by rows on the executors, so one small vector reaches the driver.
This is the parallel SGD of Zinkevich et al. (2010) with Adam as the local
optimiser.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a task holds at once.
BLOCK_ROWS = 20_000


@dataclass
class NetShape:
    n_in: int
    n_hidden: int = 32

    @property
    def size(self) -> int:
        return self.n_in * self.n_hidden + self.n_hidden + self.n_hidden + 1

    def unpack(self, theta: np.ndarray):
        i, h = self.n_in, self.n_hidden
        w1 = theta[: i * h].reshape(i, h)
        b1 = theta[i * h: i * h + h]
        w2 = theta[i * h + h: i * h + 2 * h]
        b2 = theta[-1]
        return w1, b1, w2, b2

    def init(self, seed: int) -> np.ndarray:
        rng = np.random.RandomState(seed)
        w1 = rng.normal(0, np.sqrt(2.0 / self.n_in), (self.n_in, self.n_hidden))
        w2 = rng.normal(0, np.sqrt(1.0 / self.n_hidden), self.n_hidden)
        return np.concatenate([w1.ravel(), np.zeros(self.n_hidden), w2, [0.0]])


def forward(shape: NetShape, theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = shape.unpack(theta)
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2


def _grad(shape, theta, x, y, w):
    w1, b1, w2, b2 = shape.unpack(theta)
    z = x @ w1 + b1
    a = np.maximum(z, 0)
    pred = a @ w2 + b2
    r = (pred - y) * w
    n = max(w.sum(), 1e-12)
    g_out = 2 * r / n
    gw2 = a.T @ g_out
    gb2 = g_out.sum()
    ga = np.outer(g_out, w2) * (z > 0)
    gw1 = x.T @ ga
    gb1 = ga.sum(axis=0)
    return np.concatenate([gw1.ravel(), gb1, gw2, [gb2]])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """``x, y, w, is_val`` of at most ``BLOCK_ROWS`` rows at a time, however the rows arrive."""
    held, size = [], 0
    for pdf in batches:
        while len(pdf):
            part, pdf = pdf.iloc[:BLOCK_ROWS - size], pdf.iloc[BLOCK_ROWS - size:]
            held.append(part)
            size += len(part)
            if size == BLOCK_ROWS:
                yield _arrays(held)
                held, size = [], 0
    if held:
        yield _arrays(held)


def _arrays(parts: list[pd.DataFrame]) -> tuple[np.ndarray, ...]:
    rows = pd.concat(parts)
    return (np.vstack(rows["x"].to_numpy()), rows["y"].to_numpy(dtype=float), rows["w"].to_numpy(dtype=float),
            rows["is_val"].to_numpy(dtype=bool))


def _local_epoch(shape, state, steps, x, y, w, lr, batch, seed):
    """One pass over a block of rows; ``state`` stacks weights and both moments."""
    theta, m, v = state
    b1, b2, eps = 0.9, 0.999, 1e-8
    order = np.random.RandomState(seed).permutation(len(x))
    for s in range(0, len(x), batch):
        idx = order[s:s + batch]
        g = _grad(shape, theta, x[idx], y[idx], w[idx])
        steps += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        theta = theta - lr * (m / (1 - b1 ** steps)) / (np.sqrt(v / (1 - b2 ** steps)) + eps)
    return np.stack([theta, m, v]), steps


def train_network(rows: DataFrame, n_in: int, seed: int, epochs: int = 2000, lr: float = 1e-3,
                  batch: int = 256, patience: int = 10, plateau: int = 7,
                  n_hidden: int = 32) -> tuple[NetShape, np.ndarray, list]:
    """``rows``: (x array<double>, y double, w double, is_val boolean).

    Early stopping with ``patience`` epochs on the validation loss; the rate is
    cut by 10 after ``plateau`` flat epochs.  Returns the weights with the best
    loss.  Equal rows become one with their summed weight, so that frequent ones, such as series
    without sales, don't fill one partition.  Rows are dealt out and sorted by their values, so
    the result does not depend on the order or the batches in which they arrive.
    """
    shape = NetShape(n_in, n_hidden)
    theta = shape.init(seed)
    state, steps = np.stack([theta, np.zeros_like(theta), np.zeros_like(theta)]), 0
    spark = rows.sparkSession
    parts = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    best, best_loss, since, flat, history = theta, float("inf"), 0, 0, []
    data = (rows.groupBy("x", "y", "is_val").agg(F.sum("w").alias("w"))
            .select("x", "y", "w", "is_val", F.xxhash64("x", "y", "is_val").alias("key"))
            .repartition(parts, "key").sortWithinPartitions("key").cache())
    for epoch in range(epochs + 1):  # the last pass only scores what the one before it learnt
        sent = spark.sparkContext.broadcast((state, steps, lr, epoch))

        def run(batches):
            start, done, rate, ep = sent.value
            state, loss, val_weight, n = start, 0.0, 0.0, 0
            for x, y, w, val in _blocks(batches):
                loss += float((((forward(shape, start[0], x[val]) - y[val]) ** 2) * w[val]).sum())
                val_weight += w[val].sum()
                state, done = _local_epoch(shape, state, done, x[~val], y[~val], w[~val], rate, batch, seed + ep + n)
                n += int((~val).sum())
            sums = np.concatenate([(state * n).ravel(), [n, done * n, loss, val_weight]])
            yield pd.DataFrame({"at": np.arange(len(sums)), "value": sums})
        summed = (data.select("x", "y", "w", "is_val").mapInPandas(run, "at int, value double")
                  .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy())
        sent.unpersist()
        if not len(summed):
            break
        n_total, n_steps, loss, weight = summed[-4:]
        val_loss = loss / weight if weight else float("nan")
        history.append((epoch, val_loss))
        if val_loss < best_loss - 1e-9 or not weight:
            best_loss, since, flat = val_loss, 0, 0
            best = state[0]
        else:
            since += 1
            flat += 1
            if flat >= plateau:
                lr, flat = lr * 0.1, 0
            if since >= patience:
                break
        if n_total:
            state, steps = (summed[:-4] / n_total).reshape(3, -1), round(n_steps / n_total)
    data.unpersist()
    return shape, best, history


def predict_network(df: DataFrame, shape: NetShape, theta: np.ndarray, x_col: str = "x"
                    ) -> DataFrame:
    """Score with a pandas UDF (Arrow batches); weights ship in the closure."""
    @F.pandas_udf(T.DoubleType())
    def score(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(forward(shape, theta, np.vstack(xs.to_numpy())))
    return df.select("*", score(F.col(x_col)).alias("prediction"))
