"""All statistics of the window bank side by side: one row per entity and anchor.

The long forms in ``windows`` define each statistic.  Here an Arrow-batched kernel computes
them as columns over the bank's own partitions, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfcast.operators.windows import DECAY, LOOKBACK, RECENCY_SIZES, WINDOW_SIZES, BankFrame, horizon_slices


def _ends(on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a row has a true value, and the places of its first and last one from 1."""
    on = np.pad(on, ((0, 0), (0, 1)))
    return on.any(axis=1), on.argmax(axis=1) + 1, on.shape[1] - on[:, ::-1].argmax(axis=1)


def _recency(name: str, values: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    for n in RECENCY_SIZES:
        on = values[:, :n] > 0
        some, newest, oldest = _ends(on)
        yield f"{name}_days_{n}", on.sum(axis=1)
        yield f"{name}_last_{n}", np.where(some, newest, n)
        yield f"{name}_first_{n}", np.where(some, oldest, 0)


def target_columns(y: np.ndarray, horizon: int) -> Iterator[tuple[str, np.ndarray]]:
    """Statistics of the target alone; ``y`` has the days before the anchor, the newest first."""
    for n in WINDOW_SIZES:
        for shift, tag in ((0, ""), (7, "_week_ago")):
            part = y[:, shift: shift + n]
            yield f"mean_{n}{tag}", part.mean(axis=1)
            if n > 1:
                yield f"median_{n}{tag}", np.median(part, axis=1)
                yield f"min_{n}{tag}", part.min(axis=1)
                yield f"max_{n}{tag}", part.max(axis=1)
                yield f"std_{n}{tag}", part.std(axis=1, ddof=1)
                yield f"mean_diff_{n}{tag}", (part[:, 0] - part[:, -1]) / (n - 1)
                yield f"decayed_{n}{tag}", part @ DECAY ** np.arange(n)
    yield from _recency("y", y)
    for ahead in range(7):
        for weeks in (4, 10):
            yield f"weekday_{ahead}_mean_{weeks}", y[:, 6 - ahead: 7 * weeks: 7].mean(axis=1)
    for k in range(1, horizon):
        yield f"lag_{k}", y[:, k - 1]


def covariate_columns(y: np.ndarray, past: np.ndarray, ahead: np.ndarray, around: np.ndarray,
                      horizon: int) -> Iterator[tuple[str, np.ndarray]]:
    """Statistics that need the covariate: of itself, and of the target on days with and without it."""
    for n in WINDOW_SIZES:
        for name, on in (("on", past[:, :n] > 0), ("off", past[:, :n] <= 0)):
            part, days = np.where(on, y[:, :n], 0.0), on.sum(axis=1)
            yield f"{name}_mean_{n}", np.where(days > 0, part.sum(axis=1) / np.maximum(days, 1), np.nan)
            yield f"{name}_decayed_{n}", part @ DECAY ** np.arange(n)
    yield from _recency("c", past)
    for n in (20, 30, 60):
        yield f"past_{n}", past[:, :n].sum(axis=1)
    for name, n in zip("abc", horizon_slices(horizon)):
        yield f"next_{name}", ahead[:, :max(n, 0)].sum(axis=1)
    on = ahead[:, : horizon - 1] > 0
    some, first, last = _ends(on)
    yield "ahead_days", on.sum(axis=1)
    yield "ahead_first", np.where(some, horizon - first, 0)
    yield "ahead_last", np.where(some, horizon - last, horizon - 1)
    for i, day in enumerate(range(-horizon, horizon)):
        yield f"c_at_{day}".replace("-", "minus_"), around[:, i]


def wide_bank(bank: BankFrame, prefix: str = "", target: bool = True, covariate: bool = True,
              log: bool = True) -> DataFrame:
    """The bank's keys and ``anchor``, a column for each statistic, its name after ``prefix``, and
    with ``target`` also the ``labels``.  ``log`` takes ``ln(1 + y)`` of positive values and 0
    of others first, as suits sales."""
    keys, horizon = [*bank.keys, "anchor"], bank.horizon

    def matrix(arrays: pd.Series) -> np.ndarray:
        return np.array([np.asarray(a, dtype=float) for a in arrays])

    def scaled(values: np.ndarray) -> np.ndarray:
        return np.log1p(np.maximum(values, 0.0)) if log else values

    def columns(y, past, ahead, around) -> dict[str, np.ndarray]:
        found = dict(target_columns(y, horizon)) if target else {}
        if covariate:
            found |= covariate_columns(y, past, ahead, around, horizon)
        return {prefix + name: values.astype(float) for name, values in found.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                found = columns(scaled(matrix(rows["W"])), *(matrix(rows[c]) for c in ("CW", "CF", "CO")))
                out = pd.concat([rows[keys], pd.DataFrame(found, index=rows.index)], axis=1)
                if target:
                    out[f"{prefix}labels"] = list(scaled(matrix(rows["LAB"])))
                yield out

    names = columns(*(np.zeros((1, n)) for n in (LOOKBACK, LOOKBACK, horizon, 2 * horizon)))
    schema = T.StructType([bank.df.schema[k] for k in keys] + [T.StructField(n, T.DoubleType()) for n in names])
    if target:
        schema = schema.add(f"{prefix}labels", T.ArrayType(T.DoubleType()))
    return bank.df.select(*keys, "W", "CW", "CF", "CO", "LAB").mapInPandas(run, schema)
