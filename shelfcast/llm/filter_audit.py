"""What each filter of a cleaning chain removes, for every order in which the chain can run."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import whole_text, words
from shelfcast.session import cut_lineage

#: A filter removes the documents for which its condition on ``text_measures`` is true.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_upper > 2 * n_chars",
    "D": "has_symbol",
}

#: The filter that removes a document whose text an earlier one has.
COPIES = "E"

#: Counted in every cell: all documents, the good ones, and the toxic ones.
_MEASURES = ["docs", "good", "toxic"]


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_sha256`` and the measures that ``TEXT_FILTERS`` test, one row per document."""
    text = whole_text()
    return (docs
            .select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_sha256"),
                    words(text).alias("words"), F.length(text).cast("long").alias("n_chars"),
                    F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_upper"),
                    text.rlike("[#$%&*|]").alias("has_symbol"))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_distinct_words", F.size(F.array_distinct("words")).cast("long")).drop("words"))


def failure_counts(docs: DataFrame, labels: DataFrame, text_filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents by the set of filters that they fail.

    Bit i of ``mask`` stands for filter i, the last bit for copies.  Rows of one text agree in
    all other bits, so copies need no join: every row is counted as a copy first, and the
    first of each text is then moved to the mask without that bit.
    """
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(text_filters.values())]
    copy = 1 << len(bits)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    measured = text_measures(docs).select("doc_id", "part", "text_sha256", sum(bits, F.lit(0)).alias("mask"))
    marked = cut_lineage(measured.join(known, "doc_id", "left").select(
        measured["doc_id"], "part", "text_sha256", "mask", F.lit(1).alias("docs"),
        F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)).alias("good"),
        F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)).alias("toxic")))
    first = (marked.groupBy("text_sha256")
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "part", "mask", *_MEASURES)).alias("row"))
             .select("row.*"))

    def counted(rows: DataFrame, bit: int, sign: int) -> DataFrame:
        return rows.groupBy("part", (F.col("mask") + bit).alias("mask")).agg(
            *[(sign * F.sum(m)).alias(m) for m in _MEASURES])

    return (counted(marked, copy, 1).union(counted(first, copy, -1)).union(counted(first, 0, 1))
            .groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in _MEASURES]))


def removal_intervals(n_filters: int) -> np.ndarray:
    """Rows of ``mask, step, first, end``: in the orders ranked ``first`` to ``end - 1``, documents
    that fail the filters in ``mask`` are removed at ``step``, counted from 0.

    Orders are ranked lexicographically, so those that begin alike are neighbours: their common
    beginning gives the leading digits of the rank's Lehmer code, and the rest fills an interval.
    """
    rows = []
    for step in range(n_filters):
        width = factorial(n_filters - step - 1)
        for place, beginning in enumerate(permutations(range(n_filters), step + 1)):
            passed, failed = sum(1 << f for f in beginning[:-1]), 1 << beginning[-1]
            rows += [(mask, step, place * width, (place + 1) * width) for mask in range(1 << n_filters)
                     if mask & failed and not mask & passed]
    return np.array(rows)


def _order_totals(cells: pd.DataFrame, names: str, intervals: np.ndarray) -> pd.DataFrame:
    """All orders and steps of one part from its counts by mask."""
    n, orders = len(names), factorial(len(names))
    counts = np.zeros((1 << n, 3), np.int64)
    counts[cells["mask"]] = cells[_MEASURES]
    mask, step, first, end = intervals.T
    changes = np.zeros((orders + 1, n, 3), np.int64)
    np.add.at(changes, (first, step), counts[mask])
    np.subtract.at(changes, (end, step), counts[mask])
    removed = changes.cumsum(axis=0)[:-1]

    chosen = np.array(list(permutations(range(n))))
    failed_by = np.array([counts[np.arange(1 << n) >> f & 1 == 1, 0].sum() for f in range(n)])
    share = np.bincount(chosen.ravel(), removed[:, :, 0].ravel(), n).astype(np.int64)
    return pd.DataFrame({
        "part": cells["part"].iloc[0],
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in chosen], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), orders),
        "kept": (counts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": removed[:, :, 0].ravel(),
        "redundant": (failed_by[chosen] - removed[:, :, 0]).ravel(),
        "unique_fails": counts[1 << chosen, 0].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": share[chosen].ravel()})


def audit(docs: DataFrame, labels: DataFrame, text_filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """Effect of each filter at each step of every order, for each part of the corpus.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the part; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Other columns are left out.  ``text_filters`` maps a letter to a
    condition; ``COPIES`` joins them as the last filter.  Returns ``part, filter_order, step``
    and the counts ``kept``, ``removed``, ``redundant`` (fails the filter, but is gone already),
    ``unique_fails`` (fails only this one), ``good_lost``, ``toxic_lost`` and ``shapley`` (what the
    filter removes, summed over all orders).

    A null text is empty and a null source the part ``''``.  Documents without a label are
    neither good nor toxic; of repeated labels the larger counts.  Of the rows of one text,
    that with the smallest id is the original, one of them if rows repeat the id.  An empty
    table gives no rows.
    """
    names = "".join(text_filters) + COPIES
    intervals = removal_intervals(len(names))

    def totals(cells: pd.DataFrame) -> pd.DataFrame:
        return _order_totals(cells, names, intervals)

    return failure_counts(docs, labels, text_filters).groupBy("part").applyInPandas(
        totals, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")
