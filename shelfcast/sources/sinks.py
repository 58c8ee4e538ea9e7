"""Sinks: partitioned Parquet tables written so that reruns are idempotent.

Unless a table is replaced as a whole, writes use dynamic partition overwrite: a rerun of the same run date (or the
same batch of dates) replaces exactly the partitions it produced, so a job
restarted after a failure leaves each key once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], whole: bool = False) -> None:
    """Overwrite only the partitions present in ``df``, or the ``whole`` table; rows are gathered by partition
    first, so that a date gets a few files of good size and not one from every task."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(*partition_cols).parquet(path))


def keep_rows(rows: DataFrame, path: str, partition_cols: list[str], whole: bool = False,
              **stamps: object) -> DataFrame:
    """Write a job's result to its lasting table and return it.

    What is returned lies in a checkpoint of its own: it has no rows of earlier runs, and stays
    readable when later runs replace the table's files.  ``stamps`` are constants that only the
    table has, such as the run date.  With ``whole``, partitions that the result lacks go.
    """
    rows = cut_lineage(rows)
    write_partitioned(rows.select(*[F.lit(v).alias(k) for k, v in stamps.items()], "*"), path, partition_cols, whole)
    return rows


def write_clean_table(df: DataFrame, path: str) -> None:
    """Clean fact tables are stored partitioned by date."""
    write_partitioned(df, path, ["date"])


def write_quarantine(df: DataFrame, path: str, load_date: dt.date) -> None:
    """Quarantined rows of one load, kept under the load date."""
    write_partitioned(df.withColumn("load_date", F.lit(load_date)), path, ["load_date"])


def publish_forecast(df: DataFrame, path: str, run_date: dt.date, time_create: dt.datetime,
                     model_param: str) -> DataFrame:
    """Append a run's forecasts with a creation time and return them as they came; rerunning
    the same run replaces its partition instead of duplicating rows."""
    return keep_rows(df, path, ["run_date"], time_create=time_create, model_param=model_param, run_date=run_date)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; storage errors are raised, not taken for a missing path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def merge_dates(spark: SparkSession, table_path: str, staging_path: str, dates: list[dt.date],
                merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace the partitions ``dates`` of a table by ``merge(their stored rows)``.

    ``merge`` gets None if there is no table yet.  Its result is first written to
    ``staging_path``, which must be used for this one batch only.  A write that stops
    half-way may have deleted partitions; a rerun then finds the finished copy there and
    publishes it again instead of merging with a damaged table.  Returns the staged rows.
    """
    if not _exists(spark, f"{staging_path}/_SUCCESS"):
        stored = None
        if _exists(spark, table_path):
            stored = spark.read.parquet(table_path).where(F.col("date").isin(dates))
        merge(stored).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    write_clean_table(staged, table_path)
    return staged


def upsert_by_date(spark: SparkSession, table_path: str, batch: DataFrame, key: list[str],
                   staging_path: str, insert_only: bool = False) -> None:
    """Merge ``batch`` into the date-partitioned table at ``table_path``.

    Only the date partitions the batch touches are read, merged (batch wins,
    or only adds keys with ``insert_only``) and rewritten, as in ``merge_dates``;
    rerunning the same batch gives the same table.
    """
    from shelfcast.operators.gaps import keyed_upsert
    dates = [r[0] for r in batch.select("date").distinct().collect()]
    if dates:
        merge_dates(spark, table_path, staging_path, dates, lambda stored: batch if stored is None else
                    keyed_upsert(stored.select(*batch.columns), batch, key, insert_only))
