"""Keep the clean sales table and store-day totals current from the load stream.

Raw sale loads arrive as Parquet files.  Each micro-batch is cleaned like the
batch ingest, then merged into a date-partitioned clean table: only the date
partitions the batch touches are read, merged (the later load wins, then the
larger quantity, null last) and rewritten.  The merge is a pure function of
the stored rows and the batch, so replaying a batch after a restart gives the
same table; late rows are never dropped, however late.  Store-day totals are
recomputed from the merged partitions, so corrections replace earlier loads.
Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.ingest import KEY, sale_ingest
from shelfcast.sources.sinks import merge_dates, write_partitioned
from shelfcast.sources.tables import SCHEMAS

CLEAN_COLUMNS = ["date", "storeid", "goodsid", "sale_qty", "updated_at"]


def sale_load_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1
                     ) -> DataFrame:
    """Raw sale loads as a stream, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["sale_daily"])
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def store_day_totals(clean: DataFrame) -> DataFrame:
    """Per store and day over clean sales: total, goods sold, latest load."""
    return clean.groupBy("storeid", "date").agg(
        F.sum(F.coalesce("sale_qty", F.lit(0.0))).alias("total_qty"),
        F.count_if(F.col("sale_qty") > 0).alias("n_goods"),
        F.max("updated_at").alias("last_load"))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                quarantine_path: str, staging_root: str, totals_path: str | None = None
                ) -> None:
    """Merge one micro-batch into the clean table (and the totals table)."""
    ing = sale_ingest(batch)
    write_partitioned(ing.quarantine.withColumn("batch_id", F.lit(batch_id)),
                      quarantine_path, ["batch_id"])
    clean = ing.clean.cache()
    dates = [r[0] for r in clean.select("date").distinct().collect()]
    if not dates:
        clean.unpersist()
        return
    staged = merge_dates(
        spark, table_path, os.path.join(staging_root, f"batch={batch_id}"), dates,
        lambda stored: sale_ingest_keyed(clean if stored is None else
                                         clean.unionByName(stored.select(*CLEAN_COLUMNS))))
    if totals_path:
        write_partitioned(store_day_totals(staged), totals_path, ["date"])
    clean.unpersist()


def sale_ingest_keyed(clean_rows: DataFrame) -> DataFrame:
    """Winner per key among already-clean rows (same order as the ingest)."""
    return (clean_rows.groupBy(*KEY)
            .agg(F.max(F.struct("updated_at", "sale_qty")).alias("w"))
            .select(*KEY, F.col("w.sale_qty").alias("sale_qty"),
                    F.col("w.updated_at").alias("updated_at")))


def start_sale_upsert(spark: SparkSession, source_dir: str, table_path: str,
                      checkpoint_path: str, quarantine_path: str,
                      totals_path: str | None = None, files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what is there and stops.

    Staged merges lie in the checkpoint folder, because batch numbers start anew with a new one.
    """
    stream = sale_load_stream(spark, source_dir, files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, table_path, quarantine_path,
                    os.path.join(checkpoint_path, "staged"), totals_path)
    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
