"""Stored tables after failed reads and interrupted writes, for batches and the stream."""

import datetime as dt
import os
import shutil

import pytest

from shelfcast.sources.sinks import upsert_by_date, write_clean_table
from shelfcast.streaming.loads import merge_batch

KEY = ["date", "storeid", "goodsid"]
DAY, OTHER = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_clean_table(spark.createDataFrame(
        [(DAY, "K1", 1, 1.0, dt.datetime(2024, 1, 2)), (DAY, "K1", 2, 2.0, dt.datetime(2024, 1, 2)),
         (OTHER, "K1", 1, 3.0, dt.datetime(2024, 1, 3))],
        "date date, storeid string, goodsid long, sale_qty double, updated_at timestamp"), path)
    return path


def _batch(spark):
    return spark.createDataFrame([(DAY, "K1", 2, 9.0, dt.datetime(2024, 1, 5))],
                                 "date date, storeid string, goodsid long, sale_qty double, updated_at timestamp")


def _apply(kind, spark, table, work):
    if kind == "batch":
        upsert_by_date(spark, table, _batch(spark), KEY, str(work / "stage"))
    else:
        merge_batch(spark, _batch(spark), 0, table, str(work / "quarantine"), str(work / "staging"))


def _rows(spark, table):
    return {(r.date, r.goodsid): r.sale_qty for r in spark.read.parquet(table).collect()}


MERGED = {(DAY, 1): 1.0, (DAY, 2): 9.0, (OTHER, 1): 3.0}


@pytest.mark.parametrize("kind", ["batch", "stream"])
def test_rerun_after_a_stop_between_delete_and_replace(spark, table, tmp_path, kind):
    _apply(kind, spark, table, tmp_path)
    assert _rows(spark, table) == MERGED
    shutil.rmtree(os.path.join(table, f"date={DAY}"))  # as a stopped overwrite leaves it
    _apply(kind, spark, table, tmp_path)
    assert _rows(spark, table) == MERGED


@pytest.mark.parametrize("kind", ["batch", "stream"])
def test_a_failed_read_leaves_the_table_alone(spark, table, tmp_path, kind):
    folder = os.path.join(table, f"date={DAY}")
    part = os.path.join(folder, next(f for f in os.listdir(folder) if f.endswith(".parquet")))
    whole = open(part, "rb").read()
    with open(part, "wb") as file:
        file.write(b"not parquet")  # corrupted for the test
    os.remove(os.path.join(folder, f".{os.path.basename(part)}.crc"))
    with pytest.raises(Exception):
        _apply(kind, spark, table, tmp_path)
    assert open(part, "rb").read() == b"not parquet"
    with open(part, "wb") as file:
        file.write(whole)
    _apply(kind, spark, table, tmp_path)
    assert _rows(spark, table) == MERGED


@pytest.mark.parametrize("name, key", [
    ("sale_ingest", KEY), ("forecast_publish", ["date_cur", *KEY])])
def test_a_job_run_twice_leaves_one_table(spark, name, key):
    from shelfcast.plans import queries
    from shelfcast.session import checkpoint_root
    from tests.conftest import data_root
    root, tables = data_root("sf0.001"), os.path.join(checkpoint_root(spark).removeprefix("file:"), "tables")
    first = getattr(queries, name)(spark, root).count()
    folders = {(a, d) for a in os.listdir(tables) for d in os.listdir(os.path.join(tables, a))}
    again = getattr(queries, name)(spark, root)
    assert again.count() == first > 0
    assert folders == {(a, d) for a in os.listdir(tables) for d in os.listdir(os.path.join(tables, a))}
    if key:
        assert again.select(*key).distinct().count() == first


@pytest.mark.parametrize("name", ["sale_ingest", "purchase_ingest", "forecast_publish", "refer_export"])
def test_results_follow_the_input_and_outlive_later_runs(spark, tmp_path, name):
    from shelfcast.plans import queries
    from tests.conftest import data_root
    table = {"sale_ingest": "sale_daily", "purchase_ingest": "purchase_daily", "forecast_publish": "run_prediction",
             "refer_export": "fill_weight"}[name]
    root = tmp_path / "tables"
    root.mkdir()
    for other in os.listdir(data_root("sf0.001")):
        if other != f"{table}.parquet":
            os.symlink(os.path.join(data_root("sf0.001"), other), root / other)
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), f"{table}.parquet"))
    day = "date_cur" if "date_cur" in rows.columns else "date"
    middle = rows.selectExpr(f"percentile_approx(cast({day} as timestamp), 0.5)").first()[0].date()
    rows.write.parquet(str(root / f"{table}.parquet"))
    first = getattr(queries, name)(spark, str(root))
    n = first.count()
    rows.where(rows[day] < middle).write.mode("overwrite").parquet(str(root / f"{table}.parquet"))
    second = getattr(queries, name)(spark, str(root))
    assert first.count() == n > second.count() > 0
    assert second.where(second[day] >= middle).isEmpty() and second.exceptAll(first).isEmpty()


def test_stream_resumes_after_a_failed_batch(spark, tmp_path, monkeypatch):
    from shelfcast.sources.ingest import sale_ingest
    from shelfcast.sources.tables import read_table
    from shelfcast.streaming import loads
    from tests.conftest import data_root
    raw = read_table(spark, data_root("sf0.001"), "sale_daily")
    source, table, checkpoint, quarantine = (str(tmp_path / x) for x in ("source", "table", "checkpoint", "quarantine"))
    for year in (2023, 2024, 2025):
        raw.where(f"year(updated_at) = {year}").coalesce(1).write.mode("append").parquet(source)
    merged, merge = [], loads.merge_batch

    def failing(spark, batch, batch_id, *paths):
        if batch_id == 1 and 1 not in merged:
            merged.append(batch_id)
            raise InterruptedError("stopped by the test")
        merge(spark, batch, batch_id, *paths)
        merged.append(batch_id)

    monkeypatch.setattr(loads, "merge_batch", failing)
    with pytest.raises(Exception, match="stopped by the test"):
        loads.start_sale_upsert(spark, source, table, checkpoint, quarantine).awaitTermination()
    loads.start_sale_upsert(spark, source, table, checkpoint, quarantine).awaitTermination()
    assert merged == [0, 1, 1, 2]
    got, want = spark.read.parquet(table).select(*KEY, "sale_qty", "updated_at"), sale_ingest(raw).clean
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
