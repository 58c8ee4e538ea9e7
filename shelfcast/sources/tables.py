"""Declared schemas of the raw input tables and a reader that enforces them.

Every table is read with its declared ``StructType`` instead of inferring one,
so a changed upstream file fails loudly at the scan and the optimizer sees the
exact types for pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D, _S, _L, _F, _I, _TS = (T.DateType(), T.StringType(), T.LongType(),
                           T.DoubleType(), T.IntegerType(), T.TimestampType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "sale_daily": _schema(("date", _D), ("storeid", _S), ("goodsid", _L),
                          ("sale_qty", _F), ("updated_at", _TS)),
    "price_daily": _schema(("date", _D), ("storeid", _S), ("goodsid", _L),
                           ("discount_degree", _F), ("price", _F), ("updated_at", _TS)),
    "purchase_daily": _schema(("date", _D), ("storeid", _S), ("goodsid", _L),
                              ("cost", _F), ("purchase_qty", _F),
                              ("purchase_num_of_days", _I)),
    "receipt_daily": _schema(("storeid", _S), ("date", _D), ("payvalue", _F),
                             ("num_pay", _L)),
    "weather_daily": _schema(("date", _D), ("storeid", _S), ("tem", _F),
                             ("windspeed", _F), ("pre1h", _F), ("rhu", _F), ("aqi", _F)),
    "purchase_plan": _schema(("date", _D), ("storeid", _S), ("goodsid", _L),
                             ("cost", _F), ("purchase_qty", _F), ("date_cur", _D)),
    "condition_forecast": _schema(("date", _D), ("storeid", _S), ("tem", _F),
                                  ("windspeed", _F), ("pre1h", _F), ("rhu", _F),
                                  ("aqi", _F), ("date_cur", _D)),
    "store_master": _schema(("storeid", _S), ("city", _S), ("state", _S), ("type", _S)),
    "goods_snapshot": _schema(("goodsid", _L), ("deptid", _L), ("goodstypeid", _I),
                              ("saletaxrate", _F), ("keepdays", _I), ("indate", _D),
                              ("date", _D), ("spname", _S), ("ppname", _S),
                              ("stocktype", _S), ("spec", _S), ("unitname", _S),
                              ("origin", _S)),
    "dept_snapshot": _schema(("deptid", _L), ("deptlevelid", _I), ("date", _D),
                             ("name", _S), ("name_up1", _S), ("name_up2", _S),
                             ("name_up3", _S), ("name_up4", _S)),
    "holiday_calendar": _schema(("date", _D), ("weekday", _I), ("term24_name_en", _S),
                                ("term24_code", _I), ("term24_name_cn", _S),
                                ("holiday_bylaw", _S)),
    "promo_plan": _schema(("promo_id", _L), ("storeid", _S), ("goodsid", _L),
                          ("date_range", _S), ("campaign_type_en", _S),
                          ("campaign_nm_en", _S), ("effect_est", _F),
                          ("price_str", _S), ("rule_name", _S)),
    "run_prediction": _schema(("date_cur", _D), ("storeid", _S), ("goodsid", _L), ("created_at", _TS),
                              ("model_version", _S), ("pred_log", T.ArrayType(_F))),
    "fill_weight": _schema(("date", _D), ("storeid", _S), ("goodsid", _L), ("vacancy_strategy", _S),
                           ("refer_strategy", _S), ("weight", _S), ("threshold", _S)),
    "goods_watchlist": _schema(("goodsid", _L), ("list_name", _S)),
}

TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Catalog:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of table ``name`` in declared order, so rows
    from any source (database, CSV) enter the jobs with the declared types."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def read_jdbc_table(spark: SparkSession, url: str, name: str, lo, hi,
                    num_partitions: int = 64, source_table: str | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read fact table ``name`` with ``lo <= date < hi`` from a database.

    The read is split into ``num_partitions`` date ranges, each fetched by its
    own task (``partitionColumn = date``), and the date bounds are pushed into
    every range query.  Rows are conformed to the declared schema.
    """
    from pyspark.sql import functions as F
    df = spark.read.jdbc(url, source_table or name, column="date", lowerBound=str(lo),
                         upperBound=str(hi), numPartitions=num_partitions,
                         properties=properties or {})
    df = df.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    return conform(df, name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of table ``name`` (with a header) under its declared schema."""
    return (spark.read.schema(SCHEMAS[name]).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header (replacing ``path``).

    Values are written as they are: the CSV writer would otherwise trim
    leading and trailing spaces, which are part of raw store ids.
    """
    (df.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
