"""Reference SQL (DuckDB dialect) for the weekday-mean forecast and its
evaluation at the default run date 2024-12-16 and horizon 3."""

from shelfcast.operators.panel_sql import GOODS_CTE, T
from shelfcast.sources.ingest_sql import CLEAN_SALES_CTE

FORECAST_CTE = f"""{CLEAN_SALES_CTE},
series AS (SELECT DISTINCT storeid, goodsid FROM clean_sales
           WHERE date >= {T} - 800 AND date < {T}),
fdays AS (SELECT CAST(d AS DATE) AS date FROM generate_series(CAST({T} AS TIMESTAMP),
          CAST({T} + 2 AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
weeks AS (SELECT * FROM (VALUES (1), (2), (3), (4)) w(k)),
names AS (SELECT goodsid, min(spname) AS goodsname FROM goods_snapshot
          WHERE date = {T} - 2 GROUP BY goodsid),
fc AS (
  SELECT s.storeid, s.goodsid, f.date,
         least(exp(sum(CASE WHEN c.sale_qty > 0 THEN ln(1 + c.sale_qty) ELSE 0.0 END) / 4.0)
               - 1, 1e7) AS pred_sale_volume
  FROM series s CROSS JOIN fdays f CROSS JOIN weeks w
  LEFT JOIN clean_sales c ON c.storeid = s.storeid AND c.goodsid = s.goodsid
                         AND c.date = f.date - 7 * w.k
  GROUP BY s.storeid, s.goodsid, f.date),
forecast AS (
  SELECT fc.storeid, fc.goodsid, fc.date, n.goodsname, fc.pred_sale_volume
  FROM fc LEFT JOIN names n ON n.goodsid = fc.goodsid)"""

WEEKDAY_MEAN_FORECAST = f"""WITH {FORECAST_CTE}
SELECT storeid, goodsid, date, goodsname, pred_sale_volume FROM forecast"""

HORIZON_SCHEDULE = f"""WITH {FORECAST_CTE}
SELECT storeid, goodsid, date, goodsname, pred_sale_volume FROM forecast
WHERE (CASE isodow({T}) WHEN 4 THEN 2 WHEN 6 THEN 2 WHEN 5 THEN 1 WHEN 7 THEN 1 ELSE 0 END)
      <= date - {T}"""

FORECAST_ERROR_REPORT = f"""WITH {FORECAST_CTE},
actual AS (SELECT date, storeid, goodsid, coalesce(sale_qty, 0.0) AS sale_qty
           FROM clean_sales WHERE date >= {T} AND date < {T} + 3)
SELECT a.date, a.storeid, a.goodsid, coalesce(f.goodsname, n.goodsname) AS name, a.sale_qty,
       f.pred_sale_volume AS pre_sale_qty, a.sale_qty - f.pred_sale_volume AS error,
       CASE WHEN a.sale_qty <> 0 THEN abs((a.sale_qty - f.pred_sale_volume) / a.sale_qty) END
         AS error_rate
FROM actual a
LEFT JOIN forecast f ON f.date = a.date AND f.storeid = a.storeid AND f.goodsid = a.goodsid
LEFT JOIN names n ON n.goodsid = a.goodsid"""

BASELINE_BACKTEST_METRICS = f"""WITH {FORECAST_CTE}, {GOODS_CTE},
e AS (
  SELECT f.storeid, f.goodsid,
         CASE WHEN coalesce(c.sale_qty, 0.0) > 0 THEN ln(1 + c.sale_qty) ELSE 0.0 END
           - ln(1 + f.pred_sale_volume) AS e
  FROM forecast f LEFT JOIN clean_sales c
    ON c.date = f.date AND c.storeid = f.storeid AND c.goodsid = f.goodsid),
ps AS (
  SELECT e.storeid, e.goodsid, sum(e.e * e.e) AS se, count(*) AS n,
         any_value(CASE WHEN g.keepdays < 3 THEN 1.25 ELSE 1.0 END) AS w
  FROM e LEFT JOIN goods_dim g ON g.goodsid = e.goodsid
  GROUP BY e.storeid, e.goodsid)
SELECT sum(se) / sum(n) AS mse, sqrt(sum(w * se) / sum(w) / 3.0) AS nwrmsle,
       CAST(count(*) AS BIGINT) AS n_series
FROM ps"""
