"""Reference SQL (DuckDB dialect) for gap detection, imputation, upserts and
exact similar-day search at the default run date 2024-12-16, horizon 3 and a
three-day past gap window."""

from shelfcast.operators.panel_sql import (DENSE_CTE, LATEST_PRICE_CTE, PANEL_CTE,
                                           SCHEDULE_CTE, T)
from shelfcast.operators.windows_sql import segment_lags_cte
from shelfcast.sources.ingest_sql import CLEAN_PRICES_CTE, CLEAN_SALES_CTE, PROMO_RULES_CTE

GAPS_CTE = f"""{PANEL_CTE}, {LATEST_PRICE_CTE}, {PROMO_RULES_CTE}, {SCHEDULE_CTE},
gap_days AS (SELECT {T} - 3 + CAST(k AS INTEGER) AS date, 'past' AS period FROM range(3) t(k)
             UNION ALL
             SELECT {T} + CAST(k AS INTEGER), 'future' FROM range(3) t(k)),
gap_keys AS (
  SELECT d.date, l.storeid, l.goodsid, d.period,
         CASE WHEN d.period = 'past' THEN p.sale_qty END AS sale,
         CASE WHEN d.period = 'past' THEN p.price ELSE s.price_custom END AS price
  FROM latest l CROSS JOIN gap_days d
  LEFT JOIN panel p ON p.date = d.date AND p.storeid = l.storeid AND p.goodsid = l.goodsid
  LEFT JOIN schedule s ON s.date = d.date AND s.storeid = l.storeid AND s.goodsid = l.goodsid),
gaps AS (
  SELECT date, storeid, goodsid, 'sale_qty' AS measure, period,
         'sale_qty_' || period || '_NaN_type' AS gap_type
  FROM gap_keys WHERE sale IS NULL OR sale = 0
  UNION ALL
  SELECT date, storeid, goodsid, 'price', period, 'price_' || period || '_NaN_type'
  FROM gap_keys WHERE price IS NULL OR price = 0),
means AS (SELECT storeid, goodsid, avg(sale_qty) AS ms, avg(price) AS mp FROM panel
          WHERE sale_qty > 0 AND price > 0 GROUP BY storeid, goodsid),
patch AS (
  SELECT g.date, g.storeid, g.goodsid, m.ms AS sale_qty,
         coalesce(p.discount_degree, 0.0) AS discount_degree, m.mp AS price,
         coalesce(p.cost, 0.0) AS cost, coalesce(p.purchase_qty, 0.0) AS purchase_qty,
         true AS imputed
  FROM gaps g JOIN means m ON m.storeid = g.storeid AND m.goodsid = g.goodsid
  LEFT JOIN panel p ON p.date = g.date AND p.storeid = g.storeid AND p.goodsid = g.goodsid
  WHERE g.measure = 'sale_qty' AND g.period = 'past'),
imputed AS (
  SELECT p.*, false AS imputed FROM panel p
  WHERE NOT EXISTS (SELECT 1 FROM patch q WHERE q.date = p.date AND q.storeid = p.storeid
                                            AND q.goodsid = p.goodsid)
  UNION ALL SELECT * FROM patch)"""

FIND_GAPS = f"""WITH {GAPS_CTE}
SELECT date, storeid, goodsid, measure, period, gap_type FROM gaps"""

RUNS_CTE = """runs AS (
  SELECT *, min(date) OVER (PARTITION BY storeid, goodsid, missing, grp) AS run_start,
         CAST(count(*) OVER (PARTITION BY storeid, goodsid, missing, grp) AS INTEGER)
           AS run_length
  FROM (SELECT *, sale_qty = 0 AS missing,
               datediff('day', DATE '1970-01-01', date)
               - row_number() OVER (PARTITION BY storeid, goodsid, sale_qty = 0 ORDER BY date)
                 AS grp
        FROM dense))"""

CLASSIFY_GAPS = f"""WITH {CLEAN_SALES_CTE}, {DENSE_CTE}, {RUNS_CTE}
SELECT storeid, goodsid, date, run_start, run_length,
       CASE WHEN run_length = 1 THEN 'Outburst_1' WHEN run_length = 2 THEN 'Outburst_2'
            WHEN run_length = 3 THEN 'Outburst_3' WHEN run_length <= 7 THEN 'Outburst_long'
            WHEN run_length <= 29 THEN 'cold_start' ELSE 'not_on_saling' END AS gap_class
FROM runs WHERE missing"""

GAP_SUMMARY = f"""WITH {CLEAN_SALES_CTE}, {DENSE_CTE}, {RUNS_CTE}
SELECT storeid, goodsid, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE NOT observed) AS BIGINT) AS n_absent,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS n_missing,
       CAST(coalesce(max(CASE WHEN missing THEN run_length END), 0) AS INTEGER) AS longest_run
FROM runs GROUP BY storeid, goodsid"""

IMPUTE_SALES = f"""WITH {GAPS_CTE}
SELECT date, storeid, goodsid, sale_qty, discount_degree, price, cost, purchase_qty, imputed
FROM imputed"""

IMPUTE_FUTURE_PRICE = f"""WITH {GAPS_CTE},
plan_days AS (SELECT DISTINCT date FROM purchase_plan WHERE date_cur = {T} AND date >= {T}),
forecast_days AS (
  SELECT date FROM plan_days WHERE (SELECT count(*) FROM plan_days) = 3
  UNION ALL
  SELECT CAST(d AS DATE) FROM generate_series(CAST({T} AS TIMESTAMP),
         CAST({T} + 2 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE (SELECT count(*) FROM plan_days) <> 3),
grid AS (
  SELECT f.date, l.storeid, l.goodsid,
         CASE WHEN s.price_custom IS NOT NULL AND s.price_custom <> 0 THEN s.price_custom
              ELSE l.price END AS price, l.discount_degree
  FROM latest l CROSS JOIN forecast_days f
  LEFT JOIN schedule s ON s.date = f.date AND s.storeid = l.storeid AND s.goodsid = l.goodsid)
SELECT g.date, g.storeid, g.goodsid,
       CASE WHEN (g.price IS NULL OR g.price = 0) AND m.mp IS NOT NULL THEN m.mp ELSE g.price END
         AS price,
       g.discount_degree,
       coalesce((g.price IS NULL OR g.price = 0) AND m.mp IS NOT NULL, false) AS imputed
FROM grid g LEFT JOIN means m ON m.storeid = g.storeid AND m.goodsid = g.goodsid"""

REFRESH_LAGS = f"""WITH {GAPS_CTE}, {segment_lags_cte("imputed")}
SELECT l.date, l.storeid, l.goodsid, l.segment, l.lag, l.sale_qty, l.price, l.cost,
       coalesce(p.sale_qty, 0.0) AS label
FROM seg_lags l
LEFT JOIN panel p ON p.date = l.date AND p.storeid = l.storeid AND p.goodsid = l.goodsid"""

SALE_UPSERT = f"""WITH {CLEAN_SALES_CTE}
SELECT date, storeid, goodsid, sale_qty, updated_at FROM clean_sales"""

PATCH_LOST_DAY = f"""WITH {CLEAN_PRICES_CTE}
SELECT date, storeid, goodsid, discount_degree, price FROM clean_prices
WHERE date <> {T} - 7
UNION ALL
SELECT {T} - 7 AS date, storeid, goodsid, discount_degree, price FROM clean_prices
WHERE date = {T} - 7 - 364"""

KNN_CTE = f"""{GAPS_CTE}, {segment_lags_cte("panel")},
vec AS (SELECT date, storeid, goodsid, segment, lag, sale_qty AS v FROM seg_lags),
vkeys AS (SELECT DISTINCT date, storeid, goodsid, segment FROM vec),
q AS (SELECT k.* FROM vkeys k WHERE EXISTS (
        SELECT 1 FROM gaps g WHERE g.date = k.date AND g.storeid = k.storeid
          AND g.goodsid = k.goodsid AND g.measure = 'sale_qty' AND g.period = 'past')),
c AS (SELECT k.*, p.sale_qty, p.price FROM vkeys k JOIN panel p
        ON p.date = k.date AND p.storeid = k.storeid AND p.goodsid = k.goodsid
      WHERE p.sale_qty > 0),
pairs AS (
  SELECT q.date, q.storeid, q.goodsid, c.date AS n_date, c.storeid AS n_storeid,
         c.goodsid AS n_goodsid, sum((qv.v - cv.v) * (qv.v - cv.v)) AS distance
  FROM q JOIN c ON c.segment = q.segment
  JOIN vec qv ON qv.date = q.date AND qv.storeid = q.storeid AND qv.goodsid = q.goodsid
  JOIN vec cv ON cv.date = c.date AND cv.storeid = c.storeid AND cv.goodsid = c.goodsid
             AND cv.lag = qv.lag
  GROUP BY q.date, q.storeid, q.goodsid, c.date, c.storeid, c.goodsid)"""

SIMILAR_DAY_KNN = f"""WITH {KNN_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, storeid, goodsid
                    ORDER BY distance, n_date, n_storeid, n_goodsid) AS rank FROM pairs)
SELECT r.date, r.storeid, r.goodsid, CAST(r.rank AS INTEGER) AS rank, r.n_date, r.n_storeid,
       r.n_goodsid, r.distance, c.sale_qty AS neighbour_sale_qty, c.price AS neighbour_price
FROM ranked r JOIN c ON c.date = r.n_date AND c.storeid = r.n_storeid
                     AND c.goodsid = r.n_goodsid
WHERE r.rank <= 10"""

RADIUS_JOIN = f"""WITH {KNN_CTE}
SELECT date, storeid, goodsid, n_date, n_storeid, n_goodsid, distance FROM pairs
WHERE distance <= 1.0"""
