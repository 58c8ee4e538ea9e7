"""Reference SQL (DuckDB dialect) for revenue, weather fills, price response and related goods."""

from shelfcast.operators.history_sql import PUBLISHED_CTE
from shelfcast.sources.ingest_sql import CLEAN_PRICES_CTE, CLEAN_SALES_CTE

CITIES_CTE = """cities AS (SELECT upper(trim(storeid)) AS storeid, min(lower(trim(city))) AS city
           FROM store_master GROUP BY ALL)"""

REVENUE_OUTLOOK = f"""WITH {PUBLISHED_CTE}, {CLEAN_SALES_CTE}, {CLEAN_PRICES_CTE}, {CITIES_CTE},
asked AS (SELECT DISTINCT date_cur, storeid, goodsid FROM published),
valued AS (
  SELECT a.date_cur, a.storeid, a.goodsid,
         coalesce(max(CASE WHEN p.date = a.date_cur - 1 THEN price END), avg(price)) AS price
  FROM asked a JOIN clean_prices p ON p.storeid = a.storeid AND p.goodsid = a.goodsid
   AND p.date >= a.date_cur - 30 AND p.date < a.date_cur AND price > 0 GROUP BY ALL),
named AS (
  SELECT date + 2 AS date_cur, date, goodsid, deptid, unitname FROM goods_snapshot
  QUALIFY row_number() OVER (PARTITION BY date, goodsid ORDER BY deptid NULLS LAST, keepdays NULLS FIRST,
    trim(regexp_replace(spname, '[\\s　]+', ' ', 'g')) NULLS FIRST, unitname NULLS FIRST) = 1),
depts AS (SELECT date, deptid, min(lower(trim(coalesce(name_up2, name_up1, name)))) AS department
          FROM dept_snapshot GROUP BY ALL),
rows AS (
  SELECT f.date_cur, f.date, c.city, d.department, v.price IS NOT NULL AND pred_sale_volume < 1e7 AS ok,
         v.price / CASE WHEN n.unitname = 'g' THEN 1000 ELSE 1 END AS price, pred_sale_volume,
         greatest(coalesce(s.sale_qty, 0), 0) AS sold
  FROM published f
  LEFT JOIN clean_sales s ON s.storeid = f.storeid AND s.goodsid = f.goodsid AND s.date = f.date
  LEFT JOIN valued v ON v.storeid = f.storeid AND v.goodsid = f.goodsid AND v.date_cur = f.date_cur
  LEFT JOIN named n ON n.goodsid = f.goodsid AND n.date_cur = f.date_cur
  LEFT JOIN depts d ON d.date = n.date AND d.deptid = n.deptid
  LEFT JOIN cities c ON c.storeid = f.storeid)
SELECT date_cur, date, CASE WHEN grouping(city) = 1 THEN 'ALL' ELSE city END AS city,
       CASE WHEN grouping(department) = 1 THEN 'ALL' ELSE department END AS department,
       count(*) FILTER (ok) AS n_rows, count(*) FILTER (NOT ok) AS n_left_out,
       coalesce(sum(price * pred_sale_volume) FILTER (ok), 0) AS forecast_revenue,
       CASE WHEN date <= (SELECT max(date) FROM clean_sales) THEN coalesce(sum(price * sold) FILTER (ok), 0) END
         AS actual_revenue
FROM rows GROUP BY GROUPING SETS ((date_cur, date, city, department), (date_cur, date, city),
                                  (date_cur, date, department), (date_cur, date))"""

CONDITIONS_FILL = f"""WITH {CITIES_CTE},
raw AS (SELECT DISTINCT * REPLACE (upper(trim(storeid)) AS storeid) FROM weather_daily),
long AS (UNPIVOT raw ON tem, windspeed, pre1h, rhu, aqi INTO NAME measure VALUE x),
seen AS (SELECT storeid, date, measure, avg(x) AS x FROM long
         WHERE NOT isnan(x) AND (measure <> 'aqi' OR x >= 0) GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM raw),
spine AS (SELECT s.storeid, c.city, d.date, m.measure FROM (SELECT DISTINCT storeid FROM raw) s
          LEFT JOIN cities c ON c.storeid = s.storeid CROSS JOIN days d
          CROSS JOIN (SELECT unnest(['tem', 'windspeed', 'pre1h', 'rhu', 'aqi']) AS measure) m),
near AS (SELECT city, date, measure, avg(x) AS x FROM seen JOIN cities USING (storeid) GROUP BY ALL)
SELECT p.storeid, p.date, p.measure,
       coalesce(o.x, n.x, b.x + (a.x - b.x) * (p.date - b.date) / (a.date - b.date), b.x, a.x) AS value,
       CASE WHEN o.x IS NOT NULL THEN 'observed' WHEN n.x IS NOT NULL THEN 'city'
            WHEN a.x IS NOT NULL AND b.x IS NOT NULL THEN 'interpolated'
            WHEN a.x IS NOT NULL OR b.x IS NOT NULL THEN 'carried' END AS source
FROM spine p
LEFT JOIN seen o ON o.storeid = p.storeid AND o.date = p.date AND o.measure = p.measure
LEFT JOIN near n ON n.city = p.city AND n.date = p.date AND n.measure = p.measure
ASOF LEFT JOIN seen b ON b.storeid = p.storeid AND b.measure = p.measure AND b.date < p.date
ASOF LEFT JOIN seen a ON a.storeid = p.storeid AND a.measure = p.measure AND a.date > p.date"""

PRICE_RESPONSE = f"""WITH {CLEAN_SALES_CTE}, {CLEAN_PRICES_CTE},
rows AS (
  SELECT s.storeid, s.goodsid, price, ln(price) AS lp, ln(sale_qty) AS lq FROM clean_sales s
  JOIN clean_prices p ON p.storeid = s.storeid AND p.goodsid = s.goodsid AND p.date = s.date
  WHERE sale_qty > 0 AND price > 0
  QUALIFY price <= 10 * median(price) OVER (PARTITION BY s.storeid, s.goodsid)),
centred AS (
  SELECT *, lp - avg(lp) OVER w AS x, lq - avg(lq) OVER w AS y, min(price) OVER w < max(price) OVER w AS moved
  FROM rows WINDOW w AS (PARTITION BY storeid, goodsid)),
fits AS (SELECT goodsid, sum(x * y) / sum(x * x) AS slope FROM centred GROUP BY goodsid HAVING bool_or(moved))
SELECT goodsid, slope AS elasticity,
       CASE WHEN count(*) - count(DISTINCT storeid) - 1 > 0
            THEN sqrt(sum((y - slope * x) ** 2) / (count(*) - count(DISTINCT storeid) - 1) / sum(x * x)) END
         AS std_error,
       count(*) AS n_rows, count(DISTINCT storeid) AS n_series
FROM centred JOIN fits USING (goodsid) GROUP BY goodsid, slope"""

RELATED_GOODS = f"""WITH {CLEAN_SALES_CTE},
span AS (SELECT min(date) AS lo, max(date) AS hi FROM clean_sales),
daily AS (SELECT goodsid, date, ln(1 + sum(coalesce(sale_qty, 0))) AS y FROM clean_sales GROUP BY ALL
          HAVING sum(coalesce(sale_qty, 0)) > 0),
active AS (SELECT goodsid FROM daily GROUP BY ALL HAVING count(*) > 35),
days AS (SELECT CAST(unnest(generate_series(lo + 7, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
changes AS (
  SELECT goodsid, d.date, coalesce(a.y, 0) - coalesce(b.y, 0) AS x FROM active CROSS JOIN days d
  LEFT JOIN daily a USING (goodsid, date)
  LEFT JOIN daily b ON b.goodsid = active.goodsid AND b.date = d.date - 7),
unit AS (SELECT goodsid, date, x / sqrt(sum(x * x) OVER (PARTITION BY goodsid)) AS x FROM changes
         QUALIFY sum(x * x) OVER (PARTITION BY goodsid) > 0)
SELECT a.goodsid, CAST(row_number() OVER (PARTITION BY a.goodsid ORDER BY sum(a.x * b.x) DESC, b.goodsid) AS INT)
         AS rank, b.goodsid AS related_goodsid, sum(a.x * b.x) AS similarity
FROM unit a JOIN unit b ON b.date = a.date AND b.goodsid <> a.goodsid GROUP BY a.goodsid, b.goodsid
QUALIFY rank <= 10"""
