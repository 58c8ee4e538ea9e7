"""Reference SQL (DuckDB dialect) for the panel and dimension queries at the
default run date 2024-12-16 (``T``), horizon 3 and 800 history days."""

from shelfcast.sources.ingest_sql import (CLEAN_PRICES_CTE, CLEAN_PURCHASES_CTE,
                                          CLEAN_SALES_CTE, PROMO_RULES_CTE)

T = "DATE '2024-12-16'"

PANEL_CTE = f"""{CLEAN_PRICES_CTE}, {CLEAN_SALES_CTE}, {CLEAN_PURCHASES_CTE},
panel AS (
  SELECT p.date, p.storeid, p.goodsid, coalesce(s.sale_qty, 0.0) AS sale_qty,
         p.discount_degree, coalesce(p.price, 0.0) AS price, coalesce(u.cost, 0.0) AS cost,
         coalesce(u.purchase_qty, 0.0) AS purchase_qty
  FROM clean_prices p
  LEFT JOIN clean_sales s ON s.date = p.date AND s.storeid = p.storeid AND s.goodsid = p.goodsid
  LEFT JOIN clean_purchases u ON u.date = p.date AND u.storeid = p.storeid
                             AND u.goodsid = p.goodsid
  WHERE p.date >= {T} - 800 AND p.date < {T})"""

GOODS_CTE = f"""goods_rows AS (
  SELECT DISTINCT goodsid, deptid, keepdays,
         trim(regexp_replace(spname, '[\\s　]+', ' ', 'g')) AS spname, unitname
  FROM goods_snapshot WHERE date = {T} - 2),
goods_best AS (
  SELECT goodsid, deptid, keepdays, spname, unitname FROM (
    SELECT *, row_number() OVER (PARTITION BY goodsid ORDER BY deptid ASC NULLS LAST,
             keepdays ASC NULLS FIRST, spname ASC NULLS FIRST, unitname ASC NULLS FIRST) AS rn
    FROM goods_rows) WHERE rn = 1),
dept_rows AS (
  SELECT deptid, min(name) AS dept_name, min(name_up1) AS dept_up1, min(name_up2) AS dept_up2
  FROM dept_snapshot WHERE date = {T} - 2 GROUP BY deptid),
goods_dim AS (
  SELECT g.goodsid, g.deptid, g.keepdays, g.spname, g.unitname, d.dept_name, d.dept_up1,
         d.dept_up2
  FROM goods_best g LEFT JOIN dept_rows d ON d.deptid = g.deptid)"""

CONDITIONS_CTE = """weather_mean AS (
  SELECT storeid, date, avg(tem) AS tem, avg(windspeed) AS windspeed, avg(pre1h) AS pre1h,
         avg(rhu) AS rhu, avg(aqi) AS aqi
  FROM (SELECT DISTINCT upper(trim(storeid)) AS storeid, date,
               CASE WHEN isnan(tem) THEN NULL ELSE tem END AS tem,
               CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
               CASE WHEN isnan(pre1h) THEN NULL ELSE pre1h END AS pre1h,
               CASE WHEN isnan(rhu) THEN NULL ELSE rhu END AS rhu,
               CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi
        FROM weather_daily)
  GROUP BY storeid, date),
conditions AS (
  SELECT w.storeid, w.date, coalesce(w.tem, 0.0) AS tem,
         coalesce(w.windspeed, 0.0) AS windspeed, coalesce(w.pre1h, 0.0) AS pre1h,
         coalesce(w.rhu, 0.0) AS rhu, coalesce(w.aqi, 0.0) AS aqi,
         CAST(coalesce(c.weekday, isodow(w.date)) AS INTEGER) AS weekday, c.term24_name_cn,
         coalesce(c.holiday_bylaw, 'Ordinary_day') AS holiday_bylaw,
         CASE WHEN coalesce(c.weekday, isodow(w.date)) BETWEEN 1 AND 5 THEN 'work_day'
              ELSE 'weekends' END AS day_type,
         CASE WHEN coalesce(w.aqi, 0.0) < 0 THEN NULL
              WHEN coalesce(w.aqi, 0.0) <= 50 THEN 'I'
              WHEN coalesce(w.aqi, 0.0) <= 100 THEN 'II'
              WHEN coalesce(w.aqi, 0.0) <= 200 THEN 'III'
              WHEN coalesce(w.aqi, 0.0) <= 300 THEN 'IV'
              ELSE 'V' END AS aqi_level
  FROM weather_mean w LEFT JOIN holiday_calendar c ON c.date = w.date)"""

LATEST_PRICE_CTE = f"""latest AS (
  SELECT storeid, goodsid,
         coalesce(max(CASE WHEN date = {T} - 1 THEN price END), avg(price)) AS price,
         CASE WHEN max(CASE WHEN date = {T} - 1 THEN price END) IS NOT NULL
              THEN coalesce(max(CASE WHEN date = {T} - 1 THEN discount_degree END), 0.0)
              ELSE 0.0 END AS discount_degree
  FROM clean_prices
  WHERE date >= {T} - 30 AND date < {T} AND price > 0
  GROUP BY storeid, goodsid)"""

SCHEDULE_CTE = """schedule AS (
  SELECT date, storeid, goodsid, price_ordinary, price_custom, rule_name, promo_id FROM (
    SELECT *, row_number() OVER (PARTITION BY date, storeid, goodsid
             ORDER BY start_date DESC, promo_id DESC) AS rn
    FROM (SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE)
                   AS date, storeid, goodsid, start_date, promo_id, price_ordinary,
                 price_custom, rule_name
          FROM promo_rules WHERE price_ok))
  WHERE rn = 1)"""

FORECAST_DAYS_CTE = f"""plan_days AS (
  SELECT DISTINCT date FROM purchase_plan WHERE date_cur = {T} AND date >= {T}),
forecast_days AS (
  SELECT date FROM plan_days WHERE (SELECT count(*) FROM plan_days) = 3
  UNION ALL
  SELECT CAST(d AS DATE) FROM generate_series(CAST({T} AS TIMESTAMP),
         CAST({T} + 2 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE (SELECT count(*) FROM plan_days) <> 3)"""

DENSE_CTE = f"""hist_sales AS (
  SELECT * FROM clean_sales WHERE date >= {T} - 800 AND date < {T}),
dense_days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(
    CAST(greatest((SELECT min(date) FROM hist_sales), {T} - 800) AS TIMESTAMP),
    CAST({T} - 1 AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
dense AS (
  SELECT s.storeid, s.goodsid, d.date, coalesce(h.sale_qty, 0.0) AS sale_qty,
         h.goodsid IS NOT NULL AS observed
  FROM (SELECT DISTINCT storeid, goodsid FROM hist_sales) s
  CROSS JOIN dense_days d
  LEFT JOIN hist_sales h ON h.storeid = s.storeid AND h.goodsid = s.goodsid
                        AND h.date = d.date)"""

DAILY_PANEL = f"""WITH {PANEL_CTE}
SELECT date, storeid, goodsid, sale_qty, discount_degree, price, cost, purchase_qty FROM panel"""

SELECT_ITEMS = f"""WITH {PANEL_CTE}
SELECT date, storeid, goodsid, sale_qty, price FROM panel"""

GOODS_DIMENSION = f"""WITH {GOODS_CTE}
SELECT goodsid, deptid, keepdays, spname, unitname, dept_name, dept_up1, dept_up2
FROM goods_dim"""

PLAN_VINTAGE_SCAN = f"""WITH issued AS (
  SELECT DISTINCT date, upper(trim(storeid)) AS storeid, goodsid,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         CASE WHEN isnan(purchase_qty) THEN NULL ELSE purchase_qty END AS purchase_qty
  FROM purchase_plan WHERE date_cur = {T} AND date >= {T}),
nd AS (SELECT count(DISTINCT date) AS n FROM issued)
SELECT date, storeid, goodsid, avg(cost) AS cost, sum(purchase_qty) AS purchase_qty,
       CAST(any_value(nd.n) AS BIGINT) AS n_dates, any_value(nd.n) = 3 AS plan_complete
FROM issued, nd GROUP BY date, storeid, goodsid"""

CONDITIONS_TIMELINE = f"""WITH both_parts AS (
  SELECT date, storeid, tem, windspeed, pre1h, rhu, aqi, 'observed' AS source
  FROM weather_daily WHERE date < {T}
  UNION ALL
  SELECT date, storeid, tem, windspeed, pre1h, rhu, aqi, 'forecast' AS source
  FROM condition_forecast WHERE date_cur = {T} AND date >= {T}),
d AS (SELECT DISTINCT upper(trim(storeid)) AS storeid, date, source,
             CASE WHEN isnan(tem) THEN NULL ELSE tem END AS tem,
             CASE WHEN isnan(windspeed) THEN NULL ELSE windspeed END AS windspeed,
             CASE WHEN isnan(pre1h) THEN NULL ELSE pre1h END AS pre1h,
             CASE WHEN isnan(rhu) THEN NULL ELSE rhu END AS rhu,
             CASE WHEN aqi >= 0 THEN aqi END AS aqi
      FROM both_parts)
SELECT storeid, date, avg(tem) AS tem, avg(windspeed) AS windspeed, avg(pre1h) AS pre1h,
       avg(rhu) AS rhu, avg(aqi) AS aqi, source
FROM d GROUP BY storeid, date, source"""

STORE_CONDITIONS = f"""WITH {CONDITIONS_CTE}
SELECT storeid, date, tem, windspeed, pre1h, rhu, aqi, weekday, term24_name_cn,
       holiday_bylaw, day_type, aqi_level FROM conditions"""

RECEIPT_FEATURES = """WITH r AS (
  SELECT storeid, date, sum(payvalue) AS payvalue, sum(num_pay) AS num_pay
  FROM (SELECT DISTINCT upper(trim(storeid)) AS storeid, date,
               CASE WHEN isnan(payvalue) THEN NULL ELSE payvalue END AS payvalue, num_pay
        FROM receipt_daily)
  GROUP BY storeid, date)
SELECT storeid, date + 1 AS date, payvalue AS payvalue_lag1,
       CAST(num_pay AS BIGINT) AS num_pay_lag1,
       CASE WHEN num_pay IS NULL OR num_pay = 0 THEN NULL
            ELSE payvalue / CAST(num_pay AS DOUBLE) END AS avg_ticket_lag1
FROM r"""

CALENDAR_FEATURES = """WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(
    CAST((SELECT min(date) FROM holiday_calendar) AS TIMESTAMP),
    CAST((SELECT max(date) FROM holiday_calendar) AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT d.date, CAST(day(d.date) AS INTEGER) AS day, CAST(month(d.date) AS INTEGER) AS month,
       CAST(year(d.date) AS INTEGER) AS year, CAST(dayofweek(d.date) AS INTEGER) AS week,
       CAST(dayofweek(d.date) = 0 AS INTEGER) AS week_0,
       CAST(dayofweek(d.date) = 1 AS INTEGER) AS week_1,
       CAST(dayofweek(d.date) = 2 AS INTEGER) AS week_2,
       CAST(dayofweek(d.date) = 3 AS INTEGER) AS week_3,
       CAST(dayofweek(d.date) = 4 AS INTEGER) AS week_4,
       CAST(dayofweek(d.date) = 5 AS INTEGER) AS week_5,
       CAST(dayofweek(d.date) = 6 AS INTEGER) AS week_6,
       CASE WHEN isodow(d.date) <= 5 THEN 'work_day' ELSE 'weekends' END AS day_type,
       coalesce(c.holiday_bylaw, 'Ordinary_day') AS holiday_bylaw
FROM days d LEFT JOIN holiday_calendar c ON c.date = d.date"""

CAMPAIGN_DAYS = f"""WITH {PROMO_RULES_CTE},
days AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date,
         storeid, goodsid, promo_id, campaign_type_en
  FROM promo_rules WHERE campaign_type_en IS NOT NULL),
codes AS (
  SELECT campaign_type_en, CAST(dense_rank() OVER (ORDER BY campaign_type_en) - 1 AS INTEGER)
           AS campaign_code
  FROM (SELECT DISTINCT campaign_type_en FROM promo_plan WHERE campaign_type_en IS NOT NULL)),
k AS (SELECT date, storeid, goodsid, count(DISTINCT promo_id) AS n_campaigns,
             min(campaign_type_en) AS campaign_type_en
      FROM days GROUP BY date, storeid, goodsid)
SELECT k.date, k.storeid, k.goodsid, CAST(k.n_campaigns AS BIGINT) AS n_campaigns,
       k.campaign_type_en, c.campaign_code
FROM k LEFT JOIN codes c ON c.campaign_type_en = k.campaign_type_en"""

PRICE_SCHEDULE = f"""WITH {PROMO_RULES_CTE}, {SCHEDULE_CTE}
SELECT date, storeid, goodsid, price_ordinary, price_custom, rule_name, promo_id FROM schedule"""

LATEST_PRICE = f"""WITH {CLEAN_PRICES_CTE}, {LATEST_PRICE_CTE}
SELECT storeid, goodsid, price, discount_degree FROM latest"""

FUTURE_PRICE_GRID = f"""WITH {CLEAN_PRICES_CTE}, {LATEST_PRICE_CTE}, {PROMO_RULES_CTE},
{SCHEDULE_CTE}, {FORECAST_DAYS_CTE}
SELECT f.date, l.storeid, l.goodsid,
       CASE WHEN s.price_custom IS NOT NULL AND s.price_custom <> 0 THEN s.price_custom
            ELSE l.price END AS price,
       l.discount_degree,
       coalesce(s.price_custom IS NOT NULL AND s.price_custom <> 0, false) AS scheduled
FROM latest l CROSS JOIN forecast_days f
LEFT JOIN schedule s ON s.date = f.date AND s.storeid = l.storeid AND s.goodsid = l.goodsid"""

DENSE_SERIES = f"""WITH {CLEAN_SALES_CTE}, {DENSE_CTE}
SELECT storeid, goodsid, date, sale_qty, observed FROM dense"""
