"""Reference SQL (DuckDB dialect) for the ingestion queries, over the raw
tables registered as views under their own names.  Tests run both engines on
the same files and compare.  The fragments are CTE bodies reused by the
reference SQL of later queries."""

# Clean sales: canonical store, no null goodsid, NaN as null, latest load wins.
CLEAN_SALES_CTE = """clean_sales AS (
  SELECT date, storeid, goodsid, sale_qty, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY date, storeid, goodsid
             ORDER BY updated_at DESC, sale_qty DESC NULLS LAST) AS rn
    FROM (SELECT date, upper(trim(storeid)) AS storeid, goodsid,
                 CASE WHEN isnan(sale_qty) THEN NULL ELSE sale_qty END AS sale_qty,
                 updated_at
          FROM sale_daily WHERE goodsid IS NOT NULL))
  WHERE rn = 1)"""

CLEAN_PRICES_CTE = """clean_prices AS (
  SELECT date, storeid, goodsid, coalesce(d, 0.0) AS discount_degree,
         CASE WHEN p > 0 THEN p END AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY date, storeid, goodsid
             ORDER BY updated_at DESC, p DESC NULLS LAST, d DESC NULLS LAST) AS rn
    FROM (SELECT date, upper(trim(storeid)) AS storeid, goodsid,
                 CASE WHEN isnan(discount_degree) THEN NULL ELSE discount_degree END AS d,
                 CASE WHEN isnan(price) THEN NULL ELSE price END AS p, updated_at
          FROM price_daily))
  WHERE rn = 1)"""

CLEAN_PURCHASES_CTE = """clean_purchases AS (
  SELECT date, storeid, goodsid, avg(cost) AS cost, sum(purchase_qty) AS purchase_qty,
         max(purchase_num_of_days) AS purchase_num_of_days, count(*) AS n_rows
  FROM (SELECT DISTINCT date, upper(trim(storeid)) AS storeid, goodsid,
               CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
               CASE WHEN isnan(purchase_qty) THEN NULL ELSE purchase_qty END AS purchase_qty,
               purchase_num_of_days
        FROM purchase_daily)
  GROUP BY date, storeid, goodsid)"""

PROMO_RULES_CTE = """promo_parsed AS (
  SELECT promo_id, upper(trim(storeid)) AS storeid, goodsid,
         CASE WHEN regexp_full_match(date_range, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(split_part(date_range, '_', 1) AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(date_range, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(split_part(date_range, '_', 2) AS DATE) END AS end_date,
         campaign_type_en, campaign_nm_en,
         CASE WHEN isnan(effect_est) THEN NULL ELSE effect_est END AS effect_est,
         coalesce(regexp_full_match(price_str, '[0-9]+@[0-9]+'), false) AS price_ok,
         price_str, rule_name
  FROM promo_plan),
promo_rules AS (
  SELECT promo_id, storeid, goodsid, start_date, end_date, campaign_type_en, campaign_nm_en,
         effect_est,
         CASE WHEN price_ok THEN CAST(split_part(price_str, '@', 1) AS DOUBLE) / 1000 END
           AS price_ordinary,
         CASE WHEN price_ok THEN CAST(split_part(price_str, '@', 2) AS DOUBLE) / 1000 END
           AS price_custom,
         price_ok, rule_name
  FROM promo_parsed
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)"""

SALE_INGEST = f"""WITH {CLEAN_SALES_CTE}
SELECT date, storeid, goodsid, sale_qty, updated_at FROM clean_sales"""

PRICE_INGEST = f"""WITH {CLEAN_PRICES_CTE}
SELECT date, storeid, goodsid, discount_degree, price FROM clean_prices"""

PURCHASE_INGEST = f"""WITH {CLEAN_PURCHASES_CTE}
SELECT date, storeid, goodsid, cost, purchase_qty, purchase_num_of_days, n_rows
FROM clean_purchases"""

PROMO_INGEST = f"""WITH {PROMO_RULES_CTE}
SELECT promo_id, storeid, goodsid, start_date, end_date, campaign_type_en, effect_est,
       price_ordinary, price_custom, price_ok
FROM promo_rules"""

DATA_QUALITY_REPORT = """WITH
s AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE goodsid IS NULL) AS null_goodsid,
             count(*) FILTER (WHERE sale_qty IS NULL OR isnan(sale_qty)) AS null_qty,
             count(*) FILTER (WHERE sale_qty < 0 AND NOT isnan(sale_qty)) AS negative_qty,
             count(*) FILTER (WHERE storeid <> upper(trim(storeid))) AS store_not_canonical
      FROM sale_daily),
s_rep AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM sale_daily
          GROUP BY date, storeid, goodsid, sale_qty, updated_at)),
s_sup AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM (
            SELECT DISTINCT date, upper(trim(storeid)) AS storeid, goodsid,
                   CASE WHEN isnan(sale_qty) THEN NULL ELSE sale_qty END AS q, updated_at
            FROM sale_daily WHERE goodsid IS NOT NULL) GROUP BY date, storeid, goodsid)),
p AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS null_price,
             count(*) FILTER (WHERE price <= 0 AND NOT isnan(price)) AS nonpositive_price
      FROM price_daily),
p_rep AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM price_daily
          GROUP BY date, storeid, goodsid, discount_degree, price, updated_at)),
p_sup AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM (
            SELECT DISTINCT date, upper(trim(storeid)) AS storeid, goodsid,
                   CASE WHEN isnan(discount_degree) THEN NULL ELSE discount_degree END AS d,
                   CASE WHEN isnan(price) THEN NULL ELSE price END AS p, updated_at
            FROM price_daily WHERE goodsid IS NOT NULL) GROUP BY date, storeid, goodsid)),
w AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE aqi < 0 AND NOT isnan(aqi)) AS aqi_negative,
             count(*) FILTER (WHERE aqi IS NULL OR isnan(aqi)) AS aqi_null
      FROM weather_daily),
w_rep AS (SELECT sum(c - 1) AS v FROM (SELECT count(*) AS c FROM weather_daily
          GROUP BY date, storeid, tem, windspeed, pre1h, rhu, aqi))
SELECT table_name, check_name, CAST(coalesce(bad_rows, 0) AS BIGINT) AS bad_rows,
       CAST(total_rows AS BIGINT) AS total_rows FROM (
  SELECT 'sale_daily' AS table_name, 'null_goodsid' AS check_name, null_goodsid AS bad_rows, total_rows FROM s
  UNION ALL SELECT 'sale_daily', 'null_qty', null_qty, total_rows FROM s
  UNION ALL SELECT 'sale_daily', 'negative_qty', negative_qty, total_rows FROM s
  UNION ALL SELECT 'sale_daily', 'repeated_row', (SELECT v FROM s_rep), total_rows FROM s
  UNION ALL SELECT 'sale_daily', 'superseded', (SELECT v FROM s_sup), total_rows FROM s
  UNION ALL SELECT 'sale_daily', 'store_not_canonical', store_not_canonical, total_rows FROM s
  UNION ALL SELECT 'price_daily', 'null_price', null_price, total_rows FROM p
  UNION ALL SELECT 'price_daily', 'nonpositive_price', nonpositive_price, total_rows FROM p
  UNION ALL SELECT 'price_daily', 'repeated_row', (SELECT v FROM p_rep), total_rows FROM p
  UNION ALL SELECT 'price_daily', 'superseded', (SELECT v FROM p_sup), total_rows FROM p
  UNION ALL SELECT 'weather_daily', 'aqi_negative', aqi_negative, total_rows FROM w
  UNION ALL SELECT 'weather_daily', 'aqi_null', aqi_null, total_rows FROM w
  UNION ALL SELECT 'weather_daily', 'repeated_row', (SELECT v FROM w_rep), total_rows FROM w)"""

LATE_ARRIVAL_AUDIT = """WITH r AS (
  SELECT date, upper(trim(storeid)) AS storeid, goodsid,
         datediff('day', date, CAST(timezone('UTC', updated_at) AS DATE)) - 1 AS delay
  FROM sale_daily),
k AS (SELECT date, storeid, goodsid, count(*) AS n,
             count(*) FILTER (WHERE delay >= 1) AS late, max(delay) AS md
      FROM r GROUP BY date, storeid, goodsid)
SELECT date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(late) AS BIGINT) AS n_late,
       CAST(max(md) AS INTEGER) AS max_delay, CAST(sum(n - 1) AS BIGINT) AS n_corrections
FROM k GROUP BY date"""
