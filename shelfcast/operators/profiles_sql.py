"""Reference SQL (DuckDB dialect) for profiles, roll-ups and business columns at
the default run date 2024-12-16 and horizon 3."""

from shelfcast.operators.panel_sql import CONDITIONS_CTE, GOODS_CTE, PANEL_CTE, T
from shelfcast.sources.ingest_sql import CLEAN_SALES_CTE


def _describe(value: str) -> str:
    return (f"CAST(count({value}) AS BIGINT) AS count, avg({value}) AS mean, "
            f"stddev_samp({value}) AS std, min({value}) AS min, "
            f"quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS q50, "
            f"quantile_cont({value}, 0.75) AS q75, max({value}) AS max")


CONDITIONAL_PROFILE = f"""WITH {PANEL_CTE}, {CONDITIONS_CTE},
j AS (SELECT p.*, c.day_type, c.aqi_level FROM panel p
      LEFT JOIN conditions c ON c.storeid = p.storeid AND c.date = p.date),
g AS (SELECT 'goods' AS grouping, goodsid, CAST(NULL AS VARCHAR) AS condition, * EXCLUDE (goodsid)
      FROM j
      UNION ALL SELECT 'day_type', goodsid, day_type, * EXCLUDE (goodsid) FROM j
      UNION ALL SELECT 'aqi_level', goodsid, aqi_level, * EXCLUDE (goodsid) FROM j),
l AS (SELECT grouping, goodsid, condition, 'sale_qty' AS measure, abs(sale_qty) AS x FROM g
      UNION ALL SELECT grouping, goodsid, condition, 'price', abs(price) FROM g
      UNION ALL SELECT grouping, goodsid, condition, 'discount_degree', abs(discount_degree) FROM g
      UNION ALL SELECT grouping, goodsid, condition, 'cost', abs(cost) FROM g
      UNION ALL SELECT grouping, goodsid, condition, 'purchase_qty', abs(purchase_qty) FROM g)
SELECT grouping, goodsid, condition, measure, {_describe('x')}, count(x) > 35 AS enough
FROM l GROUP BY grouping, goodsid, condition, measure"""

STOCK_PROFILE = f"""WITH {PANEL_CTE},
l AS (SELECT goodsid, 'storage_0' AS measure, 1.0 * (purchase_qty - sale_qty) AS x FROM panel
      UNION ALL SELECT goodsid, 'storage_1', 2.0 * (purchase_qty - sale_qty) FROM panel
      UNION ALL SELECT goodsid, 'storage_2', 3.0 * (purchase_qty - sale_qty) FROM panel)
SELECT goodsid, measure, {_describe('x')}, count(x) > 35 AS enough
FROM l GROUP BY goodsid, measure"""

SERIES_PROFILE = f"""WITH {PANEL_CTE},
pos AS (SELECT * FROM panel WHERE sale_qty > 0 AND price > 0),
l AS (SELECT storeid, goodsid, 'sale_qty' AS measure, sale_qty AS x FROM pos
      UNION ALL SELECT storeid, goodsid, 'price', price FROM pos)
SELECT storeid, goodsid, measure, {_describe('x')} FROM l GROUP BY storeid, goodsid, measure"""

HIERARCHY_ROLLUP = f"""WITH {PANEL_CTE}, {GOODS_CTE},
j AS (SELECT p.goodsid, g.keepdays, p.storeid, p.date,
             CASE WHEN p.sale_qty > 0 THEN ln(1 + p.sale_qty) ELSE 0.0 END AS y,
             CASE WHEN p.discount_degree > 0 THEN 1 ELSE 0 END AS promo, p.price,
             p.discount_degree
      FROM panel p LEFT JOIN goods_dim g ON g.goodsid = p.goodsid)
SELECT 'goods' AS level, goodsid, CAST(NULL AS INTEGER) AS keepdays,
       CAST(NULL AS VARCHAR) AS storeid, date, sum(y) AS log_sales_sum,
       CAST(sum(promo) AS BIGINT) AS promo_sum, sum(price) AS price_sum,
       sum(discount_degree) AS discount_sum
FROM j GROUP BY goodsid, date
UNION ALL
SELECT 'keepdays', CAST(NULL AS BIGINT), keepdays, storeid, date, sum(y),
       CAST(sum(promo) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM j GROUP BY keepdays, storeid, date"""

UNIT_SCALE = f"""WITH {PANEL_CTE},
m AS (SELECT storeid, goodsid, avg(sale_qty) AS raw_mean FROM panel GROUP BY storeid, goodsid)
SELECT p.date, p.storeid, p.goodsid,
       CASE WHEN p.sale_qty >= 100 THEN p.sale_qty / 1000.0 ELSE p.sale_qty END
         AS sale_qty_scaled,
       m.raw_mean, CASE WHEN m.raw_mean < 100 THEN 1.0 ELSE 1000.0 END AS unit_factor
FROM panel p JOIN m ON m.storeid = p.storeid AND m.goodsid = p.goodsid"""

COVERAGE_CHECK = f"""WITH {PANEL_CTE},
h AS (SELECT DISTINCT date FROM panel),
pl AS (SELECT DISTINCT date FROM purchase_plan WHERE date_cur = {T} AND date >= {T}),
c AS (SELECT (SELECT count(*) FROM h) AS n_history, (SELECT count(*) FROM pl) AS n_plan,
             (SELECT count(*) FROM (SELECT date FROM h UNION SELECT date FROM pl)) AS n_panel)
SELECT CAST(n_history AS BIGINT) AS n_history, CAST(n_plan AS BIGINT) AS n_plan,
       CAST(n_panel AS BIGINT) AS n_panel, n_history + n_plan = n_panel AS adds_up,
       n_plan = 3 AS plan_ok
FROM c"""

PEAK_FORECAST_AQI = f"""WITH st AS (
  SELECT upper(trim(storeid)) AS storeid, lower(trim(city)) AS city FROM store_master),
fc AS (SELECT upper(trim(storeid)) AS storeid, date,
              CASE WHEN aqi >= 0 AND NOT isnan(aqi) THEN aqi END AS aqi
       FROM condition_forecast WHERE date_cur = {T}),
bc AS (SELECT st.city, fc.date, max(fc.aqi) AS peak_aqi FROM fc JOIN st ON st.storeid = fc.storeid
       GROUP BY st.city, fc.date)
SELECT st.storeid, st.city, bc.date, bc.peak_aqi FROM st JOIN bc ON bc.city = st.city"""

AQI_LEVEL_FORECAST = f"""WITH a AS (
  SELECT upper(trim(storeid)) AS storeid, date,
         max(CASE WHEN isnan(aqi) THEN NULL ELSE aqi END) AS aqi
  FROM condition_forecast WHERE date_cur = {T} GROUP BY 1, 2)
SELECT storeid, date, aqi,
       CASE WHEN aqi < 0 THEN NULL WHEN aqi <= 50 THEN 'I' WHEN aqi <= 100 THEN 'II'
            WHEN aqi <= 200 THEN 'III' WHEN aqi <= 300 THEN 'IV' WHEN aqi > 300 THEN 'V'
       END AS aqi_level
FROM a"""

BUSINESS_FLAGS = f"""WITH {PANEL_CTE}, {GOODS_CTE}
SELECT p.date, p.storeid, p.goodsid, CAST(p.cost > 0 AS INTEGER) AS cost_flag,
       CAST(p.discount_degree > 0 AS INTEGER) AS onpromotion,
       CAST(coalesce(g.keepdays < 3, false) AS INTEGER) AS perishable,
       1.0 + 0.25 * CAST(coalesce(g.keepdays < 3, false) AS INTEGER) AS weight
FROM panel p LEFT JOIN goods_dim g ON g.goodsid = p.goodsid"""

COMFORT_INDEX = f"""WITH {CONDITIONS_CTE}
SELECT storeid, date,
       (1.818 * tem + 18.18) * (0.88 + 0.002 * rhu)
       + CASE WHEN tem = 45 THEN NULL ELSE (tem - 32) / (45 - tem) END
       - (3.2 * windspeed + 18.2) AS di
FROM conditions"""

LOG_TARGET = f"""WITH {CLEAN_SALES_CTE},
l AS (SELECT date, storeid, goodsid,
             CASE WHEN sale_qty > 0 THEN ln(1 + sale_qty) ELSE 0.0 END AS log_sale
      FROM clean_sales)
SELECT date, storeid, goodsid, log_sale, least(greatest(exp(log_sale) - 1, 0.0), 1e7) AS restored
FROM l"""
