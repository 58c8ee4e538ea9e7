"""Reference SQL (DuckDB dialect) for the time split, encoders and the mail
report format at the default run date 2024-12-16."""

from shelfcast.operators.baseline_sql import FORECAST_CTE
from shelfcast.operators.panel_sql import CONDITIONS_CTE, GOODS_CTE, PANEL_CTE, T

SPLIT_CTE = f"""split AS (
  SELECT date, storeid, goodsid,
         CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'workday' END AS segment,
         CASE WHEN date >= {T} - 80 THEN 'validation' ELSE 'train' END AS role
  FROM panel
  WHERE date >= CASE WHEN isodow(date) >= 6 THEN {T} - 521 ELSE {T} - 209 END)"""

TIME_SPLIT = f"""WITH {PANEL_CTE}, {SPLIT_CTE}
SELECT date, storeid, goodsid, segment, role FROM split"""

LABEL_ENCODE = f"""WITH {GOODS_CTE},
sp AS (SELECT spname, CAST(dense_rank() OVER (ORDER BY spname) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT spname FROM goods_dim WHERE spname IS NOT NULL)),
un AS (SELECT unitname, CAST(dense_rank() OVER (ORDER BY unitname) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT unitname FROM goods_dim WHERE unitname IS NOT NULL)),
dn AS (SELECT dept_name, CAST(dense_rank() OVER (ORDER BY dept_name) - 1 AS INTEGER) AS c
       FROM (SELECT DISTINCT dept_name FROM goods_dim WHERE dept_name IS NOT NULL))
SELECT g.goodsid, sp.c AS spname_code, un.c AS unitname_code, dn.c AS dept_name_code
FROM goods_dim g LEFT JOIN sp ON sp.spname = g.spname LEFT JOIN un ON un.unitname = g.unitname
LEFT JOIN dn ON dn.dept_name = g.dept_name"""

STANDARDIZE = f"""WITH {PANEL_CTE}, {SPLIT_CTE},
j AS (SELECT s.role, p.* FROM split s JOIN panel p
        ON p.date = s.date AND p.storeid = s.storeid AND p.goodsid = s.goodsid),
st AS (SELECT avg(sale_qty) AS m1, stddev_pop(sale_qty) AS s1, avg(price) AS m2,
              stddev_pop(price) AS s2, avg(discount_degree) AS m3,
              stddev_pop(discount_degree) AS s3, avg(cost) AS m4, stddev_pop(cost) AS s4,
              avg(purchase_qty) AS m5, stddev_pop(purchase_qty) AS s5
       FROM j WHERE role = 'train')
SELECT date, storeid, goodsid, role,
       CASE WHEN s1 > 0 THEN (sale_qty - m1) / s1 ELSE 0.0 END AS sale_qty_z,
       CASE WHEN s2 > 0 THEN (price - m2) / s2 ELSE 0.0 END AS price_z,
       CASE WHEN s3 > 0 THEN (discount_degree - m3) / s3 ELSE 0.0 END AS discount_degree_z,
       CASE WHEN s4 > 0 THEN (cost - m4) / s4 ELSE 0.0 END AS cost_z,
       CASE WHEN s5 > 0 THEN (purchase_qty - m5) / s5 ELSE 0.0 END AS purchase_qty_z
FROM j, st"""

ENCODING_CTE = f"""{PANEL_CTE}, {SPLIT_CTE}, {CONDITIONS_CTE}, {GOODS_CTE},
rows AS (SELECT s.date, s.storeid, s.goodsid, s.role, p.price, p.discount_degree,
                c.day_type, c.aqi_level, c.tem, g.unitname
         FROM split s JOIN panel p
           ON p.date = s.date AND p.storeid = s.storeid AND p.goodsid = s.goodsid
         LEFT JOIN conditions c ON c.storeid = s.storeid AND c.date = s.date
         LEFT JOIN goods_dim g ON g.goodsid = s.goodsid),
dict_parts AS (
  SELECT DISTINCT 'aqi_level' AS field, aqi_level AS value, 0 AS tail FROM rows
    WHERE role = 'train' AND aqi_level IS NOT NULL
  UNION ALL SELECT 'aqi_level', '<unseen>', 1
  UNION ALL SELECT DISTINCT 'day_type', day_type, 0 FROM rows
    WHERE role = 'train' AND day_type IS NOT NULL
  UNION ALL SELECT 'day_type', '<unseen>', 1
  UNION ALL SELECT 'discount_degree', NULL, 0
  UNION ALL SELECT 'price', NULL, 0
  UNION ALL SELECT DISTINCT 'storeid', storeid, 0 FROM rows
    WHERE role = 'train' AND storeid IS NOT NULL
  UNION ALL SELECT 'storeid', '<unseen>', 1
  UNION ALL SELECT 'tem', NULL, 0
  UNION ALL SELECT DISTINCT 'unitname', unitname, 0 FROM rows
    WHERE role = 'train' AND unitname IS NOT NULL
  UNION ALL SELECT 'unitname', '<unseen>', 1),
dict AS (SELECT field, value,
                CAST(row_number() OVER (ORDER BY field, tail, value) - 1 AS INTEGER) AS index
         FROM dict_parts)"""

FEATURE_DICTIONARY = f"""WITH {ENCODING_CTE}
SELECT field, value, index FROM dict"""


def _idx(field: str) -> str:
    return (f"coalesce((SELECT index FROM dict d WHERE d.field = '{field}' AND d.value = r.{field}),"
            f" (SELECT index FROM dict d WHERE d.field = '{field}' AND d.value = '<unseen>'))")


def _num(field: str) -> str:
    return f"(SELECT index FROM dict d WHERE d.field = '{field}')"


INDEX_VALUE_ENCODE = f"""WITH {ENCODING_CTE}
SELECT r.date, r.storeid, r.goodsid,
       [{_idx('aqi_level')}, {_idx('day_type')}, {_num('discount_degree')}, {_num('price')},
        {_idx('storeid')}, {_num('tem')}, {_idx('unitname')}] AS feat_index,
       [1.0, 1.0, coalesce(r.discount_degree, 0.0), coalesce(r.price, 0.0), 1.0,
        coalesce(r.tem, 0.0), 1.0] AS feat_value
FROM rows r"""

REPORT_FORMAT = f"""WITH {FORECAST_CTE},
actual AS (SELECT date, storeid, goodsid, coalesce(sale_qty, 0.0) AS sale_qty
           FROM clean_sales WHERE date >= {T} AND date < {T} + 3),
rep AS (
  SELECT a.date, a.storeid, a.goodsid, a.sale_qty - f.pred_sale_volume AS error,
         CASE WHEN a.sale_qty <> 0 THEN abs((a.sale_qty - f.pred_sale_volume) / a.sale_qty) END
           AS error_rate
  FROM actual a
  LEFT JOIN forecast f ON f.date = a.date AND f.storeid = a.storeid AND f.goodsid = a.goodsid),
st AS (SELECT upper(trim(storeid)) AS storeid, lower(trim(city)) AS city FROM store_master)
SELECT r.date, r.storeid, r.goodsid,
       CASE WHEN r.error_rate IS NULL THEN 'n.a.'
            ELSE printf('%.2f%%', round(r.error_rate * 100, 2)) END AS rate_text,
       ['星期一', '星期二', '星期三', '星期四', '星期五', '星期六', '星期日'][isodow(r.date)]
         AS weekday_cn,
       round(coalesce(r.error, 0.0), 2) AS error_2dp,
       st.city || '/dt-' || strftime(r.date, '%Y-%m-%d') AS report_path
FROM rep r LEFT JOIN st ON st.storeid = r.storeid"""
