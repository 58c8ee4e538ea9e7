"""Reference SQL (DuckDB dialect) for published forecasts, lags, periods and campaign effects
at the default run date 2024-12-16."""

from shelfcast.operators.baseline_sql import FORECAST_ERROR_REPORT
from shelfcast.operators.panel_sql import PANEL_CTE, T
from shelfcast.sources.ingest_sql import CLEAN_SALES_CTE, PROMO_RULES_CTE

PREDICTIONS_CTE = """latest AS (
  SELECT date_cur, created_at, model_version, upper(trim(storeid)) AS storeid, goodsid, pred_log
  FROM run_prediction QUALIFY created_at = max(created_at) OVER (PARTITION BY date_cur)),
numbered AS (
  SELECT * EXCLUDE (pred_log), unnest(pred_log) AS raw, unnest(range(len(pred_log))) AS i FROM latest),
predictions AS (
  SELECT date_cur, created_at, model_version, storeid, goodsid, CAST(date_cur + CAST(i AS INT) AS DATE) AS date,
         CASE WHEN NOT isnan(raw) THEN raw END AS x FROM numbered)"""

PUBLISHED_CTE = f"""{PREDICTIONS_CTE},
labels AS (
  SELECT g.date + 2 AS date_cur, goodsid,
         min(CASE WHEN d.name IS NULL THEN spname WHEN spname IS NULL THEN d.name
             ELSE d.name || ':' || spname END) AS goodsname
  FROM goods_snapshot g LEFT JOIN dept_snapshot d ON d.date = g.date AND d.deptid = g.deptid GROUP BY ALL),
winners AS (
  SELECT *, max(date) OVER (PARTITION BY date_cur) AS last_date FROM predictions
  QUALIFY row_number() OVER (PARTITION BY date_cur, storeid, goodsid, date
                             ORDER BY x DESC NULLS LAST, model_version) = 1),
published AS (
  SELECT w.date_cur, created_at AS time_create, w.date, storeid, w.goodsid, goodsname,
         CASE WHEN coalesce(x, 0) > 20 THEN 1e7 ELSE greatest(least(exp(coalesce(x, 0)) - 1, 1e7), 0) END
           AS pred_sale_volume,
         model_version || '#' || last_date AS model_param
  FROM winners w LEFT JOIN labels l ON l.date_cur = w.date_cur AND l.goodsid = w.goodsid)"""

FORECAST_PUBLISH = f"WITH {PUBLISHED_CTE} SELECT * FROM published"

SUPPLY_GAP = f"""WITH {PUBLISHED_CTE},
plan AS (SELECT DISTINCT date, upper(trim(storeid)) AS storeid, goodsid, cost, purchase_qty, date_cur
         FROM purchase_plan),
planned AS (SELECT date_cur, storeid, goodsid, date,
                   sum(CASE WHEN purchase_qty IS NULL OR isnan(purchase_qty) THEN 0 ELSE purchase_qty END) AS q
            FROM plan GROUP BY ALL)
SELECT f.date_cur, f.storeid, f.goodsid, count(*) AS n_days, sum(pred_sale_volume) AS forecast_qty,
       coalesce(sum(q), 0) AS planned_qty, count(q) AS n_planned_days,
       greatest(sum(pred_sale_volume) - coalesce(sum(q), 0), 0) AS shortfall
FROM published f LEFT JOIN planned p USING (date_cur, storeid, goodsid, date) GROUP BY ALL"""

PUBLISHED_FORECAST_ACCURACY = f"""WITH {PUBLISHED_CTE}, {CLEAN_SALES_CTE},
logs AS (SELECT date, storeid, goodsid, CASE WHEN sale_qty > 0 THEN ln(1 + sale_qty) ELSE 0 END AS y
         FROM clean_sales),
scored AS (
  SELECT p.*, p.date - p.date_cur AS lead, coalesce(s.y, 0) AS a,
         CASE WHEN p.date - p.date_cur < 7 THEN coalesce(w1.y, 0) + coalesce(w2.y, 0) + coalesce(w3.y, 0)
              + coalesce(w4.y, 0) ELSE 0 END / 4 AS b
  FROM published p
  LEFT JOIN logs s ON s.date = p.date AND s.storeid = p.storeid AND s.goodsid = p.goodsid
  LEFT JOIN logs w1 ON w1.date = p.date - 7 AND w1.storeid = p.storeid AND w1.goodsid = p.goodsid
  LEFT JOIN logs w2 ON w2.date = p.date - 14 AND w2.storeid = p.storeid AND w2.goodsid = p.goodsid
  LEFT JOIN logs w3 ON w3.date = p.date - 21 AND w3.storeid = p.storeid AND w3.goodsid = p.goodsid
  LEFT JOIN logs w4 ON w4.date = p.date - 28 AND w4.storeid = p.storeid AND w4.goodsid = p.goodsid
  WHERE p.date <= (SELECT max(date) FROM clean_sales)),
shelf AS (SELECT date + 2 AS date_cur, goodsid, min(keepdays) AS keepdays FROM goods_snapshot GROUP BY ALL),
errors AS (
  SELECT regexp_replace(model_param, '#[^#]*$', '') AS model_version, lead, a - ln(1 + pred_sale_volume) AS e,
         a - ln(1 + least(exp(b) - 1, 1e7)) AS e0, CASE WHEN keepdays < 3 THEN 1.25 ELSE 1 END AS w
  FROM scored LEFT JOIN shelf USING (date_cur, goodsid))
SELECT model_version, CAST(lead AS INT) AS lead, count(*) AS n_keys, avg(e * e) AS mse,
       sqrt(sum(w * e * e) / sum(w)) AS nwrmsle, avg(e0 * e0) AS baseline_mse
FROM errors GROUP BY ALL"""

HORIZON_UNPIVOT = f"""WITH {PREDICTIONS_CTE},
asked AS (SELECT DISTINCT date_cur, upper(trim(storeid)) AS storeid, goodsid, date FROM purchase_plan
          WHERE date >= date_cur)
SELECT date_cur, storeid, goodsid, date, coalesce(max(x), 0) AS pred_log
FROM asked LEFT JOIN predictions USING (date_cur, storeid, goodsid, date) GROUP BY ALL"""

SEGMENT_SPLIT = f"""WITH {PANEL_CTE}
SELECT date, storeid, goodsid, CASE WHEN isodow(date) > 5 THEN 'weekend' ELSE 'workday' END AS segment,
       CAST(dayofweek(date) AS INT) AS week, CASE WHEN sale_qty > 0 THEN ln(1 + sale_qty) ELSE 0 END AS log_sale,
       discount_degree, price, cost, purchase_qty
FROM panel WHERE date >= {T} - 730"""

GOODS_HISTORY = """WITH daily AS (
  SELECT goodsid, date, deptid, keepdays, spname FROM goods_snapshot
  QUALIFY row_number() OVER (PARTITION BY goodsid, date
    ORDER BY deptid NULLS LAST, keepdays NULLS LAST, spname NULLS LAST) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY goodsid ORDER BY date)
          - row_number() OVER (PARTITION BY goodsid, deptid, keepdays, spname ORDER BY date) AS run FROM daily),
periods AS (SELECT goodsid, run, deptid, keepdays, spname, min(date) AS valid_from, count(*) AS n_snapshots
            FROM runs GROUP BY ALL)
SELECT goodsid, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY goodsid ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       deptid, keepdays, spname, n_snapshots FROM periods"""

CAMPAIGN_UPLIFT = f"""WITH {CLEAN_SALES_CTE}, {PROMO_RULES_CTE},
span AS (SELECT min(date) AS lo, max(date) AS hi FROM clean_sales),
held AS (SELECT r.* FROM promo_rules r, span WHERE campaign_type_en IS NOT NULL
         AND start_date - 28 >= lo AND end_date <= hi),
days AS (SELECT promo_id, storeid, goodsid, start_date,
                CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS d FROM held),
b AS (SELECT promo_id, d, sum(coalesce(c.sale_qty, 0)) / 4 AS b
      FROM days CROSS JOIN (VALUES (1), (2), (3), (4)) w(k)
      LEFT JOIN clean_sales c ON c.storeid = days.storeid AND c.goodsid = days.goodsid
        AND c.date = start_date - 7 * k + CAST((d - start_date) % 7 AS INT) GROUP BY ALL),
m AS (SELECT promo_id, count(*) AS n_days, avg(coalesce(c.sale_qty, 0)) AS during_mean, avg(b) AS base_mean
      FROM days JOIN b USING (promo_id, d)
      LEFT JOIN clean_sales c ON c.storeid = days.storeid AND c.goodsid = days.goodsid AND c.date = d GROUP BY ALL)
SELECT promo_id, storeid, goodsid, campaign_type_en, n_days, during_mean, base_mean,
       during_mean - base_mean AS uplift, effect_est FROM held JOIN m USING (promo_id)"""

FORECAST_ERROR_PROFILE = f"""WITH report AS ({FORECAST_ERROR_REPORT}),
listed AS (SELECT date, NULL AS list_name, error, error_rate FROM report
           UNION ALL SELECT date, list_name, error, error_rate
           FROM report JOIN (SELECT DISTINCT goodsid, list_name FROM goods_watchlist) USING (goodsid)),
long AS (SELECT date, list_name, 'error' AS measure, error AS x FROM listed
         UNION ALL SELECT date, list_name, 'error_rate', error_rate FROM listed)
SELECT date, list_name, measure, count(*) AS n_rows, count(*) - count(x) AS n_null, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max FROM long GROUP BY ALL"""

REFER_EXPORT = r"""SELECT DISTINCT date, upper(trim(storeid)) AS storeid, CAST(goodsid AS VARCHAR) AS goodsid,
       vacancy_strategy, refer_strategy,
       CASE WHEN regexp_full_match(trim(weight), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(weight) AS DOUBLE) END
         AS refer_weight,
       CASE WHEN regexp_full_match(trim(threshold), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(threshold) AS DOUBLE)
       END AS refer_threshold FROM fill_weight"""


def _lags(entity: str, rows: str) -> str:
    """Lags of ``entity_id, date, value`` rows by the position of their dates."""
    lags = ", ".join(f"max(CASE WHEN v.i = d.i - {k + 1} THEN value END) AS before_{k:02d}" for k in range(7))
    return f"""SELECT '{entity}' AS entity, e.entity_id, d.date, {lags}
FROM (SELECT DISTINCT entity_id FROM {rows}) e
CROSS JOIN (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM {rows})) d
LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY date) AS i FROM {rows}) v
  ON v.entity_id = e.entity_id AND v.i BETWEEN d.i - 7 AND d.i - 1
WHERE d.i > 7 GROUP BY ALL"""


ENTITY_LAGS = f"""WITH {CLEAN_SALES_CTE},
by_goods AS (SELECT CAST(goodsid AS VARCHAR) AS entity_id, date, sum(sale_qty) AS value FROM clean_sales
             GROUP BY ALL HAVING value IS NOT NULL),
tills AS (SELECT DISTINCT upper(trim(storeid)) AS storeid, date, payvalue, num_pay FROM receipt_daily),
by_store AS (SELECT storeid AS entity_id, date, sum(CASE WHEN NOT isnan(payvalue) THEN payvalue END) AS value
             FROM tills GROUP BY ALL HAVING value IS NOT NULL)
{_lags('goods', 'by_goods')} UNION ALL {_lags('store', 'by_store')}"""
