"""Reference SQL (DuckDB dialect) for lag and window features at the default
run date 2024-12-16, horizon 3, anchors T and T-7k (k = 1..10)."""

from shelfcast.operators.panel_sql import CONDITIONS_CTE, DENSE_CTE, PANEL_CTE, T
from shelfcast.sources.ingest_sql import CLEAN_SALES_CTE, PROMO_RULES_CTE

BANK_CTE = f"""{CLEAN_SALES_CTE}, {DENSE_CTE}, {PROMO_RULES_CTE},
ext_days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(
  CAST({T} - 140 AS TIMESTAMP), CAST({T} + 3 AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
ser AS (SELECT DISTINCT storeid, goodsid FROM dense),
covered AS (SELECT DISTINCT storeid, goodsid,
                   CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE)
                     AS date
            FROM promo_rules WHERE campaign_type_en IS NOT NULL),
yc AS (SELECT s.storeid, s.goodsid, e.date,
              CASE WHEN e.date < {T} THEN coalesce(d.sale_qty, 0.0) END AS y,
              CASE WHEN c.date IS NULL THEN 0.0 ELSE 1.0 END AS c
       FROM ser s CROSS JOIN ext_days e
       LEFT JOIN dense d ON d.storeid = s.storeid AND d.goodsid = s.goodsid AND d.date = e.date
       LEFT JOIN covered c ON c.storeid = s.storeid AND c.goodsid = s.goodsid
                          AND c.date = e.date),
anchors AS (SELECT CAST({T} - CAST(7 * k AS INTEGER) AS DATE) AS anchor FROM range(11) t(k)),
aged AS (SELECT yc.storeid, yc.goodsid, a.anchor, datediff('day', yc.date, a.anchor) AS age,
                yc.y, yc.c
         FROM yc JOIN anchors a ON yc.date >= a.anchor - 70 AND yc.date <= a.anchor + 3)"""

SIZES = "(VALUES (1), (2), (3), (5), (7), (14), (20), (30), (60)) v(n)"

_STATS_FROM = f"""
FROM aged CROSS JOIN {SIZES} CROSS JOIN (VALUES (0), (7)) h(s)
WHERE aged.age - h.s BETWEEN 1 AND v.n"""

ROLLING_STATS = f"""WITH {BANK_CTE},
w AS (SELECT storeid, goodsid, anchor, v.n, h.s, aged.age - h.s AS a, y {_STATS_FROM})
SELECT storeid, goodsid, anchor, CAST(n AS INTEGER) AS "window", CAST(s AS INTEGER) AS shift,
       avg(y) AS mean, quantile_cont(y, 0.5) AS median, min(y) AS min, max(y) AS max,
       CASE WHEN n > 1 THEN stddev_samp(y) END AS std,
       CASE WHEN n > 1 THEN (max(CASE WHEN a = 1 THEN y END) - max(CASE WHEN a = n THEN y END))
                            / (n - 1) END AS mean_diff
FROM w GROUP BY storeid, goodsid, anchor, n, s"""

DECAYED_SUM = f"""WITH {BANK_CTE},
w AS (SELECT storeid, goodsid, anchor, v.n, h.s, aged.age - h.s AS a, y {_STATS_FROM})
SELECT storeid, goodsid, anchor, CAST(n AS INTEGER) AS "window", CAST(s AS INTEGER) AS shift,
       sum(y * pow(0.9, a - 1)) AS decayed_sum
FROM w GROUP BY storeid, goodsid, anchor, n, s"""

PROMO_SPLIT_STATS = f"""WITH {BANK_CTE},
w AS (SELECT storeid, goodsid, anchor, v.n, aged.age AS a, y, c
      FROM aged CROSS JOIN {SIZES} WHERE aged.age BETWEEN 1 AND v.n)
SELECT storeid, goodsid, anchor, CAST(n AS INTEGER) AS "window",
       avg(CASE WHEN c > 0 THEN y END) AS promo_mean,
       coalesce(sum(CASE WHEN c > 0 THEN y * pow(0.9, a - 1) END), 0.0) AS promo_decayed,
       avg(CASE WHEN NOT c > 0 THEN y END) AS other_mean,
       coalesce(sum(CASE WHEN NOT c > 0 THEN y * pow(0.9, a - 1) END), 0.0) AS other_decayed
FROM w GROUP BY storeid, goodsid, anchor, n"""

ACTIVITY_RECENCY = f"""WITH {BANK_CTE},
sz AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (7), (14), (20), (30), (60)) v(n)),
w AS (SELECT storeid, goodsid, anchor, sz.n, aged.age AS a, 'y' AS variable, y AS x
      FROM aged CROSS JOIN sz WHERE aged.age BETWEEN 1 AND sz.n
      UNION ALL
      SELECT storeid, goodsid, anchor, sz.n, aged.age, 'c', c
      FROM aged CROSS JOIN sz WHERE aged.age BETWEEN 1 AND sz.n)
SELECT storeid, goodsid, anchor, CAST(n AS INTEGER) AS "window", variable,
       CAST(count(*) FILTER (WHERE x > 0) AS INTEGER) AS count,
       CAST(coalesce(min(CASE WHEN x > 0 THEN a END), n) AS INTEGER) AS last,
       CAST(coalesce(max(CASE WHEN x > 0 THEN a END), 0) AS INTEGER) AS first
FROM w GROUP BY storeid, goodsid, anchor, n, variable"""

COVARIATE_SUMS = f"""WITH {BANK_CTE}
SELECT storeid, goodsid, anchor,
       sum(CASE WHEN age BETWEEN 1 AND 20 THEN c ELSE 0 END) AS past_20,
       sum(CASE WHEN age BETWEEN 1 AND 30 THEN c ELSE 0 END) AS past_30,
       sum(CASE WHEN age BETWEEN 1 AND 60 THEN c ELSE 0 END) AS past_60,
       sum(CASE WHEN -age BETWEEN 1 AND 3 THEN c ELSE 0 END) AS next_a,
       sum(CASE WHEN -age BETWEEN 1 AND 2 THEN c ELSE 0 END) AS next_b,
       sum(CASE WHEN -age BETWEEN 1 AND 1 THEN c ELSE 0 END) AS next_c
FROM aged GROUP BY storeid, goodsid, anchor"""

UPCOMING_ACTIVITY = f"""WITH {BANK_CTE},
f AS (SELECT storeid, goodsid, anchor, -age AS o, c FROM aged)
SELECT storeid, goodsid, anchor,
       CAST(count(*) FILTER (WHERE o BETWEEN 1 AND 2 AND c > 0) AS INTEGER) AS count,
       CAST(coalesce(3 - min(CASE WHEN o BETWEEN 1 AND 2 AND c > 0 THEN o END), 0) AS INTEGER)
         AS first,
       CAST(coalesce(2 - (max(CASE WHEN o BETWEEN 1 AND 2 AND c > 0 THEN o END) - 1), 2)
            AS INTEGER) AS last
FROM f GROUP BY storeid, goodsid, anchor"""

WEEKDAY_MEANS = f"""WITH {BANK_CTE},
offs AS (SELECT CAST(o AS INTEGER) AS o FROM range(7) t(o))
SELECT storeid, goodsid, anchor, offs.o AS "offset",
       sum(CASE WHEN (age + offs.o) % 7 = 0 AND age + offs.o BETWEEN 7 AND 28 THEN y END) / 4.0
         AS mean_4,
       sum(CASE WHEN (age + offs.o) % 7 = 0 AND age + offs.o BETWEEN 7 AND 70 THEN y END) / 10.0
         AS mean_20
FROM aged CROSS JOIN offs GROUP BY storeid, goodsid, anchor, offs.o"""

OFFSETS_AND_LABELS = f"""WITH {BANK_CTE}
SELECT storeid, goodsid, anchor, CAST(-age AS INTEGER) AS "offset",
       CASE WHEN -age BETWEEN -2 AND -1 THEN y END AS y, c,
       CASE WHEN -age >= 0 THEN y END AS label
FROM aged WHERE -age BETWEEN -3 AND 2"""

def segment_lags_cte(source: str, name: str = "seg_lags") -> str:
    """CTEs numbering the segment spine of ``source`` and its long-form lags."""
    return f"""{name}_spine AS (
  SELECT date, seg, row_number() OVER (PARTITION BY seg ORDER BY date) AS idx
  FROM (SELECT DISTINCT date,
               CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'workday' END AS seg
        FROM {source})),
{name}_rows AS (SELECT s.*, sp.seg, sp.idx FROM {source} s
                JOIN {name}_spine sp ON sp.date = s.date),
{name} AS (
  SELECT p.date, p.storeid, p.goodsid, p.seg AS segment, CAST(l.k AS INTEGER) AS lag,
         coalesce(q.sale_qty, 0.0) AS sale_qty, coalesce(q.price, 0.0) AS price,
         coalesce(q.cost, 0.0) AS cost
  FROM {name}_rows p CROSS JOIN range(7) l(k)
  LEFT JOIN {name}_rows q ON q.storeid = p.storeid AND q.goodsid = p.goodsid
                         AND q.seg = p.seg AND q.idx = p.idx - l.k - 1
  WHERE p.idx > 7)"""


SEGMENT_LAGS = f"""WITH {PANEL_CTE}, {segment_lags_cte("panel")}
SELECT date, storeid, goodsid, segment, lag, sale_qty, price, cost FROM seg_lags"""

STORE_CONDITION_LAGS = f"""WITH {CONDITIONS_CTE}
SELECT c.storeid, c.date, CAST(l.k AS INTEGER) AS lag, coalesce(q.tem, 0.0) AS tem,
       coalesce(q.aqi, 0.0) AS aqi, coalesce(q.pre1h, 0.0) AS pre1h,
       CASE WHEN l.k <= 3 THEN coalesce(q.windspeed, 0.0) END AS windspeed,
       CASE WHEN l.k <= 3 THEN CAST(coalesce(q.day_type = 'work_day', false) AS INTEGER) END
         AS workday
FROM conditions c CROSS JOIN range(1, 8) l(k)
LEFT JOIN conditions q ON q.storeid = c.storeid AND q.date = c.date - CAST(l.k AS INTEGER)"""

PROMOTION_CURVE = f"""WITH {PROMO_RULES_CTE},
g AS (SELECT storeid, goodsid, start_date, end_date, min(effect_est) AS m,
             datediff('day', start_date, end_date) + 1 AS n
      FROM promo_rules WHERE effect_est IS NOT NULL
      GROUP BY storeid, goodsid, start_date, end_date),
r AS (SELECT g.*, CASE WHEN n <= 7 THEN CAST(floor(1.5 * n) AS INTEGER) ELSE n END AS len
      FROM g)
SELECT storeid, goodsid, start_date, end_date, CAST(k AS INTEGER) AS k,
       CAST(start_date + CAST(k AS INTEGER) AS DATE) AS date,
       CASE WHEN m = 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END
            ELSE exp(k * ln(m) - m - lgamma(k + 1)) END AS effect
FROM r, LATERAL (SELECT unnest(generate_series(0, len - 1)) AS k)"""
