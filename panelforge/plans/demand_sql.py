"""Reference SQL for the demand queries, written for DuckDB over the raw
tables registered as views under their own names. Tests compare each Spark
query with its statement here."""

DEMAND_PANEL = """
SELECT date, store, item, max(sales) AS sales
FROM store_item_demand GROUP BY date, store, item
"""

DAILY_SERIES = f"""
WITH panel AS ({DEMAND_PANEL}),
bounds AS (SELECT store, item, min(date) AS lo, max(date) AS hi FROM panel GROUP BY store, item),
days AS (
  SELECT store, item, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
)
SELECT d.store, d.item, d.date, CAST(coalesce(p.sales, 0) AS BIGINT) AS sales
FROM days d LEFT JOIN panel p USING (store, item, date)
"""

DEMAND_DUPLICATE_AUDIT = """
SELECT date, store, item, count(*) AS n_rows,
       count(DISTINCT sales) + max(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS n_values
FROM store_item_demand GROUP BY date, store, item HAVING count(*) > 1
"""

DEMAND_NULL_AUDIT = """
SELECT 'date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(date) AS non_null,
       (count(*) - count(date)) / count(*) AS null_share FROM store_item_demand
UNION ALL SELECT 'store', 'bigint', count(*), count(store), (count(*) - count(store)) / count(*) FROM store_item_demand
UNION ALL SELECT 'item', 'bigint', count(*), count(item), (count(*) - count(item)) / count(*) FROM store_item_demand
UNION ALL SELECT 'sales', 'int', count(*), count(sales), (count(*) - count(sales)) / count(*) FROM store_item_demand
"""

DEMAND_SERIES_COVERAGE = f"""
WITH panel AS ({DEMAND_PANEL})
SELECT store, item, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) AS INTEGER) AS span_days, count(*) AS n_days,
       (max(date) - min(date)) + 1 - count(*) AS missing_days,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
FROM panel GROUP BY store, item
"""

DEMAND_DISTINCT_COUNTS = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT date, store, item FROM store_item_demand)) AS n_keys,
       count(DISTINCT store) AS n_stores, count(DISTINCT item) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT store, item FROM store_item_demand)) AS n_series,
       count(DISTINCT date) AS n_dates, min(date) AS first_date, max(date) AS last_date
FROM store_item_demand
"""

DEMAND_DAILY_TOTALS = f"""
WITH panel AS ({DEMAND_PANEL})
SELECT 'total' AS level, NULL::BIGINT AS store, NULL::BIGINT AS item, date,
       CAST(sum(coalesce(sales, 0)) AS BIGINT) AS sales FROM panel GROUP BY date
UNION ALL
SELECT 'store', store, NULL, date, CAST(sum(coalesce(sales, 0)) AS BIGINT) FROM panel GROUP BY store, date
UNION ALL
SELECT 'item', NULL, item, date, CAST(sum(coalesce(sales, 0)) AS BIGINT) FROM panel GROUP BY item, date
"""

STORE_DAILY_SERIES = f"""
WITH panel AS ({DEMAND_PANEL}),
per_store AS (SELECT store, date, sum(coalesce(sales, 0)) AS sales FROM panel GROUP BY store, date),
bounds AS (SELECT store, min(date) AS lo, max(date) AS hi FROM per_store GROUP BY store),
days AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
filled AS (
  SELECT d.store, d.date, CAST(coalesce(p.sales, 0) AS BIGINT) AS sales
  FROM days d LEFT JOIN per_store p USING (store, date)
)
SELECT store, date, sales,
       lag(sales, 7) OVER (PARTITION BY store ORDER BY date) AS sales_lag7,
       CASE WHEN row_number() OVER (PARTITION BY store ORDER BY date) >= 7
            THEN avg(sales) OVER (PARTITION BY store ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       END AS mean7
FROM filled
"""

YEARLY_MEAN_DAILY_SALES = f"""
WITH panel AS ({DEMAND_PANEL}),
s AS (SELECT store, date, sum(coalesce(sales, 0)) AS v FROM panel GROUP BY store, date),
i AS (SELECT item, date, sum(coalesce(sales, 0)) AS v FROM panel GROUP BY item, date)
SELECT 'store' AS level, store, NULL::BIGINT AS item, CAST(year(date) AS INTEGER) AS year,
       count(*) AS n_days, avg(v) AS mean_daily_sales FROM s GROUP BY store, year(date)
UNION ALL
SELECT 'item', NULL, item, CAST(year(date) AS INTEGER), count(*), avg(v) FROM i GROUP BY item, year(date)
"""

SERIES_RESAMPLE_DAILY = DAILY_SERIES

DEMAND_CALENDAR_FEATURES = f"""
WITH panel AS ({DEMAND_PANEL})
SELECT date, store, item, sales, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS weekday, CAST(quarter(date) AS INTEGER) AS quarter
FROM panel
"""

SERIES_LAG_FEATURES = f"""
WITH s AS ({DAILY_SERIES})
SELECT store, item, date, sales,
  lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2, lag(sales, 3) OVER w AS lag_3,
  lag(sales, 4) OVER w AS lag_4, lag(sales, 5) OVER w AS lag_5, lag(sales, 6) OVER w AS lag_6,
  lag(sales, 7) OVER w AS lag_7
FROM s WINDOW w AS (PARTITION BY store, item ORDER BY date)
"""

SERIES_ROLLING_STATS = f"""
WITH s AS ({DAILY_SERIES}),
r AS (SELECT *, row_number() OVER (PARTITION BY store, item ORDER BY date) AS rn FROM s)
SELECT store, item, date, sales,
  CASE WHEN rn >= 7 THEN avg(sales) OVER w7 END AS mean_7,
  CASE WHEN rn >= 7 THEN max(sales) OVER w7 END AS max_7,
  CASE WHEN rn >= 7 THEN min(sales) OVER w7 END AS min_7,
  CASE WHEN rn >= 7 THEN stddev_samp(sales) OVER w7 END AS std_7,
  CASE WHEN rn >= 365 THEN avg(sales) OVER w365 END AS mean_365,
  CASE WHEN rn >= 365 THEN stddev_samp(sales) OVER w365 END AS std_365
FROM r
WINDOW w7 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w365 AS (PARTITION BY store, item ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
"""

SERIES_DIFFERENCES = f"""
WITH s AS ({DAILY_SERIES})
SELECT store, item, date, sales,
  sales - lag(sales, 1) OVER w AS diff_1, sales - lag(sales, 7) OVER w AS diff_7
FROM s WINDOW w AS (PARTITION BY store, item ORDER BY date)
"""

DEMAND_TEMPORAL_SPLIT = f"""
WITH s AS ({DAILY_SERIES})
SELECT store, item, date, sales, CASE WHEN date <= DATE '2017-09-30' THEN 'train' ELSE 'test' END AS split FROM s
"""

SERIES_FORECAST_HORIZON = f"""
WITH s AS ({DAILY_SERIES}),
k AS (SELECT DISTINCT store, item FROM s),
f AS (
  SELECT store, item, CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-03-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM k
),
a AS (
  SELECT store, item, date, sales, false AS is_future FROM s
  UNION ALL SELECT store, item, date, NULL::BIGINT, true FROM f
)
SELECT store, item, date, sales, is_future, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS weekday, CAST(weekofyear(date) AS INTEGER) AS week
FROM a
"""

STORE_BOX_STATS = f"""
WITH panel AS ({DEMAND_PANEL}),
v AS (SELECT store, sales FROM panel WHERE sales IS NOT NULL),
q AS (
  SELECT store, count(*) AS n, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
         quantile_cont(sales, 0.75) AS q3
  FROM v GROUP BY store
)
SELECT q.store, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(CASE WHEN v.sales >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.sales END) AS lower_whisker,
  max(CASE WHEN v.sales <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.sales END) AS upper_whisker,
  count(CASE WHEN v.sales < q.q1 - 1.5 * (q.q3 - q.q1) OR v.sales > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM q JOIN v USING (store) GROUP BY q.store, q.n, q.q1, q.median, q.q3
"""
