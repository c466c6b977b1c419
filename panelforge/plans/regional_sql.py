"""Reference SQL for the regional queries, written for DuckDB over the raw
tables registered as views under their own names."""

CASE_REPORTS_INGEST = """
SELECT DISTINCT * REPLACE (CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date) FROM case_reports
"""

CASE_DATE_COVERAGE = """
SELECT prname, min(d) AS first_date, max(d) AS last_date, CAST(max(d) - min(d) AS INTEGER) AS span_days,
  count(DISTINCT d) AS n_days, (max(d) - min(d)) + 1 - count(DISTINCT d) AS missing_days, count(*) AS n_rows
FROM (SELECT prname, CAST(date AS DATE) AS d FROM case_reports) GROUP BY prname
"""

_INV_RANKED = """
SELECT row_number() OVER (ORDER BY name COLLATE "C") AS rank, name
FROM (SELECT DISTINCT province AS name FROM station_inventory)
"""

_CASE_RANKED = """
SELECT row_number() OVER (ORDER BY name COLLATE "C") AS rank, name
FROM (SELECT DISTINCT prname AS name FROM case_reports WHERE prname NOT IN ('All provinces', 'Returning travellers'))
"""

STATION_PROVINCE_PAIRING = f"""
SELECT CAST(a.rank AS INTEGER) AS rank, a.name AS inventory_name, b.name AS case_name
FROM ({_INV_RANKED}) a JOIN ({_CASE_RANKED}) b USING (rank)
"""

STATIONS_BY_PROVINCE = """
SELECT province AS Province, count(DISTINCT station_id) AS n_stations,
  list_sort(list(DISTINCT station_id)) AS station_ids
FROM station_inventory GROUP BY province
"""

WEATHER_STATION_COVERAGE = """
WITH w AS (SELECT *, CAST(date_time AS DATE) AS d FROM station_weather)
SELECT station_id, year, count(*) AS n_rows, count(DISTINCT d) AS n_days, min(d) AS first_date, max(d) AS last_date,
  count(DISTINCT CASE WHEN max_temp_c IS NOT NULL THEN d END) AS n_maxtemp,
  count(DISTINCT CASE WHEN total_precip_mm IS NOT NULL THEN d END) AS n_precip,
  count(DISTINCT CASE WHEN spd_of_max_gust_kmh IS NOT NULL THEN d END) AS n_gust
FROM w GROUP BY station_id, year
"""

WEATHER_STATION_ROLLUP = f"""
WITH pairs AS ({STATION_PROVINCE_PAIRING}),
st AS (
  SELECT DISTINCT s.station_id, p.case_name AS Province
  FROM station_inventory s JOIN pairs p ON s.province = p.inventory_name
),
r AS (
  SELECT DISTINCT * FROM station_weather WHERE date_time < '2021-03-08' AND year IN (2020, 2021)
)
SELECT st.Province, CAST(r.date_time AS DATE) AS Date,
  avg(max_temp_c) AS MaxTemp, avg(min_temp_c) AS MinTemp, avg(mean_temp_c) AS MeanTemp,
  avg(heat_deg_days_c) AS HeatDegDays, avg(cool_deg_days_c) AS CoolDegDays, avg(total_rain_mm) AS TotalRain,
  avg(total_precip_mm) AS TotalPrecip, avg(snow_on_grnd_cm) AS SnowOnGrnd, avg(dir_of_max_gust_10s_deg) AS DirOfMaxGust,
  avg(TRY_CAST(spd_of_max_gust_kmh AS DOUBLE)) AS SpdOfMaxGust
FROM r JOIN st USING (station_id)
GROUP BY st.Province, CAST(r.date_time AS DATE)
"""

WEATHER_INCREMENTAL_REFRESH = WEATHER_STATION_ROLLUP

_PANEL = f"""
WITH c AS ({CASE_REPORTS_INGEST}),
w AS ({WEATHER_STATION_ROLLUP})
SELECT c.*, w.* EXCLUDE (Province, Date)
FROM c JOIN w ON c.date = w.Date AND c.prname = w.Province
WHERE c.prname NOT IN ('All provinces', 'Returning travellers')
"""

TEMPERATURE_CASE_CORRELATION = f"""
WITH p AS ({_PANEL}),
g AS (
  SELECT prname, count(*) FILTER (WHERE MeanTemp IS NOT NULL AND numtoday IS NOT NULL) AS n_pairs,
    corr(MeanTemp, numtoday) AS r0,
    stddev_samp(CASE WHEN numtoday IS NOT NULL THEN MeanTemp END) AS sx,
    stddev_samp(CASE WHEN MeanTemp IS NOT NULL THEN numtoday END) AS sy
  FROM p GROUP BY GROUPING SETS ((prname), ())
)
SELECT prname, n_pairs, CASE WHEN n_pairs >= 2 AND sx > 0 AND sy > 0 THEN r0 END AS r FROM g
"""

_PROVINCE_CASES = f"""
SELECT * FROM ({CASE_REPORTS_INGEST}) WHERE prname NOT IN ('All provinces', 'Returning travellers')
"""

WEEKLY_REGIONAL_REPORT = f"""
WITH people AS (
  SELECT c.name AS prname, tous_ages
  FROM (SELECT *, row_number() OVER (ORDER BY province_avr COLLATE "C") AS rank FROM province_population) p
  JOIN ({_CASE_RANKED}) c USING (rank)
),
temps AS (
  SELECT Province AS prname, date_trunc('week', Date) AS week, avg(MeanTemp) AS mean_temp
  FROM ({WEATHER_STATION_ROLLUP}) GROUP BY ALL
),
rates AS (
  SELECT prname, CAST(date_trunc('week', date) AS DATE) AS week, count(DISTINCT date) AS n_days, sum(numtoday) AS new_cases,
    CASE WHEN any_value(tous_ages) <> 0 THEN 100000 * sum(numtoday) / any_value(tous_ages) END AS per_100k
  FROM ({_PROVINCE_CASES}) JOIN people USING (prname) GROUP BY ALL
)
SELECT r.prname, r.week, n_days, CAST(new_cases AS BIGINT) AS new_cases, per_100k, mean_temp,
  CASE WHEN per_100k IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM rates o WHERE o.week = r.week AND o.per_100k > r.per_100k) AS INTEGER) END AS rank
FROM rates r LEFT JOIN temps t ON t.prname = r.prname AND t.week = r.week
"""

_GAP_MEASURES = ["max_temp_c", "min_temp_c", "mean_temp_c", "heat_deg_days_c", "cool_deg_days_c", "total_rain_mm",
                 "total_precip_mm", "snow_on_grnd_cm"]


def _nearest(measure: str) -> str:
    """Value of a measure at the nearest station that has it that day."""
    return f"""
  SELECT a.station_id, a.date, '{measure}' AS measure, arg_min(b.{measure}, (d.metres, b.station_id)) AS value
  FROM readings a JOIN distances d ON d.a = a.station_id JOIN readings b ON b.station_id = d.b AND b.date = a.date
  WHERE a.{measure} IS NULL AND b.{measure} IS NOT NULL GROUP BY a.station_id, a.date"""


WEATHER_GAP_FILLING = f"""
WITH stations AS (SELECT DISTINCT station_id, province, radians(latitude) AS lat, radians(longitude) AS lon FROM station_inventory),
readings AS (
  SELECT DISTINCT station_id, CAST(date_time AS DATE) AS date, {", ".join(_GAP_MEASURES)}
  FROM station_weather WHERE date_time < '2021-03-08' AND station_id IN (SELECT station_id FROM stations)
),
distances AS (
  SELECT a.station_id AS a, b.station_id AS b,
    round(12742000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS metres
  FROM stations a JOIN stations b USING (province)
),
taken AS ({" UNION ALL ".join(map(_nearest, _GAP_MEASURES))}),
by_row AS (SELECT station_id, date, map_from_entries(list((measure, value))) AS taken, list_sort(list(measure)) AS filled FROM taken GROUP BY ALL)
SELECT station_id, date, {", ".join(f"coalesce({m}, taken['{m}']) AS {m}" for m in _GAP_MEASURES)}, coalesce(filled, []) AS filled
FROM readings LEFT JOIN by_row USING (station_id, date)
"""
