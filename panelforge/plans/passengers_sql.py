"""Reference SQL for the passenger queries, written for DuckDB over the raw
tables registered as views under their own names."""

BANDS = """
SELECT *,
  CASE WHEN Age >= 0 AND Age <= 12 THEN 'Child' WHEN Age > 12 AND Age <= 18 THEN 'Teen'
       WHEN Age > 18 AND Age <= 65 THEN 'Adult' WHEN Age > 65 AND Age <= 80 THEN 'Senior' END AS Cat_age,
  CASE WHEN Fare >= 0 AND Fare <= 15 THEN 'LowPrice' WHEN Fare > 15 AND Fare <= 30 THEN 'MiddlePrice'
       WHEN Fare > 30 AND Fare <= 150 THEN 'HighPrice' WHEN Fare > 150 AND Fare <= 550 THEN 'Suite' END AS Cat_fare
FROM passengers
"""

TITLED = f"""
WITH b AS ({BANDS}),
t AS (
  SELECT *, nullif(regexp_extract(Name, '(^|\\s)([^\\s]*\\.[^\\s]*)', 2), '') AS raw_title FROM b
)
SELECT * EXCLUDE (raw_title),
  CASE WHEN raw_title IS NULL THEN NULL ELSE substr(raw_title, 1, length(raw_title) - 1) END AS plain_title
FROM t
"""

TITLES = f"""
WITH t AS ({TITLED})
SELECT *,
  CASE WHEN plain_title = 'Master' AND Sex = 'male' AND Cat_age = 'Child' THEN 'Boy'
       WHEN plain_title = 'Miss' AND Sex = 'female' AND Cat_age = 'Child' THEN 'Girl'
       WHEN plain_title = 'Mr' AND Sex = 'male' AND Cat_age = 'Senior' THEN 'Sr'
       WHEN plain_title = 'Mrs' AND Sex = 'female' AND Cat_age = 'Senior' THEN 'Srs'
       ELSE plain_title END AS Title
FROM t
"""

PASSENGER_BANDS = f"SELECT PassengerId, Cat_age, Cat_fare FROM ({BANDS})"

PASSENGER_TITLES = f"SELECT PassengerId, Title FROM ({TITLES})"

IMPUTE_EMBARKED_MODE = """
WITH m AS (
  SELECT Embarked AS mode FROM passengers WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked COLLATE "C" LIMIT 1
)
SELECT PassengerId, coalesce(Embarked, (SELECT mode FROM m)) AS Embarked FROM passengers
"""

BAND_FILLED = f"""
WITH t AS ({TITLES}),
c AS (SELECT Title, Cat_age, count(*) AS n FROM t WHERE Cat_age IS NOT NULL AND Title IS NOT NULL GROUP BY 1, 2),
m AS (SELECT Title, arg_min(Cat_age, (-n, Cat_age)) AS mode FROM c GROUP BY Title)
SELECT t.* EXCLUDE (Cat_age), coalesce(t.Cat_age, m.mode) AS Cat_age FROM t LEFT JOIN m USING (Title)
"""

IMPUTE_AGE_BAND_BY_TITLE = f"SELECT PassengerId, Title, Cat_age FROM ({BAND_FILLED})"

IMPUTE_AGE_BY_BAND_MEAN = f"""
WITH f AS ({BAND_FILLED}),
m AS (SELECT Cat_age, avg(Age) AS mean FROM f WHERE Cat_age IS NOT NULL GROUP BY Cat_age)
SELECT PassengerId, f.Cat_age,
  coalesce(Age, CASE WHEN f.Cat_age IS NOT NULL THEN round(m.mean, 1) END) AS Age
FROM f LEFT JOIN m USING (Cat_age)
"""

DECK_DONOR_IMPUTATION = f"""
WITH b AS (SELECT *, coalesce(substr(Cabin, 1, 1), 'n') AS deck FROM ({BANDS})),
c AS (
  SELECT Cat_fare, Pclass, deck, count(*) AS n FROM b
  WHERE deck IN ('A', 'B', 'C', 'D', 'E', 'F', 'T') AND Cat_fare IS NOT NULL GROUP BY 1, 2, 3
),
m AS (SELECT Cat_fare, Pclass, arg_min(deck, (-n, deck)) AS mode FROM c GROUP BY 1, 2)
SELECT PassengerId,
  CASE WHEN b.Pclass = 1 AND b.deck = 'n' AND m.mode IS NOT NULL THEN m.mode ELSE b.deck END AS deck
FROM b LEFT JOIN m ON b.Cat_fare = m.Cat_fare AND b.Pclass = m.Pclass
"""

PASSENGER_NULL_AUDIT = """
UNPIVOT (
  SELECT count(*) AS n,
    count(PassengerId) AS PassengerId, count(Survived) AS Survived, count(Pclass) AS Pclass, count(Name) AS Name,
    count(Sex) AS Sex, count(Age) AS Age, count(SibSp) AS SibSp, count(Parch) AS Parch, count(Ticket) AS Ticket,
    count(Fare) AS Fare, count(Cabin) AS Cabin, count(Embarked) AS Embarked
  FROM passengers
) ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE non_null
"""

PASSENGER_NULL_AUDIT_FULL = f"""
SELECT column_name,
  CASE WHEN column_name = 'PassengerId' THEN 'bigint'
       WHEN column_name IN ('Survived', 'Pclass', 'SibSp', 'Parch') THEN 'int'
       WHEN column_name IN ('Age', 'Fare') THEN 'double' ELSE 'string' END AS data_type,
  n AS n_rows, non_null, (n - non_null) / n AS null_share
FROM ({PASSENGER_NULL_AUDIT})
"""

PASSENGER_NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
  CAST(max({c}) AS DOUBLE) AS max FROM passengers"""
    for c in ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
)

PASSENGER_CATEGORICAL_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM passengers) AS count,
  (SELECT count(DISTINCT {c}) FROM passengers) AS n_distinct,
  (SELECT {c} FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS top,
  (SELECT count(*) FROM passengers WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS freq"""
    for c in ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
)

PASSENGER_HISTOGRAMS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, b.bin, lo + (b.bin - 1) * (hi - lo) / 10 AS bin_lo, lo + b.bin * (hi - lo) / 10 AS bin_hi,
  (SELECT count(*) FROM passengers p WHERE p.{c} IS NOT NULL AND
     (CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((p.{c} - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END) = b.bin) AS n
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM passengers) s, (SELECT unnest(range(1, 11)) AS bin) b"""
    for c in ["Age", "Fare"]
)

PASSENGER_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ["Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked"]
)

_BREAKDOWN = ["Cat_age", "SibSp", "Parch", "Pclass", "Embarked", "Cat_fare"]

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, Survived, Sex FROM b WHERE {c} IS NOT NULL"
    for c in _BREAKDOWN
)

SURVIVAL_BREAKDOWN = f"""
WITH b AS ({BANDS}), l AS ({_LONG}),
c AS (SELECT column_name, value, Survived, count(*) AS n FROM l GROUP BY 1, 2, 3)
SELECT column_name, value, Survived, n,
  100.0 * n / sum(n) OVER (PARTITION BY column_name, Survived) AS pct_of_label,
  CAST(sum(n) OVER (PARTITION BY column_name, value) AS BIGINT) AS value_total
FROM c
"""

SURVIVAL_RATE_BY_GROUP = f"""
SELECT Sex, Cat_age, Pclass, Embarked, count(*) AS n, avg(Survived) AS survival_rate
FROM ({BANDS}) WHERE Sex IS NOT NULL AND Cat_age IS NOT NULL AND Pclass IS NOT NULL AND Embarked IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

SURVIVAL_PIVOT_BY_SEX = f"""
WITH b AS ({BANDS}), l AS ({_LONG})
SELECT column_name AS variable, value, avg(Survived) FILTER (WHERE Sex = 'female') AS female,
  avg(Survived) FILTER (WHERE Sex = 'male') AS male
FROM l GROUP BY 1, 2
"""

SURVIVAL_PIVOT_TWO_LEVEL = f"""
WITH b AS (SELECT * FROM ({BANDS}) WHERE Sex IS NOT NULL AND Pclass IS NOT NULL AND Cat_age IS NOT NULL AND Embarked IS NOT NULL)
SELECT Sex, Pclass,
""" + ",\n".join(
    f"  avg(Survived) FILTER (WHERE Cat_age = '{a}' AND Embarked = '{p}') AS {a}_{p}"
    for a in ["Child", "Teen", "Adult", "Senior"]
    for p in ["C", "Q", "S"]
) + "\nFROM b GROUP BY Sex, Pclass"

DECK_CLASS_CROSSTAB = """
SELECT coalesce(substr(Cabin, 1, 1), 'n') AS deck,
  nullif(count(*) FILTER (WHERE Pclass = 1), 0) AS pclass_1,
  nullif(count(*) FILTER (WHERE Pclass = 2), 0) AS pclass_2,
  nullif(count(*) FILTER (WHERE Pclass = 3), 0) AS pclass_3
FROM passengers GROUP BY 1
"""

AGE_DENSITY_BY_GROUP = """
WITH a AS (SELECT Sex, Parch, Survived, Age FROM passengers WHERE Age IS NOT NULL),
g AS (
  SELECT Sex, Parch, Survived, count(*) AS n, stddev_samp(Age) AS s, min(Age) AS lo, max(Age) AS hi
  FROM a GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND stddev_samp(Age) > 0
),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM g),
grid AS (
  SELECT Sex, Parch, Survived, n, h, p.point,
    (lo - 2 * h) + p.point * ((hi - lo + 4 * h) / 99) AS x
  FROM h, (SELECT unnest(range(0, 100)) AS point) p
)
SELECT grid.Sex, grid.Parch, grid.Survived, CAST(point AS INTEGER) AS point, x,
  sum(exp(-0.5 * ((x - a.Age) / h) * ((x - a.Age) / h))) / sqrt(2 * pi()) / (n * h) AS density
FROM grid JOIN a ON grid.Sex IS NOT DISTINCT FROM a.Sex AND grid.Parch IS NOT DISTINCT FROM a.Parch
  AND grid.Survived IS NOT DISTINCT FROM a.Survived
GROUP BY grid.Sex, grid.Parch, grid.Survived, point, x, n, h
"""

_CORR_COLS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]

PASSENGER_CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
        AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
       THEN corr({a}, {b}) END AS r
FROM passengers"""
    for a in _CORR_COLS
    for b in _CORR_COLS
)

SEX_RULE_BASELINE = """
SELECT PassengerId, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS Survived FROM passengers_holdout
"""
