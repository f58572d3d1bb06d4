"""DuckDB statements of what the jobs in jobs.py return, used as test oracles.

Each constant is one SELECT over the input tables registered as views under
their own names. They restate the rules independently of the Spark code:
window ranking instead of aggregates, quantile_cont for percentiles,
isodow for weekdays.
"""

_YEAR = r"(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _date(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{1,2}}-\\d{{1,2}}-{_YEAR}') "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/{_YEAR}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '{_YEAR}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END"
    )


CURRENT_CTE = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) AS rn
    FROM order_lines WHERE row_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT * FROM order_lines WHERE row_id IS NULL
)"""

PARSED_CTE = (
    CURRENT_CTE
    + """,
parsed AS (
  SELECT * REPLACE ("""
    + _date("order_date")
    + " AS order_date, "
    + _date("ship_date")
    + " AS ship_date, "
    + _num("sales")
    + " AS sales, "
    + _num("units")
    + " AS units, "
    + _num("gross_profit")
    + " AS gross_profit, "
    + _num("cost")
    + """ AS cost)
  FROM current
),
derived AS (
  SELECT p.*,
    CAST(datediff('day', order_date, ship_date) AS DOUBLE) AS lead_time_days,
    CASE WHEN sales = 0 THEN 0.0 ELSE gross_profit / sales END AS profit_margin,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week,
    coalesce(a.factory, 'Unknown') AS factory
  FROM parsed p LEFT JOIN assignments a ON p.product_name = a.product_name
),
complete AS (
  SELECT * FROM derived
  WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND sales IS NOT NULL
    AND units IS NOT NULL AND gross_profit IS NOT NULL AND cost IS NOT NULL
),
bounds AS (
  SELECT count(*) AS n,
    quantile_cont(lead_time_days, 0.01) AS lo_l, quantile_cont(lead_time_days, 0.99) AS hi_l,
    quantile_cont(sales, 0.01) AS lo_s, quantile_cont(sales, 0.99) AS hi_s,
    quantile_cont(units, 0.01) AS lo_u, quantile_cont(units, 0.99) AS hi_u,
    quantile_cont(gross_profit, 0.01) AS lo_g, quantile_cont(gross_profit, 0.99) AS hi_g,
    quantile_cont(cost, 0.01) AS lo_c, quantile_cont(cost, 0.99) AS hi_c
  FROM complete
),
clamped AS (
  SELECT c.* REPLACE (
    least(greatest(lead_time_days, lo_l), hi_l) AS lead_time_days,
    least(greatest(sales, lo_s), hi_s) AS sales,
    least(greatest(units, lo_u), hi_u) AS units,
    least(greatest(gross_profit, lo_g), hi_g) AS gross_profit,
    least(greatest(cost, lo_c), hi_c) AS cost)
  FROM complete c CROSS JOIN bounds
),
prepared AS (SELECT * FROM clamped WHERE lead_time_days >= 0)"""
)

CURRENT_ORDER_LINES_SQL = "WITH " + CURRENT_CTE + " SELECT * FROM current"

ORDER_LINE_VERSIONS_SQL = """
WITH per_id AS (
  SELECT row_id, count(*) AS copies, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
    count(DISTINCT coalesce(ship_date, chr(0) || 'null')) > 1 AS changed
  FROM order_lines WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) >= 2
),
versions AS (
  SELECT row_id, count(*) AS versions FROM (SELECT DISTINCT * FROM order_lines WHERE row_id IS NOT NULL)
  GROUP BY row_id
)
SELECT p.row_id, CAST(p.copies AS BIGINT) AS copies, CAST(v.versions AS BIGINT) AS versions,
  p.first_at AS first_ingested_at, p.last_at AS last_ingested_at, p.changed AS changed_ship_date
FROM per_id p JOIN versions v USING (row_id)
"""

ORDER_LEAD_TIMES_SQL = (
    "WITH "
    + PARSED_CTE
    + " SELECT row_id, ingested_at, order_date, ship_date, lead_time_days FROM derived"
)

COERCE_NUMERIC_SQL = (
    "WITH " + PARSED_CTE + " SELECT row_id, ingested_at, sales, units, gross_profit, cost FROM derived"
)

LINE_MARGINS_SQL = "WITH " + PARSED_CTE + " SELECT row_id, ingested_at, profit_margin FROM derived"

ORDER_CALENDAR_SQL = (
    "WITH "
    + PARSED_CTE
    + " SELECT row_id, ingested_at, order_year, order_month, order_day_of_week FROM derived"
)

ASSIGN_FACTORY_SQL = (
    "WITH " + PARSED_CTE + " SELECT row_id, ingested_at, product_name, factory FROM derived"
)

CLIP_BOUNDS_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT * FROM (
  SELECT 'lead_time_days' AS measure, lo_l AS lower, hi_l AS upper, CAST(n AS BIGINT) AS rows FROM bounds
  UNION ALL SELECT 'sales', lo_s, hi_s, CAST(n AS BIGINT) FROM bounds
  UNION ALL SELECT 'units', lo_u, hi_u, CAST(n AS BIGINT) FROM bounds
  UNION ALL SELECT 'gross_profit', lo_g, hi_g, CAST(n AS BIGINT) FROM bounds
  UNION ALL SELECT 'cost', lo_c, hi_c, CAST(n AS BIGINT) FROM bounds)"""
)

WINSORIZE_MEASURES_SQL = (
    "WITH "
    + PARSED_CTE
    + " SELECT row_id, ingested_at, lead_time_days, sales, units, gross_profit, cost FROM clamped"
)

PREPARE_ORDERS_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, site_id, division, region,
  product_id, product_name, sales, units, gross_profit, cost, order_note, ingested_at,
  lead_time_days, profit_margin, order_year, order_month, order_day_of_week, factory
FROM prepared"""
)

PREPARE_REJECTS_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT row_id, ingested_at,
  CASE WHEN order_date IS NULL OR ship_date IS NULL THEN 'bad_date' ELSE 'bad_measure' END AS reason
FROM parsed
WHERE order_date IS NULL OR ship_date IS NULL OR sales IS NULL OR units IS NULL
  OR gross_profit IS NULL OR cost IS NULL
UNION ALL
SELECT row_id, ingested_at, 'negative_lead_time' FROM clamped WHERE lead_time_days < 0"""
)

ROUTE_SELECTION_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT row_id, ingested_at, product_name, region, ship_mode, factory, lead_time_days
FROM prepared WHERE product_name = 'Cocoa Crunch Bar' AND region = 'East'"""
)

TIME_SPLIT_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
ranked AS (
  SELECT row_id, ingested_at, order_date,
    row_number() OVER (ORDER BY order_date, row_id NULLS LAST, ingested_at) AS pos,
    count(*) OVER () AS n
  FROM prepared
)
SELECT row_id, ingested_at, order_date,
  CASE WHEN pos <= greatest(1, CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT)) THEN 'train' ELSE 'test' END
    AS split
FROM ranked"""
)

DATASET_PROFILE_SQL = (
    "WITH "
    + CURRENT_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT product_name) AS BIGINT) AS products
FROM current"""
)

DIMENSION_VALUES_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
vals AS (
  SELECT DISTINCT 'product_name' AS dimension, product_name AS value FROM current WHERE product_name IS NOT NULL
  UNION SELECT DISTINCT 'region', region FROM current WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'ship_mode', ship_mode FROM current WHERE ship_mode IS NOT NULL
)
SELECT dimension, value,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM vals"""
)

PRODUCT_CATALOG_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
firsts AS (
  SELECT product_name, division,
    row_number() OVER (PARTITION BY product_name
                       ORDER BY row_id NULLS LAST, ingested_at, division) AS rn
  FROM current WHERE division IS NOT NULL
)
SELECT f.division, f.product_name, a.factory
FROM firsts f JOIN assignments a ON f.product_name = a.product_name
WHERE f.rn = 1"""
)

FACTORY_DIMENSIONS_SQL = """
SELECT a.product_name, a.factory, f.latitude, f.longitude
FROM assignments a JOIN factories f ON a.factory = f.factory"""

ROUTE_SUMMARY_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT product_name, region, ship_mode, factory,
  avg(lead_time_days) AS lead_time_days_mean,
  stddev_samp(lead_time_days) AS lead_time_days_std,
  avg(sales) AS sales_mean, avg(units) AS units_mean, avg(gross_profit) AS gross_profit_mean,
  avg(profit_margin) AS profit_margin_mean,
  CAST(count(row_id) AS BIGINT) AS order_count
FROM prepared GROUP BY product_name, region, ship_mode, factory"""
)


ROUTE_LEAD_TIME_TREND_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
months AS (
  SELECT product_name, region, ship_mode, factory, CAST(date_trunc('month', order_date) AS DATE) AS month,
    count(*) AS lines, avg(lead_time_days) AS mean_days
  FROM prepared GROUP BY ALL
),
compared AS (
  SELECT m.*, count(p.order_date) AS earlier_lines, avg(p.lead_time_days) AS earlier_days
  FROM months m LEFT JOIN prepared p
    ON (m.product_name, m.region, m.ship_mode, m.factory)
      IS NOT DISTINCT FROM (p.product_name, p.region, p.ship_mode, p.factory)
    AND p.order_date < m.month AND p.order_date >= m.month - INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT product_name, region, ship_mode, factory, month, lines, mean_days AS mean_lead_time_days,
  earlier_lines, earlier_days AS earlier_mean_lead_time_days, mean_days / nullif(earlier_days, 0) AS slowdown
FROM compared"""
)


def _mode(col: str, by: str = "product_name") -> str:
    return f"""
{col}_mode AS (
  SELECT {by}, {col} FROM (
    SELECT {by}, {col}, row_number() OVER (
      PARTITION BY {by} ORDER BY count(*) DESC, {col} COLLATE "binary") AS rn
    FROM prepared WHERE {col} IS NOT NULL GROUP BY {by}, {col})
  WHERE rn = 1)"""


ROUTE_BASELINE_SQL = (
    "WITH "
    + PARSED_CTE
    + ","
    + _mode("factory")
    + ","
    + _mode("region")
    + ","
    + _mode("ship_mode")
    + """,
agg AS (
  SELECT product_name, avg(profit_margin) AS mean_margin, CAST(count(*) AS BIGINT) AS lines
  FROM prepared GROUP BY product_name
)
SELECT g.product_name, f.factory AS current_factory, r.region, s.ship_mode, g.mean_margin, g.lines
FROM agg g
LEFT JOIN factory_mode f ON g.product_name IS NOT DISTINCT FROM f.product_name
LEFT JOIN region_mode r ON g.product_name IS NOT DISTINCT FROM r.product_name
LEFT JOIN ship_mode_mode s ON g.product_name IS NOT DISTINCT FROM s.product_name"""
)

SCENARIO_CONFIDENCE_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT product_name, stddev_pop(lead_time_days) AS sigma,
  least(greatest(1.0 / (1.0 + stddev_pop(lead_time_days) / 100.0), 0.0), 1.0) AS scenario_confidence
FROM prepared GROUP BY product_name"""
)

_HAVERSINE = """
  2 * 6371.0 * atan2(sqrt(least(a, 1.0)), sqrt(1.0 - least(a, 1.0)))"""

LOCATION_DISTANCES_SQL = (
    """
SELECT site_id, factory,"""
    + _HAVERSINE
    + """ AS distance_km
FROM (
  SELECT s.site_id, f.factory,
    pow(sin((radians(f.latitude) - radians(s.latitude)) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(f.latitude))
        * pow(sin((radians(f.longitude) - radians(s.longitude)) / 2), 2) AS a
  FROM ship_sites s CROSS JOIN factories f)"""
)

CANDIDATE_FACTORY_DISTANCES_SQL = (
    "WITH "
    + PARSED_CTE
    + ","
    + _mode("factory")
    + """,
dist AS ("""
    + LOCATION_DISTANCES_SQL
    + """),
located AS (
  SELECT p.product_name, d.factory, d.distance_km
  FROM prepared p JOIN ship_sites s ON p.site_id = s.site_id
  JOIN dist d ON d.site_id = s.site_id
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
grid AS (SELECT DISTINCT p.product_name, f.factory FROM prepared p CROSS JOIN factories f)
SELECT g.product_name, g.factory,
  coalesce(g.factory = m.factory, false) AS is_current,
  CAST(count(l.distance_km) AS BIGINT) AS lines,
  avg(l.distance_km) AS mean_distance_km
FROM grid g
LEFT JOIN located l ON g.product_name IS NOT DISTINCT FROM l.product_name AND g.factory = l.factory
LEFT JOIN factory_mode m ON g.product_name IS NOT DISTINCT FROM m.product_name
GROUP BY g.product_name, g.factory, m.factory"""
)

PRODUCTS_ORDERED_TOGETHER_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
named AS (
  SELECT DISTINCT c.order_id, c.product_name, coalesce(a.factory, 'Unknown') AS factory
  FROM current c LEFT JOIN assignments a ON c.product_name = a.product_name
  WHERE c.product_name IS NOT NULL
),
sold AS (SELECT product_name, count(*) AS orders FROM named GROUP BY product_name),
pairs AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, x.factory AS factory_a, y.factory AS factory_b,
    count(*) AS orders_together
  FROM named x JOIN named y ON x.order_id = y.order_id AND x.product_name < y.product_name
  GROUP BY ALL
)
SELECT product_a, product_b, factory_a, factory_b,
  CASE WHEN factory_a <> 'Unknown' AND factory_b <> 'Unknown' THEN factory_a <> factory_b END AS made_apart,
  a.orders AS orders_a, b.orders AS orders_b, orders_together,
  orders_together * (SELECT count(DISTINCT order_id) FROM current) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_name = product_a JOIN sold b ON b.product_name = product_b"""
)

UNASSIGNED_PRODUCTS_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
names AS (
  SELECT product_name, CAST(count(*) AS BIGINT) AS lines FROM current
  WHERE product_name IS NULL OR product_name NOT IN (SELECT product_name FROM assignments)
  GROUP BY product_name
),
loose AS (
  SELECT n.product_name, n.lines, a.product_name AS assigned
  FROM names n LEFT JOIN assignments a
  ON nfc_normalize(lower(trim(n.product_name))) = nfc_normalize(lower(trim(a.product_name)))
)
SELECT product_name, lines, CASE WHEN count(assigned) = 1 THEN max(assigned) END AS nearest_assigned
FROM loose GROUP BY product_name, lines"""
)

STREAMING_ORDER_INGEST_SQL = CURRENT_ORDER_LINES_SQL

STREAMING_ROUTE_LEAD_TIME_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT product_name, region, ship_mode, factory, CAST(count(*) AS BIGINT) AS lines,
  avg(lead_time_days) AS mean_lead_time_days, max(lead_time_days) AS max_lead_time_days
FROM derived
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND lead_time_days >= 0
GROUP BY product_name, region, ship_mode, factory"""
)

TRAIN_CTE = (
    PARSED_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY order_date, row_id NULLS LAST, ingested_at) AS pos,
    count(*) OVER () AS n_rows
  FROM prepared
),
train AS (
  SELECT * FROM ranked
  WHERE pos <= greatest(1, CAST(floor(n_rows * CAST(0.8 AS DOUBLE)) AS BIGINT))
)"""
)

_CATEGORICAL = ("division", "region", "ship_mode", "product_name", "product_id", "factory")
_NUMERIC = (
    "sales",
    "units",
    "gross_profit",
    "cost",
    "profit_margin",
    "order_year",
    "order_month",
    "order_day_of_week",
)


def _mode_of(col: str) -> str:
    return (
        f"(SELECT {col} FROM train WHERE {col} IS NOT NULL GROUP BY {col} "
        f'ORDER BY count(*) DESC, {col} COLLATE "binary" LIMIT 1)'
    )


IMPUTE_CATEGORICAL_SQL = (
    "WITH "
    + TRAIN_CTE
    + "\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS feature, {_mode_of(c)} AS fill_value" for c in _CATEGORICAL)
)

IMPUTE_NUMERIC_SQL = (
    "WITH "
    + TRAIN_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CAST(quantile_cont(CAST({c} AS DOUBLE), 0.5) AS DOUBLE) AS fill_value FROM train"
        for c in _NUMERIC
    )
)

_IMPUTED_CTE = (
    TRAIN_CTE
    + """,
fills AS (SELECT """
    + ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in _NUMERIC)
    + """ FROM train),
imputed AS (
  SELECT """
    + ", ".join(f"coalesce({c}, {_mode_of(c)}) AS {c}" for c in _CATEGORICAL)
    + ", "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in _NUMERIC)
    + """
  FROM train CROSS JOIN fills
)"""
)

STANDARDIZE_SQL = (
    "WITH "
    + _IMPUTED_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg({c}) AS mean, "
        f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM imputed"
        for c in _NUMERIC
    )
)

ONE_HOT_ENCODE_SQL = (
    "WITH "
    + _IMPUTED_CTE
    + """,
cats AS ("""
    + "\nUNION\n".join(
        f"SELECT DISTINCT '{c}' AS feature, CAST({c} AS VARCHAR) AS category FROM imputed WHERE {c} IS NOT NULL"
        for c in _CATEGORICAL
    )
    + """)
SELECT feature, category,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS slot
FROM cats"""
)

EXPAND_SCENARIOS_SQL = (
    "WITH "
    + PARSED_CTE
    + ","
    + _mode("factory")
    + """
SELECT p.row_id, p.ingested_at, p.product_name, m.factory AS current_factory, f.factory AS candidate_factory
FROM prepared p
LEFT JOIN factory_mode m ON p.product_name IS NOT DISTINCT FROM m.product_name
CROSS JOIN factories f
WHERE f.factory <> m.factory"""
)
