"""DuckDB reference SQL for the ``alerts`` queries."""

from stormledger.queries.dashboard_sql import SERVING_ROWS

REGION_ALERT_STATUS = f"""
SELECT name AS region, count(*) FILTER (risk_score > 20) > 0 AS has_alerts,
    count(*) FILTER (risk_score <= 20) AS low_days,
    count(*) FILTER (risk_score > 20 AND risk_score <= 50) AS moderate_days,
    count(*) FILTER (risk_score > 50) AS extreme_days,
    count(fact_id) - count(risk_score) AS unscored_days
FROM admin_regions LEFT JOIN ({SERVING_ROWS}) AS serving ON name = serving.region GROUP BY name
"""

HAZARD_DAYS_BY_REGION = f"""
WITH monthly AS (
    SELECT *, date_trunc('month', forecast_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY region, month_start) AS month_rows
    FROM ({SERVING_ROWS})
)
SELECT region, month_start, hazard, coalesce(label, 'Unknown') AS category, count(*) AS city_days,
    count(*) / any_value(month_rows) AS share
FROM (
    SELECT *, unnest(['temperature', 'rain', 'wind']) AS hazard,
        unnest([temp_category, rain_category, wind_category]) AS label
    FROM monthly
) GROUP BY ALL
"""

POPULATION_UNDER_ALERT = f"""
SELECT region, forecast_date, count(*) AS city_count, count(*) FILTER (alerted) AS alerted_cities,
    count(*) - count(people) AS unknown_cities, coalesce(sum(people), 0)::BIGINT AS population,
    coalesce(sum(people) FILTER (alerted), 0)::BIGINT AS alerted_population
FROM (SELECT region, forecast_date, city, max(risk_score) > 20 AS alerted FROM ({SERVING_ROWS}) GROUP BY ALL)
LEFT JOIN (SELECT city, first(population ORDER BY line_no) AS people FROM locations GROUP BY city) USING (city)
GROUP BY region, forecast_date
"""

# Sorted input scores for validating the estimates from approx_risk_percentiles.
SORTED_MONTHLY_SCORES = f"""
SELECT region, date_trunc('month', forecast_date)::DATE AS month_start,
    list(risk_score ORDER BY risk_score) AS scores
FROM ({SERVING_ROWS}) WHERE risk_score IS NOT NULL GROUP BY ALL
"""

# Exact counts for validating the estimates from approx_alerted_cities.
EXACT_ALERTED_CITIES = f"""
SELECT region, period, date_trunc(period, forecast_date)::DATE AS period_start, count(*) AS alert_count,
    count(DISTINCT city) AS alerted_cities
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({SERVING_ROWS})) WHERE risk_score > 20 GROUP BY ALL
"""

DAY_SCORES = """
SELECT city_id, forecast_date, max(risk_score) AS risk_score FROM weather_details GROUP BY city_id, forecast_date
"""

ALERT_EPISODES = f"""
WITH alert_days AS (
    SELECT *, lag(forecast_date) OVER (PARTITION BY city_id ORDER BY forecast_date)
        IS DISTINCT FROM forecast_date - 1 AS opens
    FROM ({DAY_SCORES}) WHERE risk_score > 20
)
SELECT city_id, start_date, max(forecast_date) AS end_date, count(*) AS days,
    first(forecast_date ORDER BY risk_score DESC, forecast_date) AS peak_date, max(risk_score) AS peak_score
FROM (
    SELECT *, max(forecast_date) FILTER (opens) OVER (PARTITION BY city_id ORDER BY forecast_date) AS start_date
    FROM alert_days
) GROUP BY city_id, start_date
"""

RESCHEDULE_RISKY_DAYS = f"""
SELECT risky.*, safe.forecast_date AS next_safe_date, safe.risk_score AS safe_score,
    safe.forecast_date - risky.forecast_date AS delay_days
FROM (SELECT * FROM ({DAY_SCORES}) WHERE risk_score > 20) AS risky
ASOF LEFT JOIN (SELECT * FROM ({DAY_SCORES}) WHERE risk_score <= 20) AS safe
    ON risky.city_id = safe.city_id AND risky.forecast_date < safe.forecast_date
"""

TRACK_STORM_SYSTEMS = """
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY forecast_date, cell_row, cell_col) AS cell
    FROM (
        SELECT city_id, risk_score, forecast_date,
            floor(lat * 4)::BIGINT AS cell_row, floor(lng * 4)::BIGINT AS cell_col
        FROM weather_details JOIN cities ON city_id = cities.id WHERE risk_score > 50
    )
), touches AS MATERIALIZED (
    SELECT DISTINCT here.cell AS here, there.cell AS there
    FROM (SELECT *, unnest(range(27))::INT AS step FROM hits) AS here JOIN hits AS there
        ON there.forecast_date = here.forecast_date + (step // 9 - 1)
        AND there.cell_row = here.cell_row + (step // 3 % 3 - 1)
        AND there.cell_col = here.cell_col + (step % 3 - 1)
), reached(cell, seed) AS (
    SELECT here, here FROM touches GROUP BY here HAVING min(there) = here
    UNION
    SELECT there, seed FROM reached JOIN touches ON here = cell WHERE there > seed
)
SELECT min(forecast_date) AS first_date, min_by(cell_row, cell) AS seed_row, min_by(cell_col, cell) AS seed_col,
    max(forecast_date) AS last_date, count(DISTINCT cell) AS cell_days, count(DISTINCT city_id) AS city_count,
    max(risk_score) AS peak_score
FROM hits JOIN (SELECT cell, min(seed) AS seed FROM reached GROUP BY cell) USING (cell) GROUP BY seed
"""

NEAREST_SAFE_CITY = """
WITH days AS MATERIALIZED (
    SELECT city_id, forecast_date, radians(lat) AS north, radians(lng) AS east, max(risk_score) AS risk_score
    FROM weather_details JOIN cities ON city_id = cities.id WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY ALL
), pairs AS (
    SELECT a.city_id, forecast_date, b.city_id AS safe_city_id, b.risk_score AS safe_score,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
        ))))::INT AS distance_m
    FROM days AS a JOIN days AS b USING (forecast_date) WHERE a.risk_score > 20 AND b.risk_score <= 20
), nearest AS (
    SELECT * FROM pairs WHERE distance_m <= 100000
    QUALIFY row_number() OVER (PARTITION BY city_id, forecast_date ORDER BY distance_m, safe_city_id) = 1
)
SELECT city_id, forecast_date, risk_score, safe_city_id, safe_score, distance_m
FROM days LEFT JOIN nearest USING (city_id, forecast_date) WHERE risk_score > 20
"""
