"""DuckDB reference SQL for the ``loading`` queries."""

from stormledger.queries.cleaning_sql import PASSING_DAYS
from stormledger.queries.ingest_sql import FIRST_ATTEMPTS, EXTRACT_TO_BRONZE
from stormledger.queries.scoring_sql import SILVER_TO_GOLD
from stormledger.schemas import MEASURES

_MEASURES = ", ".join(MEASURES)
_STORED_MEASURES = _MEASURES.replace(
    "weather_code", "round(weather_code)::INT AS weather_code"
)

# CTEs that load silver_forecasts in run order. Each recursive step validates one run, taking
# previously accepted runs into account.
LOAD_STEPS = f"""
WITH RECURSIVE gold AS MATERIALIZED ({SILVER_TO_GOLD}),
unstored AS MATERIALIZED (
    SELECT * FROM gold WHERE city NOT IN (SELECT name FROM cities)
    QUALIFY row_number() OVER (PARTITION BY run_date, city ORDER BY source_seq) = 1
), runs AS MATERIALIZED (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step,
        bool_or(length(city) > 100 AND city NOT IN (SELECT name FROM cities)
             OR length(admin_name) > 100 AND admin_name NOT IN (SELECT name FROM admin_regions)) AS too_long
    FROM gold GROUP BY run_date
), progress(step, accepted) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT runs.step,
        CASE WHEN too_long OR EXISTS (
            SELECT 1 FROM unstored AS candidate
            WHERE candidate.run_date = runs.run_date AND candidate.admin_name IS NULL AND NOT EXISTS (
                SELECT 1 FROM unstored AS earlier
                WHERE earlier.city = candidate.city AND list_contains(accepted, earlier.run_date)
            )
        ) THEN accepted ELSE list_append(accepted, runs.run_date) END
    FROM progress JOIN runs ON runs.step = progress.step + 1
), loaded AS MATERIALIZED (
    SELECT * FROM gold WHERE run_date IN (SELECT unnest(accepted) FROM progress)
)
"""

# All facts after loading the backlog. kept_id is set only for facts the load did not write.
LOADED_FACTS = f"""
{LOAD_STEPS},
places AS (
    SELECT cities.id AS city_id, cities.name AS city, admin_regions.name AS region, lat, lng
    FROM cities LEFT JOIN admin_regions ON admin_id = admin_regions.id
), targets AS (
    (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY city ORDER BY city_id DESC) = 1)
    UNION ALL
    (SELECT NULL, city, admin_name, lat, lng FROM loaded WHERE city NOT IN (SELECT name FROM cities)
     QUALIFY row_number() OVER (PARTITION BY city ORDER BY run_date, source_seq) = 1)
), written AS (
    SELECT targets.*, forecast_date, {_STORED_MEASURES}, run_date FROM loaded JOIN targets USING (city)
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY run_date DESC) = 1
)
SELECT NULL AS kept_id, * EXCLUDE (city_id) FROM written
UNION ALL
SELECT id, city, region, lat, lng, forecast_date, {_MEASURES}, NULL
FROM weather_details ANTI JOIN written USING (city_id, forecast_date) LEFT JOIN places USING (city_id)
"""

SCORE_AND_LOAD = f"SELECT * EXCLUDE (kept_id) FROM ({LOADED_FACTS})"

_LOAD_REPORT = f"""
{LOAD_STEPS},
flagged AS (
    SELECT run_date, city, admin_name,
        run_date = min(run_date) OVER (PARTITION BY admin_name) AS adds_region,
        run_date = min(run_date) OVER (PARTITION BY city) AS adds_city,
        run_date > min(run_date) OVER (PARTITION BY city, forecast_date) AS replaces
    FROM loaded
)
SELECT run_date, count(city) > 0 AS loaded,
    count(DISTINCT admin_name) FILTER (adds_region) AS regions_added,
    count(DISTINCT city) FILTER (adds_city) AS cities_added,
    count(city) AS facts_written, count(*) FILTER (replaces) AS facts_replaced,
    (sum(facts_written - facts_replaced) OVER (ORDER BY run_date))::BIGINT AS facts_total
FROM runs LEFT JOIN flagged USING (run_date) GROUP BY run_date
"""

BOOTSTRAP_WAREHOUSE_FROM_GOLD = f"""
WITH cities AS (SELECT '' AS name WHERE false), admin_regions AS (SELECT '' AS name WHERE false)
SELECT * FROM ({_LOAD_REPORT})
"""

# CTEs that shadow the stored Bronze and Silver tables with the fetched and cleaned runs.
_FETCH_AND_CLEAN = f"""
WITH bronze_forecasts AS MATERIALIZED (SELECT * RENAME (line_no AS source_seq) FROM ({EXTRACT_TO_BRONZE})),
silver_forecasts AS MATERIALIZED ({PASSING_DAYS})
"""

DAILY_REFRESH = f"{_FETCH_AND_CLEAN} SELECT * FROM ({SCORE_AND_LOAD})"

RESUME_STOPPED_REFRESH = f"""
{_FETCH_AND_CLEAN},
fetched AS (
    SELECT run_date, count(*) - count(reason) AS bronze_rows, count(reason) AS fetch_failures
    FROM ({FIRST_ATTEMPTS}) GROUP BY run_date
), cleaned AS (SELECT run_date, count(*) AS cleaned_rows FROM silver_forecasts GROUP BY run_date),
admitted AS ({LOAD_STEPS} SELECT DISTINCT run_date, true AS was_loaded FROM loaded),
standing AS (SELECT run_date, count(*) AS facts FROM ({SCORE_AND_LOAD}) GROUP BY run_date)
SELECT run_date,
    CASE WHEN cleaned_rows IS NULL THEN 'failed_quality' WHEN was_loaded THEN 'loaded' ELSE 'refused' END
        AS status,
    bronze_rows, fetch_failures, coalesce(cleaned_rows, 0) AS silver_rows, coalesce(facts, 0) AS facts_current
FROM fetched
LEFT JOIN cleaned USING (run_date) LEFT JOIN admitted USING (run_date) LEFT JOIN standing USING (run_date)
"""

UPSERT_REGIONS = """
SELECT id, name, false AS is_new FROM admin_regions
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM admin_regions) + row_number() OVER (ORDER BY run_date, source_seq),
    admin_name, true
FROM (
    SELECT * FROM silver_forecasts
    QUALIFY row_number() OVER (PARTITION BY admin_name ORDER BY run_date, source_seq) = 1
) WHERE length(admin_name) <= 100 AND admin_name NOT IN (SELECT name FROM admin_regions)
"""

UPSERT_CITIES = f"""
SELECT *, false AS is_new FROM cities
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY run_date, source_seq),
    city, lat, lng, regions.id, true
FROM (
    SELECT * FROM silver_forecasts QUALIFY row_number() OVER (PARTITION BY city ORDER BY run_date, source_seq) = 1
) JOIN ({UPSERT_REGIONS}) AS regions ON admin_name = regions.name
WHERE length(city) <= 100 AND length(admin_name) <= 100 AND city NOT IN (SELECT name FROM cities)
"""

# The latest scored row per city and forecast date in the backlog, with city_id for existing cities.
LATEST_FORECASTS = f"""
SELECT * FROM ({SILVER_TO_GOLD})
LEFT JOIN (SELECT name AS city, max(id) AS city_id FROM cities GROUP BY name) USING (city)
QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY run_date DESC) = 1
"""

# The result of upsert_facts without its id column, because newly generated ids are arbitrary.
MERGED_FACTS_WITHOUT_IDS = f"""
WITH written AS (SELECT * FROM ({LATEST_FORECASTS}) WHERE city_id IS NOT NULL)
SELECT NULL AS kept_id, city_id, forecast_date, {_STORED_MEASURES}, run_date FROM written
UNION ALL
SELECT id, city_id, forecast_date, {_MEASURES}, NULL
FROM weather_details ANTI JOIN written USING (city_id, forecast_date)
"""

LOAD_CHANGE_PREVIEW = f"""
SELECT city, forecast_date, run_date, city_id,
    CASE WHEN city_id IS NULL THEN 'new_city' WHEN count(id) = 0 THEN 'insert' ELSE 'replace' END AS action,
    count(id) AS facts_replaced, last(weather_details.risk_score ORDER BY id) AS old_score,
    newest.risk_score AS new_score
FROM ({LATEST_FORECASTS}) AS newest LEFT JOIN weather_details USING (city_id, forecast_date)
GROUP BY city, forecast_date, run_date, city_id, newest.risk_score
"""

COMPACT_DUPLICATE_FACTS = """
SELECT *, count(*) OVER city_day - 1 AS dropped FROM weather_details
WINDOW city_day AS (PARTITION BY city_id, forecast_date) QUALIFY id = max(id) OVER city_day
"""
