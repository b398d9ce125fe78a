"""DuckDB reference SQL for the ``recovery`` queries."""

from stormledger.functions.hazards import CATEGORY_SCALES
from stormledger.queries.loading_sql import LOAD_STEPS
from stormledger.queries.scoring_sql import SILVER_TO_GOLD
from stormledger.schemas import CATEGORIES

BACKFILL_REFUSED_RUNS = f"""
{LOAD_STEPS},
refused AS (
    SELECT *, city NOT IN (SELECT name FROM cities UNION SELECT city FROM loaded) AS is_new
    FROM gold ANTI JOIN loaded USING (run_date)
), flaws AS (
    SELECT run_date, city,
        is_new AND length(city) > 100
            OR bool_or(length(admin_name) > 100 AND admin_name NOT IN (SELECT name FROM admin_regions)) IS TRUE
            AS too_long,
        is_new AND first(admin_name ORDER BY source_seq) IS NULL AS no_region
    FROM refused GROUP BY run_date, city, is_new
), admitted AS (
    SELECT run_date, city FROM flaws
    QUALIFY NOT too_long AND bool_or(NOT too_long AND NOT no_region) OVER (PARTITION BY city ORDER BY run_date)
), stored AS (
    SELECT DISTINCT name AS city, forecast_date, true AS was_stored
    FROM weather_details JOIN (SELECT name, max(id) AS city_id FROM cities GROUP BY name) USING (city_id)
), written AS (
    SELECT source_seq,
        CASE WHEN max(run_date) FILTER (on_time) OVER city_day > run_date THEN 'superseded'
             WHEN was_stored OR min(run_date) OVER city_day < run_date THEN 'replaced' ELSE 'inserted' END AS fate,
        max(run_date) OVER city_day AS current_run_date, arg_max(risk_score, run_date) OVER city_day AS current_score
    FROM (
        SELECT *, true AS on_time FROM loaded
        UNION ALL SELECT * EXCLUDE (is_new), false FROM refused SEMI JOIN admitted USING (run_date, city)
    ) LEFT JOIN stored USING (city, forecast_date)
    WINDOW city_day AS (PARTITION BY city, forecast_date)
)
SELECT source_seq, run_date, city, forecast_date, coalesce(fate, 'set_aside') AS outcome,
    current_run_date, current_score
FROM refused LEFT JOIN written USING (source_seq)
"""

_REPAIRED_LABELS = ",\n".join(
    f"""CASE WHEN stored.{name} IS NULL OR stored.{name} IN {tuple(labels)} THEN stored.{name}
             WHEN stored.{metric} IS NOT NULL THEN derived.{name} END AS {name}"""
    for name, (metric, labels) in CATEGORY_SCALES.items()
)

REPAIR_WAREHOUSE = f"""
WITH silver_forecasts AS (SELECT * EXCLUDE ({", ".join(CATEGORIES)}, risk_score) FROM weather_details),
fit AS (
    SELECT cities.id AS city_id, max(cities.id) OVER namesakes AS merged_id,
        arg_max(admin_regions.name, cities.id) OVER namesakes AS region
    FROM cities JOIN admin_regions ON admin_id = admin_regions.id
    WHERE length(cities.name) <= 100 AND length(admin_regions.name) <= 100
    WINDOW namesakes AS (PARTITION BY cities.name)
), survivors AS (
    SELECT id, merged_id, region, {_REPAIRED_LABELS}
    FROM weather_details AS stored JOIN fit USING (city_id) JOIN ({SILVER_TO_GOLD}) AS derived USING (id)
    QUALIFY id = max(id) OVER (PARTITION BY merged_id, stored.forecast_date)
)
SELECT id, forecast_date,
    CASE WHEN stored.city_id NOT IN (SELECT city_id FROM fit) THEN 'orphan' WHEN merged_id IS NULL THEN 'duplicate'
         WHEN merged_id = stored.city_id THEN 'kept' ELSE 'moved' END AS outcome,
    merged_id AS city_id, survivors.* EXCLUDE (id, merged_id)
FROM weather_details AS stored LEFT JOIN survivors USING (id)
"""
