"""DuckDB reference SQL for the ``streams`` queries, after all input has been processed."""

from stormledger.queries.cleaning_sql import PASSING_DAYS
from stormledger.queries.ingest_sql import PARSED_RESPONSES
from stormledger.queries.loading_sql import SCORE_AND_LOAD
from stormledger.queries.revisions_sql import FORECAST_REVISION_HISTORY
from stormledger.queries.scoring_sql import SILVER_TO_GOLD
from stormledger.schemas import MEASURES

STREAM_INCREMENTAL_REFRESH = f"""
WITH silver_forecasts AS MATERIALIZED ({PASSING_DAYS}) SELECT * FROM ({SCORE_AND_LOAD})
"""

STREAM_RESPONSES_TO_BRONZE = f"""
SELECT response_id, line_no, run_date, city, admin_name, locations.lat, locations.lng,
    json_array_length(document, '$.daily.time') AS day_count, document ->> 'daily' AS daily
FROM ({PARSED_RESPONSES}) JOIN locations USING (lat, lng)
WHERE elapsed_ms <= 10000 AND status_code < 400 AND document IS NOT NULL
"""

STREAM_FETCH_HEALTH = f"""
SELECT time_bucket(INTERVAL 10 MINUTES, requested_at) AS interval_start, count(*) AS requests,
    count(*) FILTER (elapsed_ms > 10000) AS timeouts,
    count(*) FILTER (elapsed_ms <= 10000 AND status_code IS NULL) AS network_errors,
    count(*) FILTER (elapsed_ms <= 10000 AND status_code >= 400) AS http_errors,
    count(*) FILTER (elapsed_ms <= 10000 AND status_code < 400) AS answered,
    max(elapsed_ms) AS max_elapsed_ms
FROM ({PARSED_RESPONSES}) GROUP BY interval_start
"""

STREAM_LATEST_FORECAST = f"""
SELECT city, admin_name, lat, lng, forecast_date, run_date, {", ".join(MEASURES)},
    count(*) OVER city_day AS versions
FROM ({SILVER_TO_GOLD})
WINDOW city_day AS (PARTITION BY city, forecast_date) QUALIFY run_date = max(run_date) OVER city_day
"""

STREAM_REGION_OUTLOOK = f"""
SELECT admin_name AS region, forecast_date, count(*) AS city_count,
    count(*) FILTER (risk_score > 20) AS alert_count, max(risk_score) AS max_risk,
    max(temperature_2m_max) AS max_temperature, max(precipitation_sum) AS max_rain
FROM ({STREAM_LATEST_FORECAST}) WHERE admin_name IS NOT NULL GROUP BY admin_name, forecast_date
"""

STREAM_ALERT_CHANGES = f"""
SELECT city, forecast_date, run_date,
    CASE WHEN previous_score > 50 THEN 'extreme' WHEN previous_score > 20 THEN 'moderate' ELSE 'low' END
        AS previous_band,
    CASE WHEN risk_score > 50 THEN 'extreme' WHEN risk_score > 20 THEN 'moderate' ELSE 'low' END AS band,
    previous_score, risk_score
FROM ({FORECAST_REVISION_HISTORY}) WHERE band <> previous_band
"""
