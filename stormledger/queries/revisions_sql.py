"""DuckDB reference SQL for the ``revisions`` queries."""

from stormledger.queries.scoring_sql import SILVER_TO_GOLD

FORECAST_REVISION_HISTORY = f"""
SELECT city, forecast_date, run_date, row_number() OVER versions AS version,
    lead(run_date) OVER versions AS superseded_on, risk_score, lag(risk_score) OVER versions AS previous_score
FROM ({SILVER_TO_GOLD}) WINDOW versions AS (PARTITION BY city, forecast_date ORDER BY run_date)
"""

# Each early forecast joined to its same-day forecast, with both rows as structs.
FORECAST_PAIRS = f"""
WITH gold AS ({SILVER_TO_GOLD})
SELECT early, settled, early.forecast_date - early.run_date AS lead_days
FROM gold AS early JOIN gold AS settled ON early.city = settled.city AND early.forecast_date = settled.forecast_date
WHERE early.run_date < early.forecast_date AND settled.run_date = settled.forecast_date
"""

FORECAST_DRIFT_BY_LEAD = f"""
SELECT lead_days, metric, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS rms_error
FROM (
    SELECT lead_days,
        unnest(['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'wind_speed_10m_max']) AS metric,
        unnest([
            early.temperature_2m_max - settled.temperature_2m_max,
            early.temperature_2m_min - settled.temperature_2m_min,
            early.precipitation_sum - settled.precipitation_sum,
            early.wind_speed_10m_max - settled.wind_speed_10m_max
        ]) AS miss
    FROM ({FORECAST_PAIRS})
) WHERE miss IS NOT NULL GROUP BY lead_days, metric
"""

ALERT_RELIABILITY_BY_LEAD = f"""
SELECT settled.admin_name AS region, lead_days,
    count(*) FILTER (early.risk_score > 20 AND settled.risk_score > 20) AS hits,
    count(*) FILTER (early.risk_score > 20 AND settled.risk_score <= 20) AS false_alarms,
    count(*) FILTER (early.risk_score <= 20 AND settled.risk_score > 20) AS misses,
    count(*) FILTER (early.risk_score <= 20 AND settled.risk_score <= 20) AS quiet,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM ({FORECAST_PAIRS}) WHERE settled.admin_name IS NOT NULL GROUP BY region, lead_days
"""
