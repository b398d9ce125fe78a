"""DuckDB reference SQL for the ``scoring`` queries."""

from stormledger.functions.weather_codes import DESCRIPTIONS

_RAIN_RISK = "least(precipitation_sum / 50, 1)"
_WIND_RISK = "least(wind_speed_10m_max / 75, 1)"
_TEMPERATURE_RISK = "least(greatest(abs(temperature_2m_max - 21.5), abs(temperature_2m_min - 21.5)) / 20, 1)"


def _score(rain_weight: float, wind_weight: float, temperature_weight: float) -> str:
    """Build the risk score SQL. Uses ``printf``, which rounds the exact binary value, unlike DuckDB's ``round``."""
    weighted_sum = f"{rain_weight}::DOUBLE * {_RAIN_RISK} + {wind_weight}::DOUBLE * {_WIND_RISK} + {temperature_weight}::DOUBLE * {_TEMPERATURE_RISK}"
    has_required_metrics = (
        "precipitation_sum + wind_speed_10m_max + temperature_2m_max IS NOT NULL"
    )
    return f"CASE WHEN {has_required_metrics} THEN printf('%.2f', ({weighted_sum}) * 100)::DOUBLE END"


SILVER_TO_GOLD = f"""
SELECT *,
    CASE WHEN temperature_2m_max < -15 THEN 'Extreme Freezing' WHEN temperature_2m_max < -5 THEN 'Very Freezing'
         WHEN temperature_2m_max < 0 THEN 'Freezing' WHEN temperature_2m_max < 10 THEN 'Very Cold'
         WHEN temperature_2m_max < 18 THEN 'Cold' WHEN temperature_2m_max < 25 THEN 'Moderate'
         WHEN temperature_2m_max < 32 THEN 'Hot' WHEN temperature_2m_max < 40 THEN 'Very Hot'
         ELSE 'Extreme Hot' END AS temp_category,
    CASE WHEN precipitation_sum = 0 THEN 'Dry' WHEN precipitation_sum <= 2.5 THEN 'Light Rain'
         WHEN precipitation_sum <= 10 THEN 'Moderate Rain' WHEN precipitation_sum <= 50 THEN 'Heavy Rain'
         ELSE 'Extreme Rain' END AS rain_category,
    CASE WHEN wind_speed_10m_max < 10 THEN 'Calm' WHEN wind_speed_10m_max <= 30 THEN 'Breezy'
         WHEN wind_speed_10m_max <= 50 THEN 'Strong Wind' WHEN wind_speed_10m_max <= 75 THEN 'Gale'
         ELSE 'Severe Storm' END AS wind_category,
    {_score(0.375, 0.375, 0.25)} AS risk_score
FROM silver_forecasts
"""

RISK_SCORE_BREAKDOWN = f"""
SELECT source_seq, run_date, city, forecast_date,
    {_RAIN_RISK} AS rain_risk, {_WIND_RISK} AS wind_risk, {_TEMPERATURE_RISK} AS temp_risk,
    CASE WHEN rain_risk + wind_risk + temp_risk = 0 THEN 'none'
         WHEN 0.375 * rain_risk >= greatest(0.375 * wind_risk, 0.25 * temp_risk) THEN 'rain'
         WHEN 0.375 * wind_risk >= 0.25 * temp_risk THEN 'wind'
         ELSE 'temperature' END AS main_hazard
FROM silver_forecasts
"""

DESCRIBE_WEATHER_CODES = f"""
SELECT id, city_id, forecast_date, weather_code, description
FROM weather_details
LEFT JOIN (VALUES {", ".join(map(str, DESCRIPTIONS.items()))}) codes(weather_code, description)
    USING (weather_code)
"""

RESCORE_STORED_FACTS = f"""
SELECT id, city_id, forecast_date, risk_score AS old_score, {_score(0.5, 0.3, 0.2)} AS new_score,
    CASE WHEN new_score > 20 AND (old_score > 20) IS NOT TRUE THEN 'raised'
         WHEN old_score > 20 AND (new_score > 20) IS NOT TRUE THEN 'cleared'
         ELSE 'same' END AS alert_change
FROM weather_details
"""
