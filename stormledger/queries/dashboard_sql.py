"""DuckDB reference SQL for the ``dashboard`` queries with their default parameters."""

SERVING_ROWS = """
SELECT weather_details.id AS fact_id, cities.name AS city, admin_regions.name AS region, lat, lng,
    forecast_date, temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max,
    temp_category, rain_category, wind_category, risk_score
FROM weather_details JOIN cities ON city_id = cities.id JOIN admin_regions ON admin_id = admin_regions.id
"""

SHOWN_ROWS = f"SELECT * FROM ({SERVING_ROWS}) WHERE risk_score >= 0"

_TOTAL_RAIN = "coalesce(sum(precipitation_sum::DECIMAL(30, 6)), 0)::DOUBLE"
_AVERAGE_RISK = (
    "sum((risk_score::DECIMAL(24, 6) * 1000000)::BIGINT)::DOUBLE / (count(*) * 1e6)"
)
_MAXIMA = """
    max(risk_score) AS max_risk, max(temperature_2m_max) AS max_temperature, max(precipitation_sum) AS max_rain
"""


def _top_five_sql(agg_expr: str, name: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {name} DESC NULLS LAST, city) AS rank, city, {name}
    FROM (SELECT city, {agg_expr} AS {name} FROM ({SHOWN_ROWS}) GROUP BY city) QUALIFY rank <= 5
    """


FILTERED_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY forecast_date, city, fact_id) AS list_position
FROM ({SHOWN_ROWS})
"""

DASHBOARD_KPIS = f"""
SELECT count(DISTINCT city) AS city_count, {_MAXIMA}, printf('%.1f', max_risk) AS risk_text,
    max_temperature || ' °C' AS temperature_text, max_rain || ' mm' AS rain_text
FROM ({SHOWN_ROWS})
"""

KPIS_FOR_EVERY_FILTER = f"""
WITH chosen AS (
    SELECT false AS all_regions, * FROM ({SERVING_ROWS})
    UNION ALL SELECT true, * REPLACE ('All Regions' AS region) FROM ({SERVING_ROWS})
), filters AS (
    SELECT *, unnest(range(101)) AS min_risk
    FROM (SELECT all_regions, region FROM chosen UNION SELECT true, 'All Regions')
)
SELECT filters.*, count(fact_id) AS row_count, count(DISTINCT city) AS city_count, {_MAXIMA}
FROM filters LEFT JOIN chosen
    ON filters.all_regions = chosen.all_regions AND filters.region = chosen.region AND risk_score >= min_risk
GROUP BY ALL
"""

DASHBOARD_FILTER_OPTIONS = f"""
SELECT 'region' AS picker, 0 AS list_position, 'All Regions' AS choice
UNION ALL
SELECT 'region', row_number() OVER (ORDER BY region), region FROM ({SERVING_ROWS}) GROUP BY region
UNION ALL
SELECT 'city', row_number() OVER (ORDER BY city), city
FROM ({SHOWN_ROWS}) GROUP BY city
"""

RANKED_ALERTS = f"""
SELECT fact_id, row_number() OVER (ORDER BY risk_score DESC, city, forecast_date, fact_id) AS alert_rank,
    city, region, forecast_date, risk_score, temp_category, wind_category, rain_category,
    CASE WHEN risk_score > 50 THEN 'extreme' ELSE 'moderate' END AS risk_band
FROM ({SHOWN_ROWS}) WHERE risk_score > 20
"""

MAP_POINTS = f"""
SELECT lat, lng, count(*) AS marks, count(DISTINCT city) AS city_count FROM ({SHOWN_ROWS}) GROUP BY lat, lng
"""

RISK_MAP_TILES = f"""
SELECT zoom, floor(lat / width)::BIGINT AS tile_row, floor(lng / width)::BIGINT AS tile_col, forecast_date,
    count(DISTINCT city) AS city_count, count(*) FILTER (risk_score > 20) AS alert_count,
    max(risk_score) AS max_risk, avg(risk_score) AS mean_risk
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]) AS width FROM ({SHOWN_ROWS})) GROUP BY ALL
"""

CITY_TREND = f"""
SELECT fact_id,
    unnest(['temperature_2m_min', 'temperature_2m_max', 'precipitation_sum', 'wind_speed_10m_max', 'risk_score'])
        AS metric,
    city, unnest(['temperature', 'temperature', 'precipitation', 'wind', 'risk']) AS factor,
    forecast_date, point_no,
    unnest([temperature_2m_min, temperature_2m_max, precipitation_sum, wind_speed_10m_max, risk_score]) AS value
FROM (
    SELECT *, row_number() OVER (ORDER BY forecast_date, fact_id) AS point_no
    FROM ({SHOWN_ROWS}) WHERE city = (SELECT min(city) FROM ({SHOWN_ROWS}))
)
"""

TREND_BY_PERIOD = f"""
SELECT city, period, date_trunc(period, forecast_date)::DATE AS period_start, count(*) AS row_count,
    min(temperature_2m_min) AS min_temperature, max(temperature_2m_max) AS max_temperature,
    coalesce(sum(precipitation_sum), 0) AS total_rain, max(wind_speed_10m_max) AS max_wind,
    avg(risk_score) AS mean_risk
FROM (SELECT *, unnest(['day', 'week']) AS period FROM ({SHOWN_ROWS})) GROUP BY ALL
"""

TOP_HOTTEST_CITIES = _top_five_sql("max(temperature_2m_max)", "max_temperature")

TOP_RAINIEST_CITIES = _top_five_sql(_TOTAL_RAIN, "total_rain")

TOP_RISK_CITIES = _top_five_sql(_AVERAGE_RISK, "average_risk")

TOP_CITIES_PER_REGION = f"""
WITH figures AS (
    SELECT region, city, unnest(['hottest', 'rainiest', 'riskiest']) AS measure,
        unnest([max(temperature_2m_max), {_TOTAL_RAIN}, {_AVERAGE_RISK}]) AS value
    FROM ({SHOWN_ROWS}) GROUP BY region, city
)
SELECT region, measure,
    row_number() OVER (PARTITION BY region, measure ORDER BY value DESC NULLS LAST, city) AS rank, city, value
FROM figures QUALIFY rank <= 5
"""

TOP_RISK_DATES = """
SELECT row_number() OVER (ORDER BY max(risk_score) DESC, forecast_date) AS rank, forecast_date,
    max(risk_score) AS max_risk
FROM weather_details WHERE risk_score IS NOT NULL GROUP BY forecast_date QUALIFY rank <= 5
"""

PEAK_RISK_DATE = f"""
SELECT city, region, forecast_date, risk_score FROM ({SERVING_ROWS}) WHERE risk_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY risk_score DESC, forecast_date, fact_id) = 1
"""
