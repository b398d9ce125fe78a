"""DuckDB reference SQL for the ``publishing`` queries."""

from stormledger.queries import dashboard_sql
from stormledger.queries.dashboard_sql import SERVING_ROWS, SHOWN_ROWS
from stormledger.queries.loading_sql import LOADED_FACTS, MERGED_FACTS_WITHOUT_IDS
from stormledger.queries.recovery_sql import REPAIR_WAREHOUSE

SERVING_VIEW = SERVING_ROWS

PUBLISH_TO_DATABASE = SERVING_ROWS

CATCH_UP_DATABASE = f"SELECT * EXCLUDE (run_date) FROM ({LOADED_FACTS})"

SYNC_REPAIRS_TO_DATABASE = f"SELECT * EXCLUDE (outcome) FROM ({REPAIR_WAREHOUSE}) WHERE outcome IN ('kept', 'moved')"

_VIEW_MEASURES = f"""
SELECT count(*) AS row_count, count(DISTINCT city) AS city_count,
    count(*) FILTER (risk_score > 20) AS alert_count, max(forecast_date) AS last_date, max(risk_score) AS max_risk
FROM ({SERVING_ROWS})
"""

REFRESH_SERVING_VIEW = f"""
WITH merged AS MATERIALIZED ({MERGED_FACTS_WITHOUT_IDS})
SELECT 'before' AS stage, * FROM ({_VIEW_MEASURES})
UNION ALL
SELECT 'after', * FROM (WITH weather_details AS (SELECT *, kept_id AS id FROM merged) {_VIEW_MEASURES})
"""

_DATASETS = {
    "region_options": f"SELECT DISTINCT region FROM ({SERVING_ROWS})",
    "records": SHOWN_ROWS,
    "map_points": SHOWN_ROWS,
    "kpis": dashboard_sql.DASHBOARD_KPIS,
    "alerts": dashboard_sql.RANKED_ALERTS,
    "city_options": f"SELECT DISTINCT city FROM ({SHOWN_ROWS})",
    "trend": dashboard_sql.CITY_TREND,
    "top_hottest_cities": dashboard_sql.TOP_HOTTEST_CITIES,
    "top_rainiest_cities": dashboard_sql.TOP_RAINIEST_CITIES,
    "top_risk_cities": dashboard_sql.TOP_RISK_CITIES,
}

PUBLISH_DASHBOARD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({query})"
    for name, query in _DATASETS.items()
)

# Projects each dashboard result to a common schema: metric, position, city, date and value.
_RESULT_PROJECTIONS = {
    "top_hottest_cities": "'max_temperature', rank, city, NULL, max_temperature",
    "top_rainiest_cities": "'total_rain', rank, city, NULL, total_rain",
    "top_risk_cities": "'average_risk', rank, city, NULL, average_risk",
    "top_risk_dates": "'max_risk', rank, NULL, forecast_date, max_risk",
    "peak_risk_date": "'risk_score', row_number() OVER (ORDER BY city), city, forecast_date, risk_score",
    "ranked_alerts": "'risk_score', alert_rank, city, forecast_date, risk_score",
    "city_trend": "metric, point_no, city, forecast_date, value",
    "dashboard_kpis": """unnest(['city_count', 'max_risk', 'max_temperature', 'max_rain']), 1, NULL, NULL,
        unnest([city_count, max_risk, max_temperature, max_rain])""",
}
_ALL_DASHBOARD_RESULTS = "\nUNION ALL\n".join(
    f"SELECT '{name}', {columns} FROM ({getattr(dashboard_sql, name.upper())})"
    for name, columns in _RESULT_PROJECTIONS.items()
)

ANSWER_DASHBOARD_FROM_DATABASE = f"""
SELECT * FROM ({_ALL_DASHBOARD_RESULTS}) AS answers(answer, metric, list_position, city, forecast_date, value)
WHERE answer <> 'city_trend' OR metric LIKE 'temperature%'
"""
