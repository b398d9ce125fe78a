"""DuckDB reference SQL for the ``examples`` queries."""

from stormledger.queries.dashboard_sql import DASHBOARD_FILTER_OPTIONS, SERVING_ROWS
from stormledger.queries.examples import SAMPLE_REGION

SAMPLE_REGION_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY forecast_date, city, fact_id) AS list_position
FROM ({SERVING_ROWS}) WHERE region = '{SAMPLE_REGION}' AND risk_score >= 20
"""

SAMPLE_REGION_FILTER_OPTIONS = f"""
SELECT * FROM ({DASHBOARD_FILTER_OPTIONS}) WHERE picker = 'region'
UNION ALL
SELECT 'city', row_number() OVER (ORDER BY city), city
FROM ({SERVING_ROWS}) WHERE region = '{SAMPLE_REGION}' AND risk_score >= 50 GROUP BY city
"""
