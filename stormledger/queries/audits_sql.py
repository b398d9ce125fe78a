"""DuckDB reference SQL for the ``audits`` queries."""

from stormledger.functions.hazards import get_category_labels
from stormledger.functions.weather_codes import DESCRIPTIONS
from stormledger.queries.scoring_sql import SILVER_TO_GOLD
from stormledger.schemas import CATEGORIES

AUDIT_CITY_NAMES = """
SELECT lower(trim(nfc_normalize(city), ' ')) AS folded_name, count(*) AS lines,
    count(DISTINCT city) AS spellings, count(DISTINCT (lat, lng)) FILTER (lat + lng IS NOT NULL) AS points,
    count(DISTINCT admin_name) AS regions, min(line_no) AS first_line_no
FROM locations WHERE city IS NOT NULL GROUP BY folded_name HAVING spellings > 1 OR points > 1
"""

CHECK_BATCH_CONSTRAINTS = """
WITH arrivals AS (
    SELECT run_date, city, count(*) AS city_rows, city NOT IN (SELECT name FROM cities) AS is_new,
        first(admin_name ORDER BY source_seq) AS first_region,
        bool_or(length(admin_name) > 100 AND admin_name NOT IN (SELECT name FROM admin_regions)) AS long_region
    FROM silver_forecasts GROUP BY run_date, city
)
SELECT run_date, city, 'long_city_name' AS rule, city_rows FROM arrivals WHERE is_new AND length(city) > 100
UNION ALL SELECT run_date, city, 'long_region_name', city_rows FROM arrivals WHERE long_region
UNION ALL SELECT run_date, city, 'no_region', city_rows FROM arrivals WHERE is_new AND first_region IS NULL
"""

_BAD_CATEGORY = " OR ".join(
    f"{name} NOT IN {tuple(get_category_labels(name))}" for name in CATEGORIES
)
_RULES = (
    ("admin_regions", "null_required", "id IS NULL OR name IS NULL"),
    ("admin_regions", "repeated_id", "count(id) OVER (PARTITION BY id) > 1"),
    ("admin_regions", "long_name", "length(name) > 100"),
    ("admin_regions", "repeated_name", "count(name) OVER (PARTITION BY name) > 1"),
    ("cities", "null_required", "id + lat + lng + admin_id IS NULL OR name IS NULL"),
    ("cities", "repeated_id", "count(id) OVER (PARTITION BY id) > 1"),
    ("cities", "long_name", "length(name) > 100"),
    ("cities", "repeated_name", "count(name) OVER (PARTITION BY name) > 1"),
    ("cities", "missing_parent", "admin_id NOT IN (SELECT id FROM admin_regions)"),
    (
        "weather_details",
        "null_required",
        "id IS NULL OR city_id IS NULL OR forecast_date IS NULL",
    ),
    ("weather_details", "repeated_id", "count(id) OVER (PARTITION BY id) > 1"),
    ("weather_details", "missing_parent", "city_id NOT IN (SELECT id FROM cities)"),
    (
        "weather_details",
        "repeated_key",
        "count(*) OVER (PARTITION BY city_id, forecast_date) > 1",
    ),
    ("weather_details", "bad_category", _BAD_CATEGORY),
)

AUDIT_WAREHOUSE_CONSTRAINTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
        count(*) FILTER (broken) AS violations FROM (SELECT {condition} AS broken FROM {table})"""
    for table, rule, condition in _RULES
)

CITY_ATTRIBUTE_DRIFT = """
WITH compared AS (
    SELECT cities.id AS city_id, cities.name AS city, line_no,
        cities.lat AS stored_lat, cities.lng AS stored_lng, admin_regions.name AS stored_region,
        line.lat AS listed_lat, line.lng AS listed_lng, line.admin_name AS listed_region,
        stored_lat IS DISTINCT FROM listed_lat OR stored_lng IS DISTINCT FROM listed_lng AS moved,
        stored_region IS DISTINCT FROM listed_region AS regrouped
    FROM cities LEFT JOIN admin_regions ON admin_id = admin_regions.id
    LEFT JOIN (
        SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_no) = 1
    ) AS line ON line.city = cities.name
)
SELECT city_id, city,
    CASE WHEN line_no IS NULL THEN 'delisted' WHEN moved AND regrouped THEN 'both'
         WHEN moved THEN 'coordinates' ELSE 'region' END AS change,
    stored_lat, stored_lng, stored_region, listed_lat, listed_lng, listed_region
FROM compared WHERE line_no IS NULL OR moved OR regrouped
"""

FORECAST_COVERAGE_GAPS = """
SELECT city_id, forecast_date + 1 AS gap_start, name AS city, next_date - 1 AS gap_end,
    next_date - forecast_date - 1 AS missing_days
FROM (
    SELECT *, lead(forecast_date) OVER (PARTITION BY city_id ORDER BY forecast_date) AS next_date
    FROM weather_details
) JOIN cities ON city_id = cities.id
WHERE missing_days > 0
"""

STALE_CITY_FORECASTS = """
SELECT *, quantile_disc(last_date, 0.5) OVER () AS needed_until, needed_until - last_date AS days_short
FROM (
    SELECT cities.id AS city_id, name AS city, max(forecast_date) AS last_date
    FROM cities LEFT JOIN weather_details ON weather_details.city_id = cities.id GROUP BY cities.id, name
) QUALIFY last_date IS NULL OR days_short > 0
"""

SHADOWED_PLACES = """
SELECT line_no, city, lat, lng, head.line_no AS first_line_no,
    2 * 6371 * asin(sqrt(least(1, abs(
        sin((radians(lat) - radians(head.lat)) / 2) ** 2
        + cos(radians(lat)) * cos(radians(head.lat)) * sin((radians(lng) - radians(head.lng)) / 2) ** 2
    )))) AS distance_km
FROM (
    SELECT *, first(locations) OVER (PARTITION BY city ORDER BY line_no) AS head
    FROM locations WHERE city IS NOT NULL AND lat + lng IS NOT NULL
) WHERE lat <> head.lat OR lng <> head.lng
"""

AUDIT_UNCHECKED_METRICS = f"""
WITH without_minimum AS (
    SELECT source_seq, risk_score AS other_score FROM (
        WITH blanked AS (SELECT * REPLACE (NULL::DOUBLE AS temperature_2m_min) FROM silver_forecasts)
        SELECT * FROM (WITH silver_forecasts AS (SELECT * FROM blanked) {SILVER_TO_GOLD})
    )
), flagged AS (
    SELECT *, unnest([
        CASE WHEN temperature_2m_min < -90 THEN 'minimum_below_record' END,
        CASE WHEN temperature_2m_min > temperature_2m_max THEN 'minimum_above_maximum' END,
        CASE WHEN wind_gusts_10m_max < wind_speed_10m_max THEN 'gusts_below_wind' END,
        CASE WHEN precipitation_probability_max NOT BETWEEN 0 AND 100 THEN 'probability_out_of_range' END,
        CASE WHEN weather_code NOT IN {tuple(DESCRIPTIONS)} THEN 'unknown_weather_code' END
    ]) AS oddity
    FROM ({SILVER_TO_GOLD}) JOIN without_minimum USING (source_seq)
)
SELECT run_date, oddity, count(*) AS row_count,
    count(*) FILTER (oddity LIKE 'minimum%' AND risk_score > 20 AND other_score <= 20) AS doubtful_alerts
FROM flagged WHERE oddity IS NOT NULL GROUP BY run_date, oddity
"""
