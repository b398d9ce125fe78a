"""DuckDB reference SQL for the ``cleaning`` queries."""

from stormledger.queries.scoring_sql import SILVER_TO_GOLD
from stormledger.schemas import METRICS

_METRICS = ", ".join(METRICS)


def _format_per_metric(template: str, separator: str = ",\n") -> str:
    return separator.join(template.replace("METRIC", metric) for metric in METRICS)


def _number(expr: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN try_cast({expr} AS DOUBLE) END"


# Bronze rows with the payload parsed as JSON; `document` is null if the payload is malformed.
PARSED_PAYLOADS = """
WITH spelled AS (
    SELECT *, replace(replace(coalesce(daily, '{}'), '''', '"'), 'None', 'null') AS text FROM bronze_forecasts
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS candidate FROM spelled
)
SELECT *,
    CASE WHEN json_type(candidate) = 'OBJECT'
          AND list_has_all(['ARRAY', 'NULL'], json_type(candidate, '$.*'))
          AND NOT list_has_any(['ARRAY', 'OBJECT'], json_type(candidate, '$.*[*]'))
         THEN candidate END AS document
FROM parsed
"""

# Bronze rows with the date array and seven metric arrays; `reason` is set if they can't be unnested.
PAYLOAD_ARRAYS = f"""
WITH lists AS (
    SELECT source_seq, run_date, city, admin_name, lat, lng, daily, document,
        document ->> '$.time[*]' AS dates, {_format_per_metric("document ->> '$.METRIC[*]' AS METRIC")}
    FROM ({PARSED_PAYLOADS})
)
SELECT *, greatest(len(dates), 1) AS days,
    CASE WHEN document IS NULL THEN 'unreadable'
         WHEN {_format_per_metric("greatest(len(METRIC), 1) <> days", " OR ")} THEN 'ragged' END AS reason
FROM lists
"""

QUARANTINE_BAD_PAYLOADS = f"""
SELECT source_seq, run_date, city, reason, daily FROM ({PAYLOAD_ARRAYS}) WHERE reason IS NOT NULL
"""

UNNEST_DAILY_PAYLOADS = f"""
SELECT source_seq, day_index, run_date, city, admin_name, lat, lng,
    CASE WHEN dates[day_index + 1] LIKE '____-__-__' THEN try_cast(dates[day_index + 1] AS DATE) END
        AS forecast_date,
    {_format_per_metric(_number("METRIC[day_index + 1]") + " AS METRIC")}
FROM (SELECT *, unnest(range(days)) AS day_index FROM ({PAYLOAD_ARRAYS}) WHERE reason IS NULL)
"""

# Unnested rows that have a non-null city, with missing dates imputed.
REPAIRED_DAYS = f"""
WITH numbered AS (
    SELECT * RENAME (forecast_date AS given_date),
        row_number() OVER (PARTITION BY run_date, city ORDER BY source_seq, day_index) AS n
    FROM ({UNNEST_DAILY_PAYLOADS}) WHERE city IS NOT NULL
), neighboured AS (
    SELECT *,
        lag(given_date IGNORE NULLS) OVER series AS date_before,
        lag(CASE WHEN given_date IS NOT NULL THEN n END IGNORE NULLS) OVER series AS n_before,
        lead(given_date IGNORE NULLS) OVER series AS date_after
    FROM numbered WINDOW series AS (PARTITION BY run_date, city ORDER BY n)
)
SELECT *, coalesce(given_date, date_before + (n - n_before)::INT, date_after) AS forecast_date,
    CASE WHEN given_date IS NOT NULL THEN 'kept' WHEN date_before IS NOT NULL THEN 'forward'
         WHEN date_after IS NOT NULL THEN 'backward' ELSE 'none' END AS repair
FROM neighboured
"""

REPAIR_FORECAST_DATES = f"""
SELECT source_seq, day_index, run_date, city, given_date, forecast_date, repair FROM ({REPAIRED_DAYS})
"""

DEDUPE_CITY_DATES = f"""
SELECT source_seq, day_index, run_date, city, admin_name, lat, lng, forecast_date, {_METRICS},
    count(*) OVER (PARTITION BY run_date, city, forecast_date) AS copies
FROM ({REPAIRED_DAYS})
QUALIFY row_number() OVER (PARTITION BY run_date, city, forecast_date ORDER BY n) = 1
"""

_NEIGHBOURS_TEMPLATE = """
    lag(CASE WHEN METRIC IS NOT NULL THEN {'x': x, 'y': METRIC} END IGNORE NULLS) OVER series AS METRIC_0,
    lead(CASE WHEN METRIC IS NOT NULL THEN {'x': x, 'y': METRIC} END IGNORE NULLS) OVER series AS METRIC_1
"""
_INTERPOLATION_TEMPLATE = """coalesce(
    METRIC,
    (METRIC_1.y - METRIC_0.y) / (METRIC_1.x - METRIC_0.x) * (x - METRIC_0.x) + METRIC_0.y,
    METRIC_0.y,
    METRIC_1.y
)"""

# Deduplicated rows with missing metrics interpolated.
CLEANED_DAYS = f"""
WITH survivors AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, city ORDER BY source_seq, day_index) AS x
    FROM ({DEDUPE_CITY_DATES})
), bracketed AS (
    SELECT *, {_format_per_metric(_NEIGHBOURS_TEMPLATE)}
    FROM survivors WINDOW series AS (PARTITION BY run_date, city ORDER BY x)
)
SELECT source_seq, day_index, run_date, city, admin_name, lat, lng, forecast_date,
    {_format_per_metric(_INTERPOLATION_TEMPLATE + " AS METRIC")},
    {_format_per_metric(f"(METRIC IS NULL AND {_INTERPOLATION_TEMPLATE} IS NOT NULL)::INT", " + ")} AS filled_values
FROM bracketed
"""

INTERPOLATE_METRICS = f"SELECT * EXCLUDE (admin_name, lat, lng) FROM ({CLEANED_DAYS})"

CLEAN_BY_PLACE = f"""
WITH placed AS (
    SELECT * REPLACE ({{'name': city, 'lat': lat, 'lng': lng}} AS city) FROM bronze_forecasts WHERE city IS NOT NULL
)
SELECT run_date, city.name AS city, admin_name, lat, lng, forecast_date, {_METRICS}
FROM (WITH bronze_forecasts AS (SELECT * FROM placed) SELECT * FROM ({CLEANED_DAYS}))
"""

# Cleaned rows with a violation flag for each quality rule.
CHECKED_DAYS = f"""
SELECT *,
    (temperature_2m_max BETWEEN -20 AND 60) IS NOT TRUE AS bad_temperature,
    (precipitation_sum >= 0) IS NOT TRUE AS bad_rain,
    (wind_speed_10m_max >= 0) IS NOT TRUE AS bad_wind,
    forecast_date IS NULL AS bad_date
FROM ({CLEANED_DAYS})
"""

QUALITY_GATE_REPORT = f"""
WITH raw AS (
    SELECT run_date, count(reason) AS bad_payloads, count(*) FILTER (city IS NULL) AS null_cities
    FROM ({PAYLOAD_ARRAYS}) GROUP BY run_date
), counts AS (
    SELECT run_date, bad_payloads, null_cities, count(source_seq) AS cleaned_rows,
        count(*) FILTER (bad_temperature) AS bad_temperature, count(*) FILTER (bad_rain) AS bad_rain,
        count(*) FILTER (bad_wind) AS bad_wind, count(*) FILTER (bad_date) AS bad_date
    FROM raw LEFT JOIN ({CHECKED_DAYS}) USING (run_date) GROUP BY ALL
)
SELECT *,
    CASE WHEN bad_payloads > 0 THEN 'payload' WHEN null_cities > 0 THEN 'city'
         WHEN bad_temperature > 0 THEN 'temperature' WHEN bad_rain > 0 THEN 'rain'
         WHEN bad_wind > 0 THEN 'wind' WHEN bad_date > 0 THEN 'date' ELSE 'passed' END AS verdict
FROM counts
"""

QUARANTINE_GATE_VIOLATIONS = f"""
SELECT source_seq, day_index, test.rule, run_date, city, forecast_date, test.bad_value
FROM (
    SELECT *, unnest([
        {{'rule': 'temperature', 'broken': bad_temperature, 'bad_value': temperature_2m_max}},
        {{'rule': 'rain', 'broken': bad_rain, 'bad_value': precipitation_sum}},
        {{'rule': 'wind', 'broken': bad_wind, 'bad_value': wind_speed_10m_max}},
        {{'rule': 'date', 'broken': bad_date, 'bad_value': NULL}}
    ]) AS test
    FROM ({CHECKED_DAYS})
) WHERE test.broken
"""

# Cleaned rows from runs that pass the quality gate, retaining `source_seq` for arrival order.
PASSING_DAYS = f"""
SELECT * EXCLUDE (day_index, filled_values) FROM ({CLEANED_DAYS})
WHERE run_date IN (SELECT run_date FROM ({QUALITY_GATE_REPORT}) WHERE verdict = 'passed')
"""

BRONZE_TO_SILVER = f"SELECT * EXCLUDE (source_seq) FROM ({PASSING_DAYS})"

CARRY_ALL_METRICS_TO_GOLD = f"""
WITH payloads AS MATERIALIZED ({PARSED_PAYLOADS}),
keys AS (SELECT DISTINCT run_date, unnest(list_concat(json_keys(document), {list(METRICS)})) AS metric FROM payloads),
all_lists AS MATERIALIZED (
    SELECT source_seq, run_date, metric, from_json(document -> metric, '["VARCHAR"]') AS items
    FROM payloads JOIN keys USING (run_date) WHERE metric <> 'time'
), ragged AS (
    SELECT run_date FROM all_lists GROUP BY run_date, source_seq HAVING count(DISTINCT greatest(len(items), 1)) > 1
), silver_forecasts AS (
    SELECT * FROM ({CLEANED_DAYS}) ANTI JOIN ragged USING (run_date)
    WHERE run_date IN (SELECT run_date FROM ({QUALITY_GATE_REPORT}) WHERE verdict = 'passed')
), readings AS (
    SELECT run_date, city, forecast_date, metric, risk_score, {_number("items[day_index + 1]")} AS reading,
        row_number() OVER (PARTITION BY run_date, city, metric ORDER BY source_seq, day_index) AS x
    FROM ({SILVER_TO_GOLD}) JOIN all_lists USING (source_seq, run_date)
)
SELECT run_date, city, forecast_date, metric, {_INTERPOLATION_TEMPLATE.replace("METRIC", "reading")} AS value, risk_score
FROM (
    SELECT *, {_NEIGHBOURS_TEMPLATE.replace("METRIC", "reading")}
    FROM readings WINDOW series AS (PARTITION BY run_date, city, metric ORDER BY x)
)
"""

PROFILE_PAYLOAD_METRICS = f"""
WITH lists AS (
    SELECT run_date, metric, coalesce(from_json(document -> metric, '["VARCHAR"]'), []) AS items
    FROM (SELECT run_date, document, unnest(json_keys(document)) AS metric FROM ({PARSED_PAYLOADS}))
    WHERE metric <> 'time'
), typed AS (
    SELECT *, [{_number("item")} FOR item IN items] AS found FROM lists
)
SELECT run_date, metric, metric IN {METRICS} AS requested, count(*) AS payloads,
    sum(len(items))::BIGINT AS elements,
    sum(list_count(found))::BIGINT AS numbers,
    min(list_min(found)) AS min_value, max(list_max(found)) AS max_value
FROM typed GROUP BY run_date, metric
"""
