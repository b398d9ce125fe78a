"""DuckDB reference SQL for the ``ingest`` queries."""

# Deduplicated logged responses with the body parsed; `document` is null unless the body is a single JSON object.
PARSED_RESPONSES = """
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{]') THEN body::JSON END AS document
FROM (SELECT DISTINCT * FROM forecast_responses)
"""


def _attempt_sql(attempt_number: int) -> str:
    return f"""
    WITH answers AS (
        SELECT * FROM ({PARSED_RESPONSES})
        QUALIFY row_number() OVER (PARTITION BY run_date, lat, lng ORDER BY response_id) = {attempt_number}
    ), requests AS (
        SELECT *, unnest((SELECT list(DISTINCT run_date) FROM forecast_responses)) AS run_date FROM locations
    )
    SELECT *,
        CASE WHEN response_id IS NULL THEN 'no_reply'
             WHEN elapsed_ms > 10000 THEN 'timeout'
             WHEN status_code IS NULL THEN 'network_error'
             WHEN status_code >= 400 THEN 'http_error'
             WHEN document IS NULL THEN 'bad_body' END AS reason
    FROM requests LEFT JOIN answers USING (run_date, lat, lng)
    """


# One row per location and run, with its first response and failure reason, if any.
FIRST_ATTEMPTS = _attempt_sql(1)

EXTRACT_TO_BRONZE = f"""
SELECT run_date, line_no, city, admin_name, lat, lng,
    (document ->> 'latitude')::DOUBLE AS latitude,
    (document ->> 'longitude')::DOUBLE AS longitude,
    (document ->> 'elevation')::DOUBLE AS elevation,
    document ->> 'timezone' AS timezone,
    document ->> 'daily' AS daily
FROM ({FIRST_ATTEMPTS}) WHERE reason IS NULL
"""

FETCH_FAILURES = f"""
SELECT run_date, line_no, city, reason, response_id, status_code FROM ({FIRST_ATTEMPTS}) WHERE reason IS NOT NULL
"""

REFETCH_FAILED_LINES = f"""
SELECT run_date, line_no, city, reason, response_id, status_code, reason IS NULL AS recovered
FROM ({_attempt_sql(2)}) SEMI JOIN ({FETCH_FAILURES}) USING (run_date, line_no)
"""

IMPORT_LOCATIONS_CSV = """
SELECT row_number() OVER (ORDER BY line_no) AS list_position, nullif(city, '') AS city, lat, lng,
    nullif(country, '') AS country, nullif(iso2, '') AS iso2, nullif(admin_name, '') AS admin_name,
    nullif(capital, '') AS capital, population, population_proper
FROM locations
"""

SAVED_RESPONSES_TO_TABLE = f"""
SELECT response_id,
    (document ->> 'latitude')::DOUBLE AS latitude,
    (document ->> 'longitude')::DOUBLE AS longitude,
    (document ->> 'generationtime_ms')::DOUBLE AS generationtime_ms,
    (document ->> 'utc_offset_seconds')::INT AS utc_offset_seconds,
    document ->> 'timezone' AS timezone,
    (document ->> 'elevation')::DOUBLE AS elevation,
    (document ->> 'error')::BOOLEAN AS error,
    document ->> 'reason' AS reason,
    document ->> '$.daily_units.temperature_2m_max' AS temperature_unit,
    document ->> '$.daily_units.precipitation_sum' AS rain_unit,
    document ->> '$.daily_units.wind_speed_10m_max' AS wind_unit,
    json_array_length(document, '$.daily.time') AS day_count
FROM ({PARSED_RESPONSES}) WHERE document IS NOT NULL
"""

CONVERT_BRONZE_CSV = """
SELECT source_seq, run_date, nullif(city, '') AS city, nullif(admin_name, '') AS admin_name, lat, lng,
    nullif(daily, '') AS daily
FROM bronze_forecasts
"""
