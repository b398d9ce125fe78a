"""Request a forecast for every listed city, and split the responses into Bronze rows and failures."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions import replies
from stormledger.functions.control import evaluate_once
from stormledger.operators.ordering import first_per_key, build_lookup_table
from stormledger.schemas import FETCH_FAILURES, METRICS

# A service returns each request row with the response_id, elapsed_ms, status_code and body of its
# response, all null if there was no response.
ForecastService = Callable[[DataFrame], DataFrame]

_REQUEST_KEYS = ["lat", "lng", "run_date"]
_UNIT_COLUMNS = {
    "temperature_unit": "temperature_2m_max",
    "rain_unit": "precipitation_sum",
    "wind_unit": "wind_speed_10m_max",
}


def select_locations(locations: DataFrame) -> DataFrame:
    """Select the city list columns stored in Bronze. A missing region column defaults to an empty string."""
    region = F.col("admin_name") if "admin_name" in locations.columns else F.lit("")
    return locations.select("line_no", "city", region.alias("admin_name"), "lat", "lng")


def requests(
    locations: DataFrame, run_dates: Sequence[date], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Build one row per city list entry and run, with the query parameters in ``request``."""
    request = F.struct(
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.lit(list(metrics)).alias("daily"),
        F.lit("auto").alias("timezone"),
    )
    run_date = F.explode(F.lit(list(run_dates)).cast("array<date>"))
    return (
        select_locations(locations)
        .withColumn("run_date", run_date)
        .withColumn("request", request)
    )


def make_replay_service(responses: DataFrame) -> ForecastService:
    """Create a service that replays the first logged response per coordinate pair and run, without retries."""
    response_log = responses.select(
        *_REQUEST_KEYS, "response_id", "elapsed_ms", "status_code", "body"
    ).dropna(subset=_REQUEST_KEYS)
    # Force a sort-merge join: bodies compress so well that file size estimates would cause an oversized broadcast.
    first_responses = build_lookup_table(
        response_log, _REQUEST_KEYS, "response_id"
    ).hint("merge")
    return lambda request_rows: request_rows.join(
        first_responses, _REQUEST_KEYS, "left"
    )


def get_retry_responses(responses: DataFrame) -> DataFrame:
    """Drop the first response per coordinate pair and run, leaving the responses to replay on retry."""
    first_ids = responses.groupBy(*_REQUEST_KEYS).agg(
        F.min("response_id").alias("response_id")
    )
    return responses.join(first_ids, "response_id", "left_anti")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Rows with the same id are identical, so an arbitrary one is kept."""
    return first_per_key(responses, ["response_id"])


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``members`` and a failure ``reason``, which is null for valid responses."""
    reason = F.coalesce(
        F.when(F.isnull("response_id"), "no_reply"),
        replies.classify_transport_failure(),
        F.when(F.isnull("members"), "bad_body"),
    )
    return parse_response_bodies(responses).withColumn("reason", reason)


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse each body into ``members``, which is null unless the body is a single well-formed JSON object."""
    return responses.withColumn(
        "members", evaluate_once(replies.members(F.col("body")))
    )


def get_successful_requests(validated: DataFrame) -> DataFrame:
    """Return Bronze rows for the successful requests, with ``source_seq`` following the city list order."""
    return validated.filter(F.isnull("reason")).select(
        F.col("line_no").alias("source_seq"),
        "run_date",
        "city",
        "admin_name",
        "lat",
        "lng",
        *replies.extract_bronze_fields(F.col("members")),
    )


def get_failed_requests(validated: DataFrame) -> DataFrame:
    """Return the failed requests with their failure reasons."""
    return validated.filter(F.isnotnull("reason")).select(*FETCH_FAILURES.names)


def flatten_responses(parsed: DataFrame) -> DataFrame:
    """Flatten the top-level fields of each well-formed forecast or error response into typed columns."""
    members = F.col("members")
    units = F.from_json(
        members["daily_units"],
        ", ".join(f"{key} string" for key in _UNIT_COLUMNS.values()),
    )
    return (
        parsed.filter(members.isNotNull())
        .withColumn("units", units)
        .select(
            "response_id",
            *replies.extract_typed_fields(members),
            members["error"].try_cast("boolean").alias("error"),
            members["reason"].alias("reason"),
            *(F.col("units")[key].alias(name) for name, key in _UNIT_COLUMNS.items()),
            replies.day_count(members["daily"]).alias("day_count"),
        )
    )
