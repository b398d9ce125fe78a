"""Parsing and classification of forecast service responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.control import bind, first_matching_label
from stormledger.functions.payloads import DATES_KEY
from stormledger.schemas import RESPONSE_FIELDS

TIMEOUT_MS = 10_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def members(body: Column) -> Column:
    """Parse the top-level fields into a string map. Return null unless the body is exactly one JSON object.

    ``from_json`` stops reading after the first value. To detect trailing text, the body is parsed as the first
    element of an array whose second and final element must be a hash sentinel that the body can't forge.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        "items array<map<string,string>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        return F.when(
            envelope["malformed"].isNull() & (F.get(items, 1)["seal"] == sentinel),
            F.get(items, 0),
        )

    return bind(parsed, unwrap)


def extract_typed_fields(parsed: Column) -> list[Column]:
    """Extract the forecast metadata fields as typed columns. Fields that are missing or fail to cast become null."""
    return [
        parsed[field.name].try_cast(field.dataType).alias(field.name)
        for field in RESPONSE_FIELDS
    ]


def extract_bronze_fields(parsed: Column) -> list[Column]:
    """Extract all response fields: the typed columns, ``daily`` as a string, and a map of any extra fields."""
    known_fields = [*RESPONSE_FIELDS.names, "daily"]
    extra_fields = F.map_filter(parsed, lambda name, _: ~name.isin(known_fields))
    return [
        *extract_typed_fields(parsed),
        parsed["daily"].alias("daily"),
        extra_fields.alias("other_members"),
    ]


def day_count(daily: Column) -> Column:
    """Return the length of a JSON payload's dates array, or null if it has no such array."""
    return F.array_size(F.from_json(daily, f"`{DATES_KEY}` array<string>")[DATES_KEY])


def classify_transport_failure() -> Column:
    """Return 'timeout', 'network_error' or 'http_error', or null if the request succeeded within the timeout."""
    status = F.col("status_code")
    return first_matching_label(
        {
            "timeout": F.col("elapsed_ms") > TIMEOUT_MS,
            "network_error": status.isNull(),
            "http_error": status >= 400,
        }
    )
