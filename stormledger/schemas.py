"""Explicit schemas for every table and layer. Schemas are never inferred from data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The daily metrics requested from the forecast service, in request order.
METRICS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "weather_code",
)
CATEGORIES = ("temp_category", "rain_category", "wind_category")
MEASURES = (*METRICS, *CATEGORIES, "risk_score")

# Optional map column in Silver and Gold that holds any additional metrics in a run.
EXTRA_METRICS = "extra_metrics"

# Forecasts are keyed by city name and date before loading, and by city id and date afterwards.
CITY_DATE_KEY = ["city", "forecast_date"]
FACT_KEY = ["city_id", "forecast_date"]

MAX_NAME_LENGTH = 100

_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def with_extra_metrics(schema: StructType) -> StructType:
    """Return the schema with the ``EXTRA_METRICS`` column appended."""
    return _build_schema(*schema, **{EXTRA_METRICS: MapType(_STRING, _DOUBLE)})


CITY_LIST = _build_schema(
    city=_STRING,
    lat=_DOUBLE,
    lng=_DOUBLE,
    country=_STRING,
    iso2=_STRING,
    admin_name=_STRING,
    capital=_STRING,
    population=_LONG,
    population_proper=_LONG,
)

LOCATIONS = _build_schema(StructField("line_no", _LONG), *CITY_LIST)

RESPONSES = _build_schema(
    response_id=_LONG,
    run_date=_DATE,
    lat=_DOUBLE,
    lng=_DOUBLE,
    requested_at=_TIMESTAMP_NTZ,
    elapsed_ms=_INT,
    status_code=_INT,
    body=_STRING,
)

# Response metadata fields that describe where and how the forecast was generated.
RESPONSE_FIELDS = _build_schema(
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    generationtime_ms=_DOUBLE,
    utc_offset_seconds=_INT,
    timezone=_STRING,
    elevation=_DOUBLE,
)

_SOURCE_FIELDS = _build_schema(
    source_seq=_LONG,
    run_date=_DATE,
    city=_STRING,
    admin_name=_STRING,
    lat=_DOUBLE,
    lng=_DOUBLE,
)

# The Bronze columns required for cleaning.
PAYLOADS = _build_schema(*_SOURCE_FIELDS, daily=_STRING)

BRONZE = _build_schema(*_SOURCE_FIELDS, *RESPONSE_FIELDS, daily=_STRING)

# Bronze as fetched, with any additional response fields preserved as strings.
FETCHED = _build_schema(*BRONZE, other_members=MapType(_STRING, _STRING))

FETCH_FAILURES = _build_schema(
    run_date=_DATE,
    line_no=_LONG,
    city=_STRING,
    reason=_STRING,
    response_id=_LONG,
    status_code=_INT,
)

SILVER = _build_schema(
    *_SOURCE_FIELDS, forecast_date=_DATE, **dict.fromkeys(METRICS, _DOUBLE)
)

SCORED = _build_schema(
    *SILVER, **dict.fromkeys(CATEGORIES, _STRING), risk_score=_DOUBLE
)

GOLD = _build_schema(*SCORED, extracted_at=_TIMESTAMP_NTZ)

BAD_PAYLOADS = _build_schema(
    source_seq=_LONG, run_date=_DATE, city=_STRING, reason=_STRING, daily=_STRING
)

VIOLATIONS = _build_schema(*SILVER, day_index=_INT, rule=_STRING, bad_value=_DOUBLE)

BLOCKED_CITIES = _build_schema(*GOLD, rule=_STRING)

REGIONS = _build_schema(id=_LONG, name=_STRING)

CITIES = _build_schema(id=_LONG, name=_STRING, lat=_DOUBLE, lng=_DOUBLE, admin_id=_LONG)

FACTS = _build_schema(
    id=_LONG,
    city_id=_LONG,
    forecast_date=_DATE,
    **(dict.fromkeys(METRICS, _DOUBLE) | {"weather_code": _INT}),
    **dict.fromkeys(CATEGORIES, _STRING),
    risk_score=_DOUBLE,
    extracted_at=_TIMESTAMP_NTZ,
)

# Facts as stored in the warehouse. run_date is the run that wrote the row, or null for imported rows.
LOADED_FACTS = _build_schema(*FACTS, run_date=_DATE)


class StarSchema(NamedTuple):
    """A snapshot of the three warehouse tables."""

    regions: DataFrame
    cities: DataFrame
    facts: DataFrame
