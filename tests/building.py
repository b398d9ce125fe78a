"""Builders for small synthetic test datasets. Dates are given as day numbers in January 2026."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger import schemas
from stormledger.schemas import METRICS, StarSchema
from stormledger.session import create_small_df
from stormledger.sources.tables import SCHEMAS, table_path

CALM_WEATHER = {
    "temperature_2m_max": 21.5,
    "precipitation_sum": 0.0,
    "wind_speed_10m_max": 0.0,
}


def day(number: int | None) -> date | None:
    return None if number is None else date(2026, 1, 1) + timedelta(days=number - 1)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from mappings, with null for missing columns. Rows are reversed to expose order dependence."""
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_small_df(
        spark,
        [[row.get(name) for name in schema.names] for row in reversed(rows)],
        schema,
    )


def write_tables(spark: SparkSession, data_dir, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to a data directory and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).coalesce(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def payload(
    days: Sequence[int | None],
    values: Sequence | None = None,
    **overrides: Sequence | None
) -> str:
    """Return the ``repr`` of a daily payload dict in which each metric defaults to ``values`` unless overridden."""
    values = [10] * len(days) if values is None else list(values)
    dates = [None if number is None else str(day(number)) for number in days]
    return repr({"time": dates} | dict.fromkeys(METRICS, values) | overrides)


def raw(
    source_seq: int,
    daily: str | None,
    city: str | None = "A",
    run: int = 1,
    **overrides
) -> dict:
    location = {"city": city, "admin_name": "North", "lat": 1.0, "lng": 2.0}
    return {
        "source_seq": source_seq,
        "run_date": day(run),
        **location,
        "daily": daily,
    } | overrides


def forecast(
    source_seq: int,
    city: str,
    forecast_day: int,
    run: int = 1,
    score: float = 0,
    **overrides
) -> dict:
    """Build a Silver row with the given risk ``score`` (at most 75), using wind first and rain for the remainder."""
    weather = CALM_WEATHER | {
        "wind_speed_10m_max": 2.0 * min(score, 37.5),
        "precipitation_sum": max(score - 37.5, 0) / 0.75,
    }
    location = {"city": city, "admin_name": "North", "lat": 1.0, "lng": 2.0}
    return {
        "source_seq": source_seq,
        "run_date": day(run),
        **location,
        "forecast_date": day(forecast_day),
        **weather,
    } | overrides


def make_location(
    line_no: int, city: str | None, lat: float | None, **overrides
) -> dict:
    return {
        "line_no": line_no,
        "city": city,
        "lat": lat,
        "lng": 0.0,
        "admin_name": "North",
    } | overrides


def make_response(
    response_id: int,
    lat: float | None,
    body: str | None = "{}",
    run: int = 1,
    **overrides
) -> dict:
    request_metadata = {
        "requested_at": datetime(2026, 1, run),
        "elapsed_ms": 100,
        "status_code": 200,
    }
    return {
        "response_id": response_id,
        "run_date": day(run),
        "lat": lat,
        "lng": 0.0,
        **request_metadata,
        "body": body,
    } | overrides


def region(region_id: int, name: str) -> dict:
    return {"id": region_id, "name": name}


def city(
    city_id: int, name: str, admin_id: int = 1, lat: float = 1.0, lng: float = 2.0
) -> dict:
    return {"id": city_id, "name": name, "lat": lat, "lng": lng, "admin_id": admin_id}


def make_fact(
    fact_id: int,
    city_id: int,
    forecast_day: int,
    score: float | None = None,
    **overrides
) -> dict:
    return {
        "id": fact_id,
        "city_id": city_id,
        "forecast_date": day(forecast_day),
        "risk_score": score,
    } | overrides


def make_star_schema(
    spark: SparkSession,
    regions: Iterable[Mapping],
    cities: Iterable[Mapping],
    facts: Iterable[Mapping],
) -> StarSchema:
    return StarSchema(
        make_df(spark, schemas.REGIONS, regions),
        make_df(spark, schemas.CITIES, cities),
        make_df(spark, schemas.FACTS, facts),
    )
