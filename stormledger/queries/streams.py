"""Backfills for the streaming jobs: each replays a stored table through its job and returns the result.

The table is written to the landing directory in ``deliveries`` batches. The job stops after each batch
and restarts from its checkpoint, as it would when run periodically by a scheduler.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators.facts import named_facts
from stormledger.queries.workspace import create_warehouse
from stormledger.schemas import PAYLOADS
from stormledger.session import new_output_path
from stormledger.sources.tables import read_table
from stormledger.streaming.arrivals import deliver, read_landing_stream
from stormledger.streaming.forecasts import AlertChanges, LatestForecasts, RegionOutlook
from stormledger.streaming.job import StreamJob
from stormledger.streaming.refresh import IncrementalRefresh
from stormledger.streaming.replies import FetchHealth, ReplyLanding

Job = TypeVar("Job", bound=StreamJob)


def _replay(
    job_factory: Callable[[SparkSession, str], Job],
    source_df: DataFrame,
    order: Column,
    deliveries: int,
) -> Job:
    spark = source_df.sparkSession
    job_root = new_output_path(spark, "stream")
    landing_dir = new_output_path(spark, "landing")
    for _ in deliver(source_df, order, landing_dir, deliveries):
        job_factory(spark, job_root).catch_up(
            read_landing_stream(spark, landing_dir, source_df.schema)
        )
    return job_factory(spark, job_root)


def stream_incremental_refresh(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Incrementally clean, validate, score and load raw runs, and return all facts with their dimension names."""
    warehouse = create_warehouse(spark, data_dir)
    bronze_df = read_table(spark, data_dir, "bronze_forecasts").select(*PAYLOADS.names)
    _replay(
        partial(IncrementalRefresh, warehouse_root=warehouse.root),
        bronze_df,
        F.unix_date("run_date"),
        deliveries,
    )
    return named_facts(warehouse.snapshot())


def stream_responses_to_bronze(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Ingest each successful response once, enriched with its city, and quarantine failed and unmatched ones."""
    job_factory = partial(
        ReplyLanding, locations=read_table(spark, data_dir, "locations")
    )
    responses_df = read_table(spark, data_dir, "forecast_responses")
    bronze_df = _replay(
        job_factory, responses_df, F.col("response_id"), deliveries
    ).table.read()
    location_cols = ("city", "admin_name", "lat", "lng")
    return bronze_df.selectExpr(
        "response_id",
        "source_seq AS line_no",
        "run_date",
        *location_cols,
        "day_count",
        "daily"
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Count requests, timeouts and errors per ten-minute window, updating as responses are logged."""
    responses_df = read_table(spark, data_dir, "forecast_responses").drop("body")
    return _replay(
        FetchHealth, responses_df, F.col("response_id"), deliveries
    ).table.read()


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return the latest scored forecast per city and date, even when older runs arrive late."""
    silver_df = read_table(spark, data_dir, "silver_forecasts")
    return _replay(
        LatestForecasts, silver_df, F.col("source_seq"), deliveries
    ).table.read()


def stream_region_outlook(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Aggregate daily summary metrics per region, retracting values superseded by a revision."""
    silver_df = read_table(spark, data_dir, "silver_forecasts")
    return _replay(
        RegionOutlook, silver_df, F.col("source_seq"), deliveries
    ).table.read()


def stream_alert_changes(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Emit an event whenever a new run raises, escalates, downgrades or clears the alert for a city and date."""
    silver_df = read_table(spark, data_dir, "silver_forecasts")
    return _replay(
        AlertChanges, silver_df, F.unix_date("run_date"), deliveries
    ).table.read()
