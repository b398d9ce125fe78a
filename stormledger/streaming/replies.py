"""Streaming jobs over logged API responses. Delivery is at-least-once, so duplicates may arrive at any time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from stormledger.functions import replies
from stormledger.operators import fetching
from stormledger.operators.ordering import first_per_key, build_lookup_table
from stormledger.schemas import FETCHED, RESPONSES
from stormledger.session import (
    broadcast_if_small,
    checkpoint_reliably,
    run_concurrently,
)
from stormledger.sources.versioned import VersionedTable, list_week_partitions
from stormledger.streaming.job import StatefulJob, is_batch_committed
from stormledger.streaming.logs import BatchLog

_COORDINATE_KEY = ["lat", "lng"]
_HEALTH_SCHEMA = (
    "interval_start timestamp_ntz, requests long, timeouts long, network_errors long, "
    "http_errors long, answered long, max_elapsed_ms int"
)
# Maps each count column in the health table to the transport failure type it counts.
_OUTCOMES = {
    "timeouts": "timeout",
    "network_errors": "network_error",
    "http_errors": "http_error",
    "answered": None,
}


def read_landed_bronze(
    spark: SparkSession, root: str, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read ``ReplyLanding`` output under ``root`` as Bronze, keeping the first response per run and city list line."""
    landed = _open_landing_table(spark, root).read()
    filtered = (
        landed
        if run_dates is None
        else landed.filter(F.col("run_date").isin(list(run_dates)))
    )
    return first_per_key(filtered, ["run_date", "source_seq"], "response_id").select(
        *FETCHED.names
    )


def _open_landing_table(spark: SparkSession, root: str) -> BatchLog:
    schema = (
        StructType([*FETCHED])
        .add("response_id", LongType())
        .add("day_count", IntegerType())
    )
    return BatchLog(spark, f"{root}/bronze", schema, "run_date")


class ReplyLanding(StatefulJob):
    """Appends each valid response to ``table``, once per listed city at its coordinates, and the rest to ``rejects``.

    Landed rows have all Bronze columns, with the city list line number as ``source_seq``.
    """

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame):
        super().__init__(spark, root)
        self.places = fetching.select_locations(locations).withColumnRenamed(
            "line_no", "source_seq"
        )
        self.table = _open_landing_table(spark, root)
        rejects_schema = StructType([*RESPONSES]).add("reason", StringType())
        self.rejects = BatchLog(spark, f"{root}/rejects", rejects_schema, "run_date")

    def prepare(self, rows: DataFrame) -> DataFrame:
        return fetching.validate_responses(rows.dropDuplicates(["response_id"]))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        valid = batch_df.filter(F.isnull("reason"))
        invalid = batch_df.filter(F.isnotnull("reason"))
        # Filter the city list to the batch's coordinates during the scan, so a small batch never shuffles the full list.
        batch_coordinates = broadcast_if_small(
            checkpoint_reliably(valid.select(*_COORDINATE_KEY).distinct())
        )
        locations = checkpoint_reliably(
            self.places.join(batch_coordinates, _COORDINATE_KEY, "left_semi")
        )

        parsed = valid.select(
            "response_id",
            "run_date",
            *_COORDINATE_KEY,
            *replies.extract_bronze_fields(F.col("members")),
        )
        matched = parsed.withColumn(
            "day_count", replies.day_count(F.col("daily"))
        ).join(locations, _COORDINATE_KEY)
        unmatched = valid.join(
            build_lookup_table(locations.select(*_COORDINATE_KEY), _COORDINATE_KEY),
            _COORDINATE_KEY,
            "left_anti",
        )
        rejected = invalid.unionByName(
            unmatched.withColumn("reason", F.lit("unmatched"))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add(matched, batch_id),
            lambda: self.rejects.add(rejected, batch_id),
        )


class FetchHealth(StatefulJob):
    """Maintains request, timeout and error counts in ``table``, per tumbling window of request time."""

    def __init__(self, spark: SparkSession, root: str, interval_minutes: int = 10):
        if 24 * 60 % interval_minutes:
            raise ValueError("a day must hold a whole number of intervals")
        super().__init__(spark, root)
        self.interval = f"{interval_minutes} minutes"
        self.table = VersionedTable(
            spark,
            f"{root}/health",
            StructType.fromDDL(_HEALTH_SCHEMA),
            "interval_start",
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "response_id", "requested_at", "elapsed_ms", "status_code"
        ).dropDuplicates(["response_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.table, batch_id):
            weeks = list_week_partitions(batch_df, "requested_at")
            self.table.replace(
                self._add_up(self.table.read(weeks), batch_df), weeks, batch_id=batch_id
            )

    def _add_up(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        failure = replies.classify_transport_failure()
        increments = batch_df.select(
            F.window("requested_at", self.interval)["start"].alias("interval_start"),
            F.lit(1).alias("requests"),
            *(
                failure.eqNullSafe(outcome).cast("int").alias(name)
                for name, outcome in _OUTCOMES.items()
            ),
            F.col("elapsed_ms").alias("max_elapsed_ms"),
        )
        sums = [F.sum(name).alias(name) for name in ("requests", *_OUTCOMES)]
        max_latency = F.max("max_elapsed_ms").alias("max_elapsed_ms")
        return (
            existing_df.unionByName(increments)
            .groupBy("interval_start")
            .agg(*sums, max_latency)
        )
