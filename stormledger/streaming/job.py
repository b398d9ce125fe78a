"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormledger.session import checkpoint_reliably
from stormledger.sources.versioned import VersionedTable

# Defaults, applied unless the session overrides them. State is stored on disk, and a commit uploads only its changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from that checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Apply the transformations that belong in the streaming query plan, including any stateful ones."""
        return rows

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a prepared micro-batch. After a crash, Spark replays the last batch with the same ID."""

    def start(self, rows: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. If omitted, process only the available data."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(rows)
            .writeStream.outputMode("update")
            .foreachBatch(self._deliver)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.root}/progress")

    def catch_up(self, rows: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(rows).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df, batch_id)


class StatefulJob(StreamJob):
    """A job whose ``prepare`` uses keyed state.

    The state store only advances when a micro-batch is evaluated. Each batch is therefore materialized exactly
    once before it is passed to ``absorb``, even if it has already been committed to the tables.
    """

    def start(self, rows: DataFrame, every: str | None = None) -> StreamingQuery:
        for key, value in STATE_STORE_CONFIG.items():
            rows.sparkSession.conf.set(key, rows.sparkSession.conf.get(key, value))
        return super().start(rows, every)

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(checkpoint_reliably(batch_df), batch_id)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Check whether a table already contains a micro-batch. Updates commit ``batch_id`` atomically with the rows."""
    return table.version.notes.get("batch_id", -1) >= batch_id
