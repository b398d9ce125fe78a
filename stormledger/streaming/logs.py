"""Append-only Parquet tables for streaming output, with one directory per micro-batch.

Each write attempt uses its own directory, which is committed once Spark writes the ``_SUCCESS`` marker. Readers
therefore never see partial output from a crash, and nothing has to be deleted or renamed.
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.session import create_small_df
from stormledger.sources.files import Folder
from stormledger.sources.versioned import is_versioned, week_partition

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchLog:
    """A table with idempotent micro-batch appends, partitioned by the week of ``date_column``.

    If later rows revise earlier ones, ``merge_fn`` reduces any subset of rows to its current state. Rows are
    merged on read, and ``rewrite`` compacts the table by persisting the merged result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        if is_versioned(spark, path):
            raise FileExistsError(
                f"{path} holds a versioned table; replay the stream into a new folder"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = date_column
        self._settle = merge_fn

    def read(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Return the merged rows, optionally limited to the given week partitions."""
        return self._settle(self.entries(weeks)).select(*self.schema.names)

    def entries(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Return the stored rows without merging, including superseded ones."""
        return self._rows(self._current().values(), weeks)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed."""
        self._write(df, f"batches/{batch_id}")

    def rewrite(self) -> None:
        """Compact the merged rows into one directory for subsequent reads. Safe to call while the stream is running."""
        if active_dirs := self._current():
            self._write(
                self._settle(self._rows(active_dirs.values())),
                f"rewrites/{max(active_dirs)}",
            )

    def _current(self) -> dict[int, str]:
        """Return the directories of the latest compaction and later batches, keyed by the last batch ID in each."""
        active_dirs = {}
        for kind in ("rewrites", "batches"):
            last_compacted_id = max(active_dirs, default=-1)
            for batch_id in sorted(
                map(int, Folder(self.spark, f"{self.path}/{kind}").names()),
                reverse=True,
            ):
                if batch_id > last_compacted_id and (
                    committed_dir := self._finished(f"{kind}/{batch_id}")
                ):
                    active_dirs[batch_id] = committed_dir
                    if kind == "rewrites":
                        break
        return active_dirs

    def _finished(self, subdir: str) -> str | None:
        attempts = Folder(self.spark, f"{self.path}/{subdir}")
        return next(
            (
                f"{attempts.path}/{attempt}"
                for attempt in attempts.names()
                if attempts.has(f"{attempt}/_SUCCESS")
            ),
            None,
        )

    def _rows(
        self, directories: Collection[str], weeks: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{directory}/{partition}"
            for directory in directories
            for partition in Folder(self.spark, directory).names()
            if weeks is None or partition.removeprefix("week=") in weeks
        ]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], self.schema)
        )

    def _write(self, df: DataFrame, subdir: str) -> None:
        if not self._finished(subdir):
            rebalanced = (
                df.select(*self.schema.names)
                .hint("rebalance", self.day)
                .withColumn("week", week_partition(self.day))
            )
            writer = rebalanced.write.option(_SUCCESS_MARKER_KEY, "true").partitionBy(
                "week"
            )
            writer.parquet(f"{self.path}/{subdir}/{uuid.uuid4().hex}")
