"""Versioned Parquet tables with atomic updates and no dependency on a table format JAR.

Plain Parquet has no MERGE, and overwriting a partition in place loses data if the job fails midway. Instead,
Spark writes each update to a new directory, then commits a small JSON manifest listing the table's
directories. Readers see the previous version until the manifest appears, and each read is an immutable snapshot.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.functions.dates import period_start
from stormledger.session import create_small_df
from stormledger.sources.files import Folder, Journal

_WEEK_FOLDER = "week="
_UNPARTITIONED = "all"


def week_partition(date_col: Column | str) -> Column:
    """Return the partition value for a date or timestamp: the Monday of its week, as a string."""
    return period_start(date_col, "week").cast("string")


def list_week_partitions(df: DataFrame, date_col: str) -> list[str]:
    """Return the sorted, distinct week partitions in a DataFrame."""
    return sorted(
        row[0] for row in df.select(week_partition(date_col)).distinct().collect()
    )


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether a versioned table exists at the path."""
    return Journal(spark, f"{path}/versions").exists()


@dataclass(frozen=True)
class TableVersion:
    """Manifest for one table version: data directories by week, the path of any base files, and writer metadata."""

    number: int = 0
    origin: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table with atomic updates, partitioned by the week of ``date_col`` if given.

    The table is created if it doesn't exist. ``origin`` references existing Parquet files as base data without
    copying them; they are read-only and serve the weeks that have not been overwritten. If the origin is another
    versioned table, this table starts as a shallow clone of its current version.

    An instance is pinned to the version it last saw; ``reload`` refreshes it. Only one writer at a time is
    supported, and a writer with a stale version fails instead of overwriting a newer commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_col: str | None = None,
        origin: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day = date_col
        self._versions = Journal(spark, f"{path}/versions")
        origin = origin and Folder(spark, origin).absolute()
        if self._versions.exists():
            self.reload()
        else:
            self.version = self._first_version(origin)
            self._versions.save(asdict(self.version))
        if origin not in (None, self.version.origin, self.version.notes.get("copy_of")):
            raise FileExistsError(
                f"{path} already holds a table that doesn't start from {origin}"
            )

    def reload(self) -> None:
        """Load the latest committed version."""
        self.version = TableVersion(**self._versions.latest())

    def read(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read the given week partitions, or the whole table by default."""
        partitions = [
            folders
            for week, folders in self.version.folders.items()
            if weeks is None or week in weeks
        ]
        paths = [self.location(folder) for folders in partitions for folder in folders]
        reader = self.spark.read.schema(self.schema)
        all_replaced = weeks is not None and self.version.folders.keys() >= set(weeks)
        if self.version.origin is None or all_replaced:
            return (
                reader.parquet(*paths)
                if paths
                else create_small_df(self.spark, [], self.schema)
            )
        origin_df = self._adopted_rows(weeks)
        return origin_df.unionByName(reader.parquet(*paths)) if paths else origin_df

    def location(self, folder: str) -> str:
        """Resolve a manifest entry to a path. Entries cloned from another table are already fully qualified."""
        return folder if ":/" in folder else f"{self.path}/data/{folder}"

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table."""
        if self.day and self.version.origin:
            raise ValueError(
                "weeks of adopted files can be replaced, but not appended to"
            )
        folders = dict(self.version.folders)
        for week, folder in self.stage(self.arrange(df)).items():
            folders[week] = [*folders.get(week, []), folder]
        self._commit(folders, notes)

    def replace(self, df: DataFrame, weeks: Collection[str], **notes: Any) -> None:
        """Overwrite the given week partitions with ``df``."""
        self.publish(self.stage(self.arrange(df)), weeks, **notes)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(
            {week: [folder] for week, folder in self.stage(self.arrange(df)).items()},
            {},
            origin=None,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by day to produce evenly sized files. Spark splits skewed days across tasks."""
        if self.day is None:
            return df.hint("rebalance")
        dated_df = df.withColumn("_day", F.col(self.day).cast("date"))
        return dated_df.hint("rebalance", "_day").withColumn(
            "week", week_partition("_day")
        )

    def stage(self, rebalanced_df: DataFrame) -> dict[str, str]:
        """Write the output of ``arrange`` without committing it, and return each week's new directory."""
        update_id = f"{self.version.number + 1}-{uuid.uuid4().hex}"
        target = f"{self.path}/data/{update_id}"
        if self.day is None:
            rebalanced_df.selectExpr(*self.schema.names).write.parquet(target)
            return {_UNPARTITIONED: update_id}
        rebalanced_df.selectExpr(*self.schema.names, "week").write.partitionBy(
            "week"
        ).parquet(target)
        return {
            name.removeprefix(_WEEK_FOLDER): f"{update_id}/{name}"
            for name in Folder(self.spark, target).names()
        }

    def publish(
        self, staged: dict[str, str], weeks: Collection[str], **notes: Any
    ) -> None:
        """Commit staged directories, replacing the given weeks. Weeks with no staged data become empty."""
        if unexpected_weeks := staged.keys() - set(weeks):
            raise ValueError(
                f"rows fall outside the weeks being replaced: {sorted(unexpected_weeks)}"
            )
        replacements = {
            week: [staged[week]] if week in staged else [] for week in weeks
        }
        self._commit(self.version.folders | replacements, notes)

    def unused_folders(self) -> list[str]:
        """List directories this version no longer references, for a retention job to expire once readers finish."""
        referenced = {
            folder for folders in self.version.folders.values() for folder in folders
        }
        data_dir = f"{self.path}/data"
        folders = [
            name
            for name in Folder(self.spark, data_dir).names()
            if int(name.split("-")[0]) <= self.version.number
        ]
        if self.day:
            folders = [
                f"{name}/{week}"
                for name in folders
                for week in Folder(self.spark, f"{data_dir}/{name}").names()
            ]
        return [
            f"{data_dir}/{folder}" for folder in folders if folder not in referenced
        ]

    def _first_version(self, origin: str | None) -> TableVersion:
        if origin is None or not is_versioned(self.spark, origin):
            return TableVersion(origin=origin)
        source = VersionedTable(self.spark, origin, self.schema, self.day)
        folders = {
            week: list(map(source.location, entries))
            for week, entries in source.version.folders.items()
        }
        return TableVersion(
            0,
            source.version.origin,
            folders,
            source.version.notes | {"copy_of": origin},
        )

    def _adopted_rows(self, weeks: Collection[str] | None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.version.origin)
        if self.day is None or (weeks is None and not self.version.folders):
            return df
        week_start = period_start(self.day, "week")
        if weeks is None:
            return df.filter(~week_start.isin(_parse_week_dates(self.version.folders)))
        origin_weeks = _parse_week_dates(set(weeks) - self.version.folders.keys())
        # The range predicate is logically redundant, but it can be pushed down for Parquet data skipping.
        return df.filter(
            F.col(self.day).between(
                origin_weeks[0], F.date_add(F.lit(origin_weeks[-1]), 6)
            )
            & week_start.isin(origin_weeks)
        )

    def _commit(
        self, folders: dict[str, list[str]], notes: dict[str, Any], **changes: Any
    ) -> None:
        current = replace(self.version, **changes)
        version = replace(
            current,
            number=current.number + 1,
            folders=folders,
            notes=current.notes | notes,
        )
        self._versions.save(asdict(version))
        self.version = version


def _parse_week_dates(weeks: Collection[str]) -> list[date]:
    return sorted(map(date.fromisoformat, weeks))
