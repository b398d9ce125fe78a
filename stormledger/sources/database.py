"""JDBC access to the warehouse tables in a relational database."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.schemas import CITIES, FACT_KEY, FACTS, REGIONS, StarSchema
from stormledger.session import (
    DATABASE_URL,
    broadcast_if_small,
    local_dir,
    is_local_mode,
    materialize_to_parquet,
)

# Database table names and their schemas, with parent tables first.
TABLES = {"admin_region": REGIONS, "city": CITIES, "weather_detail": FACTS}

_FACT_TABLE = "weather_detail"

# One row is inserted per reconciliation so that readers can detect the change.
_LOG_TABLE = "reconciliation"


class CatchUpResult(NamedTuple):
    """Counts of rows inserted per table and facts deleted by an incremental sync."""

    regions_sent: int
    cities_sent: int
    facts_sent: int
    facts_removed: int


class ReconciliationResult(NamedTuple):
    """Counts of rows deleted and inserted while reconciling a table. An updated row counts in both."""

    removed: int
    sent: int


class Database:
    """JDBC client for a database that uses ANSI identifier quoting, such as PostgreSQL.

    ``connections`` is the maximum number of tasks that may connect concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 8,
        batch_size: int = 10_000,
    ):
        self.spark, self.url = spark, url
        self.connections = connections
        self.batch_size = batch_size

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Create a client from the session configuration.

        In local mode, fall back to a new embedded Derby database if no URL is set. It opens no port and is
        only accessible from this process.
        """
        url = spark.conf.get(DATABASE_URL, None)
        if url is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {DATABASE_URL} to a JDBC address that all executors can reach"
                )
            system = spark.sparkContext._jvm.java.lang.System
            system.getProperties().putIfAbsent(
                "derby.stream.error.file", f"{local_dir()}/derby.log"
            )
            url = f"jdbc:derby:{local_dir()}/database-{uuid.uuid4().hex};create=true"
        return cls(spark, url)

    def append(self, star: StarSchema) -> int:
        """Append regions, then cities, then facts, creating missing tables. Return the fact count."""
        for (table, schema), df in zip(TABLES.items(), star):
            self._append(table, df.select(*schema.names))
        return star.facts.count()

    def catch_up(self, star: StarSchema) -> CatchUpResult:
        """Incrementally sync rows loaded into the warehouse since the last sync.

        Loads assign increasing IDs, so each table's maximum ID is its high-water mark. Tasks write newer rows to
        staging tables. A single transaction then applies them, upserting facts by city and date, so readers
        never see a partial load and a failed attempt is safe to retry.
        """
        with self._staging() as staging:
            for (table, schema), df in zip(TABLES.items(), star):
                df = df.select(*schema.names)
                self._append(table, df.limit(0))
                max_id = self._highest_id(table)
                self._append(
                    staging[table],
                    df if max_id is None else df.filter(F.col("id") > max_id),
                )
            key_condition = " AND ".join(
                f'sent."{name}" = {_FACT_TABLE}."{name}"' for name in FACT_KEY
            )
            is_replaced = f"EXISTS (SELECT 1 FROM {staging[_FACT_TABLE]} sent WHERE {key_condition})"
            deleted, *inserted = self._transact(
                [
                    f"DELETE FROM {_FACT_TABLE} WHERE {is_replaced}",
                    *_build_insert_statements(staging),
                ]
            )
            return CatchUpResult(*inserted, deleted)

    def reconcile(self, star: StarSchema) -> dict[str, ReconciliationResult]:
        """Fully sync the tables with the warehouse, including rows deleted or updated by a repair or compaction.

        Unlike ``catch_up``, this scans both sides in full. Spark compares them and writes only mismatched IDs.
        A single transaction replaces those rows, deleting from child tables first and inserting into parent
        tables first. The row changes are atomic and idempotent. Missing tables are created.
        """
        star = StarSchema(
            *(df.select(*schema.names) for df, schema in zip(star, TABLES.values()))
        )
        self.append(StarSchema(*(df.limit(0) for df in star)))
        self._append(_LOG_TABLE, self.spark.range(0))
        with self._staging() as to_delete, self._staging() as to_insert:
            for table, source_df, target_df in zip(TABLES, star, self.read()):
                mismatched_ids = materialize_to_parquet(
                    _find_mismatched_ids(source_df, target_df), f"{table}-differences"
                )
                self._append(to_delete[table], mismatched_ids)
                self._append(
                    to_insert[table],
                    source_df.join(
                        broadcast_if_small(mismatched_ids), "id", "left_semi"
                    ),
                )
            deletes = [
                f'DELETE FROM {table} WHERE "id" IN (SELECT "id" FROM {to_delete[table]})'
                for table in TABLES
            ]
            log_insert = f'INSERT INTO {_LOG_TABLE} ("id") VALUES ({(self._highest_id(_LOG_TABLE) or 0) + 1})'
            counts = self._transact(
                [*reversed(deletes), *_build_insert_statements(to_insert), log_insert]
            )
        return dict(
            zip(
                TABLES,
                map(
                    ReconciliationResult,
                    reversed(counts[: len(TABLES)]),
                    counts[len(TABLES) :],
                ),
            )
        )

    def has_table(self, table: str = _FACT_TABLE) -> bool:
        """Return whether a table exists. Defaults to the fact table, which is created last."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return metadata.getTables(
                None,
                connection.getSchema(),
                _normalize_table_name(metadata, table),
                None,
            ).next()

    def read(self) -> StarSchema:
        """Read all three tables with ``read_table``. Every Spark action queries the database again."""
        return StarSchema(*map(self.read_table, TABLES))

    def read_table(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned into ID ranges with equal row counts even if IDs are sparse.

        Predicate pushdown is enabled only for facts. Region and city names must match exactly, regardless of
        the database's collation.
        """
        bounds = self._id_cuts(table)
        lower_conditions = ["1 = 1", *(f'"id" >= {bound}' for bound in bounds)]
        upper_conditions = [*(f'"id" < {bound}' for bound in bounds), "1 = 1"]
        reader = self.spark.read.options(
            fetchsize=self.batch_size,
            pushDownPredicate=table == _FACT_TABLE,
            preferTimestampNTZ=True,
        )
        return reader.jdbc(
            self.url,
            table,
            predicates=[
                f"{lower} AND {upper}"
                for lower, upper in zip(lower_conditions, upper_conditions)
            ],
        )

    def snapshot(self, max_attempts: int = 3) -> StarSchema:
        """Materialize a consistent snapshot of the tables.

        Tasks can't share a transaction. However, every incremental sync and reconciliation increases a maximum
        ID, so the snapshot is consistent if none of them changed during the read.
        """
        for _ in range(max_attempts):
            state_before = self._state()
            snapshot = StarSchema(
                *(
                    materialize_to_parquet(self.read_table(table), table)
                    for table in TABLES
                )
            )
            if state_before == self._state():
                return snapshot
        raise RuntimeError(
            f"the database changed during each of {max_attempts} attempts to read it"
        )

    def _state(self) -> list[int | None]:
        last_reconciliation = (
            self._highest_id(_LOG_TABLE) if self.has_table(_LOG_TABLE) else None
        )
        return [*map(self._highest_id, TABLES), last_reconciliation]

    @contextmanager
    def _staging(self) -> Iterator[dict[str, str]]:
        """Yield a unique staging table name for each table, and drop any staging tables created on exit."""
        staging = {table: f"{table}_{uuid.uuid4().hex[:16]}" for table in TABLES}
        try:
            yield staging
        finally:
            self._transact(
                [
                    f"DROP TABLE {table}"
                    for table in staging.values()
                    if self.has_table(table)
                ]
            )

    def _append(self, table: str, df: DataFrame) -> None:
        """Append rows, then create any missing indexes. The indexes are non-unique, so they never reject rows."""
        df.write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        ).jdbc(self.url, table, "append")
        missing = {f"{table}_by_id": ["id"]} | (
            {f"{table}_by_key": FACT_KEY} if "city_id" in df.columns else {}
        )
        with self._connection() as connection:
            metadata = connection.getMetaData()
            indexes = metadata.getIndexInfo(
                None,
                connection.getSchema(),
                _normalize_table_name(metadata, table),
                False,
                True,
            )
            while indexes.next():
                missing.pop((indexes.getString("INDEX_NAME") or "").lower(), None)
        self._transact(
            [
                f"CREATE INDEX {name} ON {table} ({_quote_identifiers(key)})"
                for name, key in missing.items()
            ]
        )

    def _highest_id(self, table: str) -> int | None:
        return self._number(f'SELECT MAX("id") FROM {table}')

    def _id_cuts(self, table: str) -> list[int]:
        """Return the lower ID bound of each partition after the first. The lookups total one index scan."""
        row_count = self._number(f"SELECT COUNT(*) FROM {table}")
        stride = max(math.ceil(row_count / self.connections), self.batch_size)
        bounds = []
        for _ in range(stride, row_count, stride):
            remaining = f'{table} WHERE "id" >= {bounds[-1]}' if bounds else table
            bound = self._number(
                f'SELECT "id" FROM {remaining} ORDER BY "id" OFFSET {stride} ROWS FETCH FIRST 1 ROWS ONLY'
            )
            if bound is not None:
                bounds.append(bound)
        return bounds

    def _number(self, query: str) -> int | None:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getObject(1) if result.next() else None

    def _transact(self, statements: Iterable[str]) -> list[int]:
        with self._connection() as connection:
            return [
                connection.createStatement().executeUpdate(statement)
                for statement in statements
            ]

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a connection scoped to a single transaction."""
        connection = self.spark.sparkContext._jvm.java.sql.DriverManager.getConnection(
            self.url
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _find_mismatched_ids(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return IDs whose rows differ in value or count between source and target. The comparison is null-safe."""
    signed_df = source_df.withColumn("surplus", F.lit(1)).union(
        target_df.select(*source_df.columns, F.lit(-1))
    )
    diff_df = signed_df.groupBy(*source_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return diff_df.filter(F.col("surplus") != 0).select("id").distinct()


def _build_insert_statements(staging: dict[str, str]) -> Iterator[str]:
    for table, schema in TABLES.items():
        columns = _quote_identifiers(schema.names)
        yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging[table]}"


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _normalize_table_name(metadata: JavaObject, table: str) -> str:
    return table.upper() if metadata.storesUpperCaseIdentifiers() else table
