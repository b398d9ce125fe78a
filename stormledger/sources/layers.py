"""Data lake layers: Bronze, Silver, Gold and their reject tables, stored as plain Parquet partitioned by run."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger import schemas
from stormledger.session import partitioned_writer, create_small_df
from stormledger.sources.files import Folder
from stormledger.sources.tables import table_path

_RUN_FOLDER = "run_date="


class Layer:
    """A Parquet table partitioned by run date, so each run can be read or overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def runs(self) -> list[date]:
        """Return the run dates of existing partitions, oldest first."""
        names = Folder(self.spark, self.path).names()
        return [
            date.fromisoformat(n.removeprefix(_RUN_FOLDER))
            for n in names
            if n.startswith(_RUN_FOLDER)
        ]

    def read(self, runs: Collection[date] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default. Files in other partitions are not listed."""
        paths = [
            self._folder(run) for run in self.runs() if runs is None or run in runs
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def write(self, df: DataFrame, runs: Collection[date] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any of ``runs`` missing from it. Others are unchanged."""
        df = df.selectExpr(*self.schema.names)
        existing_runs = set(runs).intersection(self.runs())
        observation = Observation()
        if existing_runs:
            df = df.observe(observation, F.collect_set("run_date").alias("runs"))
        writer = partitioned_writer(df, "run_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        if existing_runs:
            empty_df = create_small_df(self.spark, [], self.schema).drop("run_date")
            for run in existing_runs.difference(observation.get["runs"]):
                empty_df.write.parquet(self._folder(run), mode="overwrite")

    def take_over(self, staging_layer: "Layer", runs: Collection[date]) -> None:
        """Promote runs from a staging layer with the same schema. The staging layer can't be reused afterwards.

        New partitions are moved into place. A partition is rewritten only if it already exists in this layer or
        is staged on a different file system.
        """
        source = Folder(self.spark, staging_layer.path)
        runs_to_move = (
            set(runs).difference(self.runs())
            if source.can_move_to(Folder(self.spark, self.path))
            else set()
        )
        for run in sorted(runs_to_move):
            source.move(f"{_RUN_FOLDER}{run}", self._folder(run))
        if (runs_to_rewrite := set(runs) - runs_to_move) or not runs_to_move:
            self.write(staging_layer.read(runs_to_rewrite))

    def append(self, df: DataFrame) -> None:
        """Append rows to their run partitions."""
        partitioned_writer(df.selectExpr(*self.schema.names), "run_date").parquet(
            self.path, mode="append"
        )

    def _folder(self, run: date) -> str:
        return f"{self.path}/{_RUN_FOLDER}{run}"


class Lake:
    """All layers under one root directory, which named queries can use as a data directory.

    With ``all_metrics``, Silver and Gold also retain any extra metrics in a run. Runs written with and
    without it, or with different metrics, can be read back as a single layer.
    """

    def __init__(self, spark: SparkSession, root: str, all_metrics: bool = False):
        self.spark = spark
        self.root = root
        self.all_metrics = all_metrics
        base_schemas = (schemas.SILVER, schemas.GOLD)
        silver_schema, gold_schema = (
            map(schemas.with_extra_metrics, base_schemas)
            if all_metrics
            else base_schemas
        )
        self.bronze = Layer(
            spark, table_path(root, "bronze_forecasts"), schemas.FETCHED
        )
        self.silver = Layer(spark, table_path(root, "silver_forecasts"), silver_schema)
        self.gold = Layer(spark, table_path(root, "gold_forecasts"), gold_schema)
        self.fetch_failures = Layer(
            spark, f"{root}/rejects/fetch_failures", schemas.FETCH_FAILURES
        )
        self.bad_payloads = Layer(
            spark, f"{root}/quarantine/payloads", schemas.BAD_PAYLOADS
        )
        self.violations = Layer(
            spark, f"{root}/quarantine/violations", schemas.VIOLATIONS
        )
        self.blocked_cities = Layer(
            spark, f"{root}/quarantine/blocked_cities", schemas.BLOCKED_CITIES
        )

    def late_rows(self, delivery_id: int) -> Layer:
        """Return the reject layer for a delivery's raw rows that arrived after their runs had ended."""
        return Layer(
            self.spark,
            f"{self.root}/rejects/late_rows/delivery={delivery_id}",
            schemas.PAYLOADS,
        )
