"""Incrementally load raw runs into the warehouse as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.plans.refresh import RefreshPipeline
from stormledger.sources.layers import Lake
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.job import StreamJob


class IncrementalRefresh(StreamJob):
    """Cleans, validates, scores and loads a stream of complete Bronze runs, oldest first.

    Runs the same stages as the daily pipeline. The pipeline's ledger records failed and rejected runs, and lets
    a replayed micro-batch resume from the stage where it stopped.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse_root: str):
        super().__init__(spark, root)
        self.refresh = RefreshPipeline(
            Lake(spark, root), Warehouse(spark, warehouse_root)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.refresh.run_fetched(batch_df, batch_id)
