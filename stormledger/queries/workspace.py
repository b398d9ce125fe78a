"""Output locations for named queries."""

from pyspark.sql import SparkSession

from stormledger.session import new_output_path
from stormledger.sources.layers import Lake
from stormledger.sources.warehouse import Warehouse


def create_lake(spark: SparkSession, all_metrics: bool = False) -> Lake:
    """Create an empty lake in the shared directory."""
    return Lake(spark, new_output_path(spark, "lake"), all_metrics)


def create_warehouse(spark: SparkSession, data_dir: str | None = None) -> Warehouse:
    """Create a warehouse in the shared directory, either empty or seeded from the tables in ``data_dir``."""
    return Warehouse(spark, new_output_path(spark, "warehouse"), origin=data_dir)
