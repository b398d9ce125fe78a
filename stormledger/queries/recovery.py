"""Queries that recover the warehouse from rejected runs and constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import facts
from stormledger.operators.serving import Serving
from stormledger.plans import load, recover, refine
from stormledger.queries.workspace import create_lake, create_warehouse
from stormledger.schemas import CATEGORIES
from stormledger.session import new_output_path
from stormledger.sources.tables import read_table


def backfill_refused_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, backfill rejected runs without their blocking cities, and return each row's outcome."""
    lake = create_lake(spark)
    warehouse = create_warehouse(spark, data_dir)
    refine.score(lake, read_table(spark, data_dir, "silver_forecasts"))
    outcomes = recover.backfill(
        lake, warehouse, load.load(warehouse, lake.gold.read()).admission.refused
    )

    snapshot = warehouse.snapshot()
    is_quarantined = F.col("outcome") == "set_aside"
    loaded = facts.with_current_fact(
        outcomes.filter(~is_quarantined), snapshot.cities, snapshot.facts
    )
    loaded = loaded.select(*outcomes.columns, "current_run_date", "current_score")
    return loaded.unionByName(outcomes.filter(is_quarantined), allowMissingColumns=True)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate cities, quarantine orphan and duplicate facts, fix labels, and return each fact's outcome."""
    warehouse = create_warehouse(spark, data_dir)
    diagnosed_facts = recover.repair(
        warehouse, new_output_path(spark, "quarantine")
    ).facts
    retained_outcome = F.when(
        F.col("merged_id") != F.col("city_id"), "moved"
    ).otherwise("kept")
    outcomes = diagnosed_facts.select(
        "id", "forecast_date", F.coalesce("reason", retained_outcome).alias("outcome")
    )

    snapshot = warehouse.snapshot()
    retained_facts = (
        Serving.of(snapshot)
        .with_place(snapshot.facts)
        .select("id", "city_id", "region", *CATEGORIES)
    )
    return outcomes.join(retained_facts, "id", "left")
