"""Warehouse load queries, from single-table upserts to the full daily pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import facts
from stormledger.operators.fetching import make_replay_service
from stormledger.operators.scoring import to_gold
from stormledger.plans import load, refine
from stormledger.plans.refresh import RefreshPipeline
from stormledger.queries.workspace import create_lake, create_warehouse
from stormledger.schemas import FACTS, MEASURES
from stormledger.session import new_output_path, repartition_if_small
from stormledger.sources.csv_files import Promises, write_csv
from stormledger.sources.tables import read_table, run_dates
from stormledger.sources.warehouse import Warehouse


def score_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score Silver, load the data that meets warehouse constraints, and return all facts with dimension names."""
    lake = create_lake(spark)
    warehouse = create_warehouse(spark, data_dir)
    refine.score(lake, read_table(spark, data_dir, "silver_forecasts"))
    load.load(warehouse, lake.gold.read())
    return facts.named_facts(warehouse.snapshot())


def bootstrap_warehouse_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold as CSV, load an empty warehouse from those files alone, and return the per-run load report."""
    gold_path = new_output_path(spark, "gold-csv")
    write_csv(
        to_gold(repartition_if_small(read_table(spark, data_dir, "silver_forecasts"))),
        gold_path,
        keep_empty_text=True,
    )
    return load.load_csv(
        create_warehouse(spark), gold_path, promises=Promises(same_header=True)
    ).report()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline for every logged run and return all facts with dimension names."""
    warehouse = create_warehouse(spark, data_dir)
    responses_df = read_table(spark, data_dir, "forecast_responses")
    locations_df = read_table(spark, data_dir, "locations")
    RefreshPipeline(create_lake(spark), warehouse).run(
        locations_df, make_replay_service(responses_df), run_dates(responses_df)
    )
    return facts.named_facts(warehouse.snapshot())


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    stops: tuple[str, ...] = ("extract", "dimensions"),
) -> DataFrame:
    """Run the daily pipeline, resuming from persisted state alone after each stop, and return its run ledger.

    By default it stops once after Bronze, and once between the dimension and fact loads.
    """
    lake = create_lake(spark)
    warehouse_root = create_warehouse(spark, data_dir).root
    responses_df = read_table(spark, data_dir, "forecast_responses")
    locations_df = read_table(spark, data_dir, "locations")
    service = make_replay_service(responses_df)
    runs = run_dates(responses_df)
    for stage in (*stops, "facts"):
        pipeline = RefreshPipeline(lake, Warehouse(spark, warehouse_root))
        pipeline.run(locations_df, service, runs, until=stage)
    return pipeline.report()


def upsert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the backlog's new regions in order of first appearance and return the region table."""
    warehouse = create_warehouse(spark, data_dir)
    existing_df = warehouse.regions.read()
    load.catch_up_regions(warehouse, read_table(spark, data_dir, "silver_forecasts"))
    return _with_is_new(warehouse.regions.read(), existing_df)


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the backlog's new cities with their region ids and return the table. Existing rows are never updated."""
    warehouse = create_warehouse(spark, data_dir)
    existing_df = warehouse.cities.read()
    load.catch_up_cities(warehouse, read_table(spark, data_dir, "silver_forecasts"))
    return _with_is_new(warehouse.cities.read(), existing_df)


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole backlog in one merge and return the fact table. ``kept_id`` is set on untouched rows."""
    warehouse = create_warehouse(spark, data_dir)
    max_existing_id = warehouse.facts.highest_ids()["id"]
    load.catch_up_facts(warehouse, read_table(spark, data_dir, "silver_forecasts"))
    kept_id = F.when(F.col("id") <= max_existing_id, F.col("id")).alias("kept_id")
    return warehouse.facts.read().select(
        "id", kept_id, "city_id", "forecast_date", *MEASURES, "run_date"
    )


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows a backlog load would insert or replace, with old and new scores. Nothing is written."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("silver_forecasts", "cities", "weather_details")
    )
    return facts.preview_load(*tables)


def compact_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate facts by city and date, returning the last loaded row and the number dropped per key."""
    warehouse = create_warehouse(spark, data_dir)
    duplicates_df = load.compact_facts(warehouse)
    return facts.keep_last_loaded(
        warehouse.facts.read().select(*FACTS.names), duplicates_df
    )


def _with_is_new(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    max_existing_id = existing_df.agg(F.max("id")).scalar()
    return df.withColumn(
        "is_new", F.coalesce(F.col("id") > max_existing_id, F.lit(True))
    )
