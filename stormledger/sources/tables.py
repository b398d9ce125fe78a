"""Readers for tables in a data directory: plain Parquet named ``<table>.parquet``, or versioned warehouse tables.

For regions, cities and facts, a JDBC URL can be passed instead of the directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import schemas
from stormledger.schemas import StarSchema
from stormledger.sources import database
from stormledger.sources.versioned import VersionedTable, is_versioned

SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "forecast_responses": schemas.RESPONSES,
    "bronze_forecasts": schemas.BRONZE,
    "silver_forecasts": schemas.SILVER,
    "admin_regions": schemas.REGIONS,
    "cities": schemas.CITIES,
    "weather_details": schemas.FACTS,
}
STAR_TABLES = ("admin_regions", "cities", "weather_details")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name == "locations":
        return read_locations(spark, table_path(data_dir, name))
    if name in STAR_TABLES and data_dir.startswith("jdbc:"):
        return database.Database(spark, data_dir).read_table(
            dict(zip(STAR_TABLES, database.TABLES))[name]
        )
    if name in STAR_TABLES and is_versioned(spark, f"{data_dir}/{name}"):
        date_col = "forecast_date" if name == "weather_details" else None
        return VersionedTable(
            spark, f"{data_dir}/{name}", SCHEMAS[name], date_col
        ).read()
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a city list from Parquet. A missing ``admin_name`` column defaults to empty strings."""
    locations_df = spark.read.schema(schemas.LOCATIONS).parquet(path)
    has_regions = "admin_name" in spark.read.parquet(path).columns
    return (
        locations_df
        if has_regions
        else locations_df.withColumn("admin_name", F.lit(""))
    )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the stored regions, cities and facts. Child tables are resolved first to avoid orphaned rows."""
    facts_df, cities_df, regions_df = (
        read_table(spark, data_dir, name) for name in reversed(STAR_TABLES)
    )
    return StarSchema(regions_df, cities_df, facts_df)


def run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates, oldest first. There is at most one run per calendar day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())
