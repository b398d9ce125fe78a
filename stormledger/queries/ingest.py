"""Queries that ingest the city list and forecast API responses into the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import fetching
from stormledger.operators.fetching import ForecastService
from stormledger.plans import extract
from stormledger.queries.workspace import create_lake
from stormledger.schemas import PAYLOADS
from stormledger.session import new_output_path, repartition_if_small
from stormledger.sources import csv_files
from stormledger.sources.live_service import LiveService
from stormledger.sources.reply_files import save_responses
from stormledger.sources.tables import read_table, run_dates

_FETCHED_COLUMNS = (
    "run_date",
    "source_seq AS line_no",
    "city",
    "admin_name",
    "lat",
    "lng",
    "latitude",
    "longitude",
    "elevation",
    "timezone",
    "daily",
)


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze for every logged run from each location's first response, if that response is valid."""
    lake = create_lake(spark)
    responses_df = read_table(spark, data_dir, "forecast_responses")
    locations_df = read_table(spark, data_dir, "locations")
    extract.extract(
        lake,
        locations_df,
        fetching.make_replay_service(responses_df),
        run_dates(responses_df),
    )
    return lake.bronze.read().selectExpr(*_FETCHED_COLUMNS)


def fetch_live_forecasts(
    spark: SparkSession, data_dir: str, service: ForecastService | None = None
) -> DataFrame:
    """Fetch today's run from the live service into Bronze and return a payload or failure reason per location."""
    lake = create_lake(spark)
    extract.extract(
        lake,
        read_table(spark, data_dir, "locations"),
        service or LiveService(),
        [date.today()],
    )
    fetched_df = lake.bronze.read().selectExpr(
        "run_date", "source_seq AS line_no", "city", "daily"
    )
    failed_df = lake.fetch_failures.read().select(
        "run_date", "line_no", "city", "reason"
    )
    return fetched_df.unionByName(failed_df, allowMissingColumns=True).withColumn(
        "fetched", F.isnull("reason")
    )


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's failed requests and their failure reasons, so they can be retried."""
    failures_table = create_lake(spark).fetch_failures
    responses_df = read_table(spark, data_dir, "forecast_responses")
    requests_df = fetching.requests(
        read_table(spark, data_dir, "locations"), run_dates(responses_df)
    )
    failures_table.write(
        fetching.get_failed_requests(
            fetching.validate_responses(
                fetching.make_replay_service(responses_df)(requests_df)
            )
        )
    )
    return failures_table.read()


def refetch_failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed requests with their coordinates' next logged response, update Bronze, and flag recoveries."""
    lake = create_lake(spark)
    responses_df = read_table(spark, data_dir, "forecast_responses")
    locations_df = read_table(spark, data_dir, "locations")
    runs = run_dates(responses_df)
    extract.extract(
        lake, locations_df, fetching.make_replay_service(responses_df), runs
    )
    retried_df = extract.refetch(
        lake,
        locations_df,
        fetching.make_replay_service(fetching.get_retry_responses(responses_df)),
        runs,
    )
    return retried_df.withColumn("recovered", F.isnull("reason"))


def import_locations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the city list through CSV, deriving each row's position from the files."""
    path = new_output_path(spark, "city-list")
    csv_files.write_city_list(read_table(spark, data_dir, "locations"), path)
    return csv_files.read_city_list(spark, path).withColumnRenamed(
        "line_no", "list_position"
    )


def saved_responses_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logged responses as files and parse the well-formed ones into typed columns."""
    output_dir = new_output_path(spark, "replies")
    save_responses(
        repartition_if_small(read_table(spark, data_dir, "forecast_responses")),
        f"{output_dir}/saved",
    )
    return extract.parse_saved_responses(
        spark, f"{output_dir}/saved", f"{output_dir}/rejects"
    )


def convert_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive Bronze as CSV and import the archive into a typed table partitioned by run."""
    lake = create_lake(spark)
    archive_path = new_output_path(spark, "bronze-archive")
    csv_files.write_csv(
        repartition_if_small(read_table(spark, data_dir, "bronze_forecasts")),
        archive_path,
    )
    extract.import_bronze_csv(
        lake, archive_path, promises=csv_files.Promises(same_header=True)
    )
    return lake.bronze.read().select(*PAYLOADS.names)
