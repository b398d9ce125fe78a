"""Jobs that ingest data into the Bronze layer or parse saved API responses."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import fetching
from stormledger.operators.fetching import ForecastService
from stormledger.schemas import FETCH_FAILURES, PAYLOADS
from stormledger.session import checkpoint_reliably, run_concurrently
from stormledger.sources.csv_files import Promises, read_runs
from stormledger.sources.layers import Lake, Layer
from stormledger.sources.ledger import StageOutcome
from stormledger.sources.reply_files import read_saved_responses

log = logging.getLogger(__name__)


def extract(
    lake: Lake, locations: DataFrame, service: ForecastService, runs: Sequence[date]
) -> dict[date, StageOutcome]:
    """Fetch forecasts for every location in each run, and overwrite those runs' Bronze partitions.

    A failed request affects only its own location and is recorded with its reason in ``lake.fetch_failures``.
    Returns each run's ``bronze_rows`` and ``fetch_failures`` counts.
    """
    responses_df = _fetch_responses(service, fetching.requests(locations, runs))
    *_, reason_counts = run_concurrently(
        lake.spark,
        lambda: lake.bronze.write(fetching.get_successful_requests(responses_df), runs),
        lambda: lake.fetch_failures.write(
            fetching.get_failed_requests(responses_df), runs
        ),
        lambda: responses_df.groupBy("run_date", "reason").count().collect(),
    )
    outcomes = {run: {"bronze_rows": 0, "fetch_failures": 0} for run in runs}
    for run, reason, request_count in sorted(
        reason_counts, key=lambda row: row.run_date
    ):
        outcomes[run]["fetch_failures" if reason else "bronze_rows"] += request_count
        if reason:
            log.info(
                "run %s: %d lines failed with %s, see %s",
                run,
                request_count,
                reason,
                lake.fetch_failures.path,
            )
    return outcomes


def refetch(
    lake: Lake, locations: DataFrame, service: ForecastService, runs: Sequence[date]
) -> DataFrame:
    """Retry the requests that have no Bronze row in their run, and append those that succeed.

    ``locations`` must be the city list originally used for these runs. The job only appends to Bronze, so it is
    safe to rerun after an interruption. Returns every retried request with its new ``reason``, null on success.
    """
    fetched_keys_df = lake.bronze.read(runs).select(
        "run_date", F.col("source_seq").alias("line_no")
    )
    responses_df = _fetch_responses(
        service,
        fetching.requests(locations, runs).join(
            fetched_keys_df, fetched_keys_df.columns, "left_anti"
        ),
    )
    lake.bronze.append(fetching.get_successful_requests(responses_df))
    lake.fetch_failures.write(fetching.get_failed_requests(responses_df), runs)
    return responses_df.select(*FETCH_FAILURES.names)


def import_bronze_csv(
    lake: Lake, path: str, run: date | None = None, promises: Promises = Promises()
) -> None:
    """Import raw CSV rows into Bronze, overwriting their runs. Pass ``run`` for files without a run date."""
    Layer(lake.spark, lake.bronze.path, PAYLOADS).write(
        read_runs(lake.spark, path, PAYLOADS, run, promises=promises)
    )


def parse_saved_responses(
    spark: SparkSession, path: str, rejects_path: str
) -> DataFrame:
    """Parse saved responses into typed columns. Bodies that aren't JSON objects go to a new rejects directory."""
    parsed_df = checkpoint_reliably(
        fetching.parse_response_bodies(
            fetching.deduplicate_responses(read_saved_responses(spark, path))
        )
    )
    parsed_df.filter(F.isnull("members")).select("response_id", "body").write.parquet(
        rejects_path
    )
    return fetching.flatten_responses(parsed_df)


def _fetch_responses(service: ForecastService, requests_df: DataFrame) -> DataFrame:
    """Fetch and validate responses. Checkpointing keeps downstream actions from calling the service again."""
    return checkpoint_reliably(
        fetching.validate_responses(service(requests_df)).drop("request", "body")
    )
