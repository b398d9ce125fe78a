"""Jobs that refine Bronze into Silver and Silver into Gold."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators import cleaning, extra_metrics, quality, unnesting
from stormledger.operators.quality import PASSED
from stormledger.operators.scoring import to_gold
from stormledger.session import (
    new_output_path,
    partitioned_writer,
    run_concurrently,
    materialize_to_parquet,
    repartition_if_small,
)
from stormledger.sources.layers import Lake, Layer
from stormledger.sources.ledger import StageOutcome
from stormledger.sources.tables import run_dates

log = logging.getLogger(__name__)

_NO_DEFECT = "none"


def clean(lake: Lake, bronze_df: DataFrame) -> dict[date, StageOutcome]:
    """Clean each run, and overwrite its Silver partition only if the whole run passes the quality gate.

    Returns ``silver_rows`` for each passing run, and the first violated rule as ``problem`` for each failing run.
    """
    cleaned_df, valid_layer = _stage_cleaned_rows(lake, _clean_bronze(lake, bronze_df))
    outcomes = {}
    for report_row in quality.build_quality_report(cleaned_df).collect():
        if report_row.verdict == PASSED:
            outcomes[report_row.run_date] = {"silver_rows": report_row.cleaned_rows}
        else:
            outcomes[report_row.run_date] = {"problem": report_row.verdict}
            log.warning(
                "run %s fails the quality gate on the %s rule",
                report_row.run_date,
                report_row.verdict,
            )
    passed_runs = [run for run, outcome in outcomes.items() if "problem" not in outcome]
    lake.silver.take_over(valid_layer, passed_runs)
    return outcomes


def clean_with_quarantine(lake: Lake, bronze_df: DataFrame) -> None:
    """Quarantine days that violate a quality rule and write the rest to Silver, instead of failing the run."""
    days_df = cleaning.filter_valid_days(
        materialize_to_parquet(_clean_bronze(lake, bronze_df), "cleaned")
    )
    runs = run_dates(bronze_df)
    run_concurrently(
        lake.spark,
        lambda: lake.violations.write(quality.violations(days_df), runs),
        lambda: lake.silver.write(quality.filter_plausible_days(days_df), runs),
    )


def quarantine_payloads(lake: Lake, bronze_df: DataFrame) -> None:
    """Copy Bronze rows with malformed payloads to quarantine, overwriting the partitions of the input runs."""
    lake.bad_payloads.write(
        unnesting.bad_payloads(repartition_if_small(bronze_df)), run_dates(bronze_df)
    )


def score(lake: Lake, silver_df: DataFrame, scored_at: datetime | None = None) -> None:
    """Add hazard categories, the risk score and a shared timestamp, and overwrite the runs' Gold partitions."""
    lake.gold.write(
        to_gold(repartition_if_small(silver_df, "run_date", "source_seq"), scored_at)
    )


def _clean_bronze(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    return (
        extra_metrics.clean_with_extra_metrics(repartition_if_small(bronze_df))
        if lake.all_metrics
        else cleaning.clean(bronze_df)
    )


def _stage_cleaned_rows(lake: Lake, cleaned_df: DataFrame) -> tuple[DataFrame, Layer]:
    """Stage cleaned rows in the shared directory.

    Returns all rows for the quality gate, and a layer of the defect-free rows in the Silver layout. Silver has no
    ``copies`` column, so it is set to 1. Verdicts depend only on whether a rule is violated, not how often.
    """
    staging_path = new_output_path(lake.spark, "cleaned")
    output_df = cleaned_df.select(*lake.silver.schema.names, "defect").fillna(
        {"defect": _NO_DEFECT}
    )
    partitioned_writer(output_df, "defect", "run_date").parquet(staging_path)
    staged_df = lake.spark.read.schema(output_df.schema).parquet(staging_path)
    restored_df = staged_df.withColumns(
        {"defect": F.nullif("defect", F.lit(_NO_DEFECT)), "copies": F.lit(1)}
    )
    return restored_df, Layer(
        lake.spark, f"{staging_path}/defect={_NO_DEFECT}", lake.silver.schema
    )
