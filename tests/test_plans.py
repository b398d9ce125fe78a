"""Tests that physical plans are suitable for large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger import session
from stormledger.operators import extra_metrics, long_series
from stormledger.operators.scoring import to_gold
from stormledger.queries import alerts, cleaning, dashboard, revisions, scoring
from stormledger.queries import audits as audit_queries
from stormledger.queries.catalog import named_queries
from stormledger.schemas import CITIES, METRICS, PAYLOADS, SILVER
from stormledger.sources.database import Database
from stormledger.sources.tables import read_table
from tests.building import city, make_df, payload, raw

REPORTS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__
    in {
        module.__name__
        for module in (alerts, audit_queries, dashboard, revisions, scoring)
    }
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EAGER_SKEW_SPLITS = NO_BROADCAST | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def plan(df: DataFrame, execute: bool = False) -> str:
    execution = df._jdf.queryExecution()
    if execute:
        execution.toRdd().count()
    return execution.executedPlan().treeString(False, False, 10_000, False, False)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, data_dir, settings, name
):
    settings(NO_BROADCAST)
    plan_text = plan(REPORTS[name](spark, data_dir))
    assert not re.search(
        "EvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan_text
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)
    assert plan_text.count("BroadcastExchange") == len(
        re.findall(r"BroadcastExchange.*\n.*LocalTableScan", plan_text)
    )


def test_top_risk_cities_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan_text = plan(
        dashboard.top_risk_cities(spark, data_dir, region="North", min_risk=30)
    )
    assert "ReadSchema: struct<city_id:bigint,risk_score:double>" in plan_text
    assert (
        "GreaterThanOrEqual(risk_score,30.0)" in plan_text
        and "EqualTo(name,North)" in plan_text
    )


def test_scoring_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in plan(scoring.rescore_stored_facts(spark, data_dir))


def test_short_series_cleaning_shuffles_once_and_decodes_payloads_once(spark, data_dir):
    plan_text = plan(cleaning.interpolate_metrics(spark, data_dir))
    assert plan_text.count("Exchange") == 1 and "Window" not in plan_text
    assert sum("from_json" in operator for operator in plan_text.splitlines()) == 1


def test_payloads_with_extra_metrics_are_decoded_once_after_the_shuffle(spark):
    bronze = session.materialize_to_parquet(
        make_df(spark, PAYLOADS, [raw(1, payload([1], uv=[2]))]), "bronze"
    )
    plan_text = plan(extra_metrics.clean_with_extra_metrics(bronze))
    assert sum("from_json" in operator for operator in plan_text.splitlines()) == 1
    assert plan_text.rindex("from_json") < plan_text.index("Exchange")


def test_long_series_repair_is_distributed_across_partitions(spark, data_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bronze = read_table(spark, data_dir, "bronze_forecasts").select(*PAYLOADS.names)
    single_series = bronze.withColumns(
        {"city": F.lit("A"), "run_date": F.lit("2026-01-01").cast("date")}
    )
    days = long_series.repaired_days(single_series, METRICS)
    partition_sizes = [
        size for _, size in days.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_interpolation_is_distributed_for_series_without_duplicates(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    gap_rows = [raw(seq, payload([None] * 5, [None] * 5)) for seq in range(1, 400)]
    bronze = make_df(
        spark,
        PAYLOADS,
        [raw(0, payload([1], [0])), *gap_rows, raw(400, payload([None], [1_996]))],
    )
    days = (
        long_series.filled_days(bronze, METRICS)
        .select("weather_code", F.spark_partition_id())
        .collect()
    )
    assert sorted(value for value, _ in days) == list(range(1_997))
    assert max(Counter(partition_id for _, partition_id in days).values()) < 0.6 * len(
        days
    )


@pytest.mark.parametrize("rows", [3, 4])
def test_broadcast_if_small_respects_row_limit(spark, settings, monkeypatch, rows):
    settings(NO_BROADCAST)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 3)
    joined = spark.range(100).join(session.broadcast_if_small(spark.range(rows)), "id")
    assert ("Broadcast" in plan(joined)) == (rows <= 3)


def copies(spark, df: DataFrame, id_column: str) -> DataFrame:
    """Simulate skew by appending 40,000 copies of the first row without nulls, each with a new ID."""
    template_row = df.dropna().first().asDict()
    literal_columns = [
        F.lit(template_row[field.name]).cast(field.dataType).alias(field.name)
        for field in df.schema
    ]
    skewed_df = (
        spark.range(10**12, 10**12 + 40_000, numPartitions=8)
        .toDF("serial")
        .select("serial", *literal_columns)
    )
    return df.unionByName(
        skewed_df.withColumn(id_column, F.col("serial")).drop("serial")
    )


def test_cluster_never_falls_back_to_local_directory_or_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    assert session.new_output_path(spark, "x").startswith(
        spark.conf.get(session.SHARED_DIR)
    )
    with pytest.raises(RuntimeError, match=session.DATABASE_URL):
        Database.configured(spark)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=session.SHARED_DIR):
        session.get_shared_dir(spark)
