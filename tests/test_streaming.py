"""Streaming results are independent of batching, arrival order and failures. Failures are simulated."""

import json
import os
import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stormledger.operators.ordering import first_per_key
from stormledger.queries import streams, streams_sql
from stormledger.schemas import FACTS, LOCATIONS, RESPONSES, SILVER
from stormledger.sources.versioned import VersionedTable
from stormledger.streaming import logs
from stormledger.streaming.arrivals import read_landing_stream
from stormledger.streaming.forecasts import AlertChanges, LatestForecasts, RegionOutlook
from stormledger.streaming.job import StreamJob
from stormledger.streaming.replies import FetchHealth, ReplyLanding
from tests.building import (
    city,
    make_fact,
    forecast,
    make_df,
    make_location,
    payload,
    raw,
    region,
    make_response,
    write_tables,
)
from tests.comparing import assert_matches_sql, ordered

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.fixture(scope="module")
def backlog_dir(spark, tmp_path_factory):
    rng = random.Random(4)
    keys = [
        (name, forecast_day, run)
        for name in ("A", "a", "B")
        for forecast_day in (3, 4, 5, 13)
        for run in range(1, 8)
    ]
    silver = [
        forecast(
            seq,
            *key,
            rng.choice([0, 20, 21, 50, 60]),
            admin_name=rng.choice(["North", "South", None]),
        )
        for seq, key in enumerate(rng.sample(keys, 60))
    ]
    bodies = [json.dumps({"daily": {"time": [1, None]}}), "{}", "{cut", None]
    responses = [
        make_response(
            response_id,
            rng.choice([1, 2, 3, None]),
            rng.choice(bodies),
            rng.choice([1, 9]),
            requested_at=datetime(2026, 1, 4, 23, 30)
            + timedelta(minutes=5 * rng.randint(0, 12)),
            elapsed_ms=rng.choice([5, 10_000, 10_001]),
            status_code=rng.choice([200, 200, 200, 400, None]),
        )
        for response_id in range(60)
    ]
    bronze = [
        raw(9, payload([1, 2], [1, None])),
        *(
            raw(8, payload([2], [2]), "B", 2, admin_name=None),
            raw(7, payload([5], [2]), "A", 2),
        ),
        raw(6, payload([2], [3]), "B", 3),
        raw(5, payload([2], [99]), "A", 4),
        raw(4, payload([2, 2], [5, 6]), "B", 5, admin_name=None),
        *(
            raw(3, "{cut", "A", 6),
            raw(2, payload([20], [7]), "C", 7),
            raw(1, payload([1], [8]), "A", 8),
        ),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("backlog"),
        silver_forecasts=silver,
        forecast_responses=responses + rng.choices(responses, k=60),
        locations=[
            make_location(1, "A", 1),
            make_location(2, "A again", 1),
            make_location(3, None, 2),
            make_location(4, "Nowhere", None),
        ],
        bronze_forecasts=bronze,
        admin_regions=[region(1, "North")],
        cities=[city(1, "A")],
        weather_details=[
            make_fact(1, 1, 1, 5),
            make_fact(2, 1, 3, 5),
            make_fact(3, 1, 3, 5),
        ],
    )


@pytest.fixture
def crashes(monkeypatch):
    """Fail the first attempt at each table commit and log write (up to six), and restart the job until it succeeds."""
    original_commit = VersionedTable._commit
    original_catch_up = StreamJob.catch_up
    failed_writes = set()

    def flaky_commit(table, *args):
        if (table.path, table.version.number) not in failed_writes and len(
            failed_writes
        ) < 6:
            failed_writes.add((table.path, table.version.number))
            raise RuntimeError("made-up crash")
        original_commit(table, *args)

    def flaky_add(log, df, batch_id, original_add=logs.BatchLog.add):
        if (log.path, batch_id) not in failed_writes and len(failed_writes) < 6:
            failed_writes.add((log.path, batch_id))
            raise RuntimeError("made-up crash")
        original_add(log, df, batch_id)

    def catch_up_with_retries(job, stream_df):
        while True:
            try:
                return original_catch_up(job, stream_df)
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)

    monkeypatch.setattr(VersionedTable, "_commit", flaky_commit)
    monkeypatch.setattr(logs.BatchLog, "add", flaky_add)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retries)
    return failed_writes


@pytest.mark.parametrize("name", STREAMS)
def test_crashes_between_commits_do_not_lose_or_duplicate_rows(
    spark, backlog_dir, crashes, name
):
    result_df = getattr(streams, name)(spark, backlog_dir, deliveries=3)
    assert len(crashes) >= 3
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), backlog_dir)


@pytest.mark.parametrize("name", ["stream_responses_to_bronze", "stream_fetch_health"])
def test_late_arriving_duplicates_are_counted_once(
    spark, backlog_dir, monkeypatch, name
):
    original_deliver = streams.deliver

    def deliver_twice(backlog, order, landing, deliveries):
        yield from original_deliver(
            backlog.filter(order % 3 > 0), -order, landing, deliveries
        )
        yield from original_deliver(backlog, order, landing, deliveries)

    monkeypatch.setattr(streams, "deliver", deliver_twice)
    assert_matches_sql(
        getattr(streams, name)(spark, backlog_dir),
        getattr(streams_sql, name.upper()),
        backlog_dir,
    )


def deliver_and_process(job, df):
    df.write.parquet(f"{job.root}-landing", mode="append")
    job.catch_up(read_landing_stream(job.spark, f"{job.root}-landing", df.schema))


def count_shuffled_and_written_records(spark):
    """Return shuffle write plus output record counts for the 150 most recent stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    stages = store.stageList(
        None,
        *(
            getattr(store, f"stageList$default${arg_position}")()
            for arg_position in range(2, 6)
        ),
    )
    recent_stages = (stages.apply(index) for index in range(min(stages.size(), 150)))
    return {
        stage.stageId(): stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in recent_stages
    }


@pytest.mark.parametrize(
    "kind", [LatestForecasts, RegionOutlook, AlertChanges, ReplyLanding, FetchHealth]
)
def test_single_row_batch_shuffles_and_writes_few_records_with_many_cities(
    spark, tmp_path, settings, kind
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    city_ids = range(3_000)
    if kind in (ReplyLanding, FetchHealth):
        schema = RESPONSES
        backlog = [make_response(city_id, city_id) for city_id in city_ids]
        new_row = make_response(-1, 7)
    else:
        backlog = [
            forecast(city_id, str(city_id), 9, score=city_id / 100)
            for city_id in city_ids
        ]
        schema = SILVER
        new_row = forecast(-1, "7", 9, run=2, score=25)
    extra_args = [
        make_df(
            spark,
            LOCATIONS,
            [make_location(city_id, "A", city_id) for city_id in city_ids],
        )
    ] * (kind is ReplyLanding)
    job = kind(spark, f"{tmp_path}/job", *extra_args)
    deliver_and_process(job, make_df(spark, schema, backlog))

    last_stage_id = max(count_shuffled_and_written_records(spark))
    deliver_and_process(job, make_df(spark, schema, [new_row]))
    assert (
        0
        < sum(
            count
            for stage_id, count in count_shuffled_and_written_records(spark).items()
            if stage_id > last_stage_id
        )
        < 100
    )


def test_batch_log_is_append_only_parquet_until_compacted(spark, tmp_path):
    deduplicate_by_city = partial(first_per_key, keys=["city_id"], order="id")
    log = logs.BatchLog(
        spark, str(tmp_path), FACTS, "forecast_date", deduplicate_by_city
    )
    log.add(
        make_df(
            spark,
            FACTS,
            [make_fact(0, city_id, 1, city_id) for city_id in range(5_000)],
        ),
        0,
    )
    initial_files = set(log.entries().inputFiles())
    for batch_id in (1, 2, 2, 3):
        log.add(make_df(spark, FACTS, [make_fact(-batch_id, 7, 1)]), batch_id)
    assert initial_files < set(log.entries().inputFiles())
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == log.entries().count()
        == 5_003
    )
    assert ordered(log.read().groupBy("id").count()) == [(-3, 1), (0, 4_999)]

    log.rewrite()
    assert ordered(log.entries().groupBy("id").count()) == [(-3, 1), (0, 4_999)]
    for batch_id in (3, 4):
        log.add(make_df(spark, FACTS, [make_fact(-batch_id, 7, 1)]), batch_id)
    assert log.entries().count() == 5_001
    assert ordered(log.read().groupBy("id").count()) == [(-4, 1), (0, 4_999)]


def test_batch_log_ignores_incomplete_writes_and_rejects_versioned_table_path(
    spark, tmp_path
):
    log = logs.BatchLog(spark, f"{tmp_path}/log", FACTS, "forecast_date")
    facts_df = make_df(spark, FACTS, [make_fact(1, 7, 1)])
    log.add(facts_df, 0)
    # Simulate a crash that leaves data files without Spark's _SUCCESS marker.
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert log.read().isEmpty()
    log.add(facts_df, 0)
    assert log.read().count() == 1
    with pytest.raises(FileExistsError):
        logs.BatchLog(
            spark,
            VersionedTable(spark, f"{tmp_path}/other", FACTS).path,
            FACTS,
            "forecast_date",
        )


def test_failed_and_unmatched_responses_are_quarantined_once(spark, tmp_path):
    job = ReplyLanding(
        spark,
        f"{tmp_path}/job",
        make_df(
            spark,
            LOCATIONS,
            [make_location(1, "A", 1), make_location(2, "Nowhere", None)],
        ),
    )
    responses = [
        make_response(1, 1),
        make_response(2, 1, "{cut"),
        make_response(3, 9),
        make_response(4, None),
        make_response(5, 9, status_code=500),
    ]
    for _ in range(2):
        deliver_and_process(job, make_df(spark, RESPONSES, responses * 2))
    assert ordered(job.table.read().select("response_id", "source_seq")) == [(1, 1)]
    rejects = ordered(job.rejects.read().select("response_id", "reason"))
    assert rejects == [
        (2, "bad_body"),
        (3, "unmatched"),
        (4, "unmatched"),
        (5, "http_error"),
    ]


def test_running_region_outlook_retracts_superseded_forecasts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RegionOutlook(spark, f"{tmp_path}/job")
    query = job.start(
        read_landing_stream(spark, str(landing_dir), SILVER), every="100 milliseconds"
    )

    def process_and_read_outlook(row, days_late=0):
        make_df(spark, SILVER, [row]).write.parquet(f"{tmp_path}/outbox")
        for file in (tmp_path / "outbox").iterdir():
            os.utime(file, (0, file.stat().st_mtime - days_late * 86_400))
        (tmp_path / "outbox").rename(landing_dir / str(row["source_seq"]))
        query.processAllAvailable()
        return ordered(job.table.read().select("region", "alert_count", "max_risk"))

    try:
        assert process_and_read_outlook(forecast(1, "A", 9, 2, 30)) == [
            ("North", 1, 30)
        ]
        assert process_and_read_outlook(forecast(2, "A", 9, 1, 35)) == [
            ("North", 1, 30)
        ]
        assert process_and_read_outlook(
            forecast(3, "A", 9, 3, 10, admin_name="South"), days_late=30
        ) == [("South", 0, 10)]
        assert (
            process_and_read_outlook(forecast(4, "A", 9, 4, 10, admin_name=None)) == []
        )
    finally:
        query.stop()
