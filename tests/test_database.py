"""Tests for the database replica, using an embedded in-process database."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from stormledger.queries import dashboard
from stormledger.sources.database import Database
from tests.building import city, make_fact, region, make_star_schema
from tests.comparing import ordered

REGIONS = [region(1, "North"), region(2, "North ")]
CITIES = [city(1, "A"), city(2, "B", 2)]
FACTS = [make_fact(1, 1, 1, 10), make_fact(2, 2, 1, 30)]


@pytest.fixture(scope="module")
def database(spark):
    db = Database.configured(spark)
    db.append(make_star_schema(spark, REGIONS, CITIES, FACTS))
    return db


def names(database, catalog, column):
    catalog_df = database.spark.read.jdbc(
        database.url, f"(SELECT {column} FROM {catalog}) listing"
    )
    return {row[0].lower() for row in catalog_df.collect()}


def test_jdbc_partitions_are_balanced_with_sparse_ids(spark):
    db = Database(spark, Database.configured(spark).url, connections=4, batch_size=10)
    ids = [*range(87), *(partition_id * 2**33 for partition_id in range(1, 14))]
    db.append(
        make_star_schema(spark, [], [], [make_fact(fact_id, 1, 1) for fact_id in ids])
    )
    assert ordered(db.read().facts.groupBy(F.spark_partition_id()).count()) == list(
        enumerate([25] * 4)
    )


def test_keys_are_indexed_and_dashboard_queries_accept_jdbc_url(spark, database):
    indexes = {
        "admin_region_by_id",
        "city_by_id",
        "weather_detail_by_id",
        "weather_detail_by_key",
    }
    assert indexes <= names(database, "SYS.SYSCONGLOMERATES", "CONGLOMERATENAME")
    assert ordered(dashboard.top_risk_cities(spark, database.url, region="North")) == [
        (1, "A", 10)
    ]


def test_failed_catch_up_rolls_back_and_drops_staging_tables(
    spark, database, monkeypatch
):
    transact = database._transact
    tables_before = names(database, "SYS.SYSTABLES", "TABLENAME")

    def fail_after_delete(statements):
        return transact(
            statements
            + ["made-up nonsense"] * any(sql.startswith("DELETE") for sql in statements)
        )

    monkeypatch.setattr(database, "_transact", fail_after_delete)
    with pytest.raises(Py4JJavaError):
        database.catch_up(
            make_star_schema(spark, REGIONS, CITIES, [make_fact(3, 1, 1, 99)])
        )
    assert ordered(database.read().facts.select("id")) == [(1,), (2,)]
    assert names(database, "SYS.SYSTABLES", "TABLENAME") == tables_before


def test_snapshot_retries_after_concurrent_catch_up(database, monkeypatch):
    max_ids = iter([2, 2, 2, 2, 2, 3] + [2, 2, 3] * 2)
    monkeypatch.setattr(database, "_highest_id", lambda table: next(max_ids))
    assert database.snapshot().facts.count() == 2 and next(max_ids, None) is None


def test_reconcile_atomically_replaces_only_changed_rows(spark, monkeypatch):
    replica = Database.configured(spark)
    unchanged = make_fact(5, 1, 5, 0.1, extracted_at=datetime(2026, 1, 2, 3, 4, 5, 6))
    duplicate = make_fact(4, 1, 4)
    relabelled = make_fact(3, 1, 3, rain_category="none")
    replica.append(
        make_star_schema(
            spark,
            REGIONS,
            CITIES,
            [*FACTS, relabelled, duplicate, duplicate, unchanged],
        )
    )
    source = make_star_schema(
        spark,
        REGIONS,
        CITIES[:1],
        [make_fact(2, 1, 1, 30), make_fact(3, 1, 3), duplicate, unchanged],
    )
    transact = replica._transact
    state = replica._state()
    rows_before = list(map(ordered, replica.read()))

    def fail_after_delete(statements):
        return transact(
            statements
            + ["made-up nonsense"] * any(sql.startswith("DELETE") for sql in statements)
        )

    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(replica, "_transact", fail_after_delete)
        replica.reconcile(source)
    assert (
        list(map(ordered, replica.read())) == rows_before and replica._state() == state
    )

    assert replica.reconcile(source) == {
        "admin_region": (0, 0),
        "city": (1, 0),
        "weather_detail": (5, 3),
    }
    assert list(map(ordered, replica.read())) == list(map(ordered, source))
    state = replica._state()
    assert (
        set(replica.reconcile(source).values()) == {(0, 0)}
        and replica._state() != state
    )
