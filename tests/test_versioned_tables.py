import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stormledger.schemas import FACTS
from stormledger.sources.versioned import VersionedTable
from tests.building import make_fact, make_df

FIRST_WEEK = "2025-12-29"
SECOND_WEEK = "2026-01-05"
THIRD_WEEK = "2026-01-12"


def ids(df):
    return sorted(row.id for row in df.collect())


def make_facts_for_days(spark, *days):
    return make_df(spark, FACTS, [make_fact(day, 1, day) for day in days])


@pytest.fixture
def adopted(spark, tmp_path):
    make_facts_for_days(spark, 4, 5, 11, 12).write.parquet(f"{tmp_path}/origin")
    return VersionedTable(
        spark, f"{tmp_path}/table", FACTS, "forecast_date", f"{tmp_path}/origin"
    )


def test_replace_preserves_other_weeks_origin_and_earlier_snapshots(spark, adopted):
    snapshot_df = adopted.read()
    assert ids(adopted.read([SECOND_WEEK])) == [5, 11]
    adopted.replace(make_facts_for_days(spark, 6), [FIRST_WEEK, SECOND_WEEK])

    reopened = VersionedTable(spark, adopted.path, FACTS, "forecast_date")
    assert ids(reopened.read()) == [6, 12]
    assert ids(reopened.read([FIRST_WEEK])) == ids(reopened.read([])) == []
    assert ids(reopened.read([FIRST_WEEK, THIRD_WEEK])) == [12]
    assert (
        ids(snapshot_df)
        == ids(spark.read.parquet(adopted.version.origin))
        == [4, 5, 11, 12]
    )


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, adopted):
    failing_df = (
        make_facts_for_days(spark, 6, 7)
        .repartition(2)
        .withColumn("city_id", F.raise_error("disk full").cast("long"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        adopted.replace(failing_df, [SECOND_WEEK])
    adopted.stage(adopted.arrange(make_facts_for_days(spark, 6)))
    with pytest.raises(ValueError, match="outside the weeks"):
        adopted.replace(make_facts_for_days(spark, 6, 13), [SECOND_WEEK])
    adopted.reload()
    assert ids(adopted.read()) == [4, 5, 11, 12]


def test_stale_writer_fails_on_commit_conflict(spark, adopted):
    stale_writer = VersionedTable(spark, adopted.path, FACTS, "forecast_date")
    adopted.replace(make_facts_for_days(spark, 6), [SECOND_WEEK])
    with pytest.raises(FileExistsError):
        stale_writer.replace(make_facts_for_days(spark, 7), [SECOND_WEEK])
    stale_writer.reload()
    assert ids(stale_writer.read()) == [4, 6, 12]


def test_existing_table_rejects_different_origin(spark, adopted, tmp_path):
    VersionedTable(spark, adopted.path, FACTS, "forecast_date", f"{tmp_path}/origin")
    with pytest.raises(FileExistsError):
        VersionedTable(spark, adopted.path, FACTS, "forecast_date", f"{tmp_path}/other")


def test_clone_starts_from_current_version_and_is_independent_of_source(
    spark, adopted, tmp_path
):
    adopted.replace(make_facts_for_days(spark, 6), [SECOND_WEEK])
    clone = VersionedTable(
        spark, f"{tmp_path}/copy", FACTS, "forecast_date", adopted.path
    )
    assert ids(clone.read()) == [4, 6, 12]
    clone.overwrite(make_facts_for_days(spark, 13))
    assert ids(
        VersionedTable(spark, clone.path, FACTS, "forecast_date", adopted.path).read()
    ) == [13]
    assert ids(adopted.read()) == [4, 6, 12] and clone.unused_folders() == []


def test_appends_accumulate_and_superseded_folders_are_listed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), FACTS, "forecast_date")
    table.append(make_facts_for_days(spark, 1, 5), batch_id=0)
    table.append(make_facts_for_days(spark, 6))
    assert ids(table.read([SECOND_WEEK])) == [5, 6]
    assert table.version.notes == {"batch_id": 0}
    assert table.unused_folders() == []

    table.replace(make_facts_for_days(spark, 7), [SECOND_WEEK])
    assert ids(table.read()) == [1, 7]
    assert ids(spark.read.parquet(*table.unused_folders())) == [5, 6]
