"""End-to-end CLI tests using a synthetic city list and response log."""

import json

import pytest

from stormledger import cli
from stormledger.schemas import METRICS, RESPONSES
from stormledger.session import DATABASE_URL, WAREHOUSE_DIR
from stormledger.sources.database import Database
from stormledger.sources.layers import Lake
from stormledger.sources.tables import read_table
from stormledger.streaming.replies import FetchHealth
from tests.building import day, make_fact, make_df, payload, make_response, write_tables
from tests.comparing import ordered


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, replacing DIR with the test's temporary directory."""
    (tmp_path / "cities.csv").write_text(
        "city,lat,lng,admin_name\r\nAlba,1,0,North\r\nBrisé,2,0,South\r\n", "utf-8"
    )
    bodies = [
        json.dumps({"daily": {"time": ["2026-01-05"], **dict.fromkeys(METRICS, [n])}})
        for n in (10, 30, 99)
    ]
    responses = [
        make_response(1, 1, bodies[0]),
        make_response(2, 2, bodies[1]),
        make_response(3, 1, bodies[2], run=2),
    ]
    make_df(spark, RESPONSES, responses).write.parquet(f"{tmp_path}/replies")
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda command: cli.main(
        [arg.replace("DIR", str(tmp_path)) for arg in command.split()]
    )


def test_cleaning_streamed_responses_keeps_first_response_per_line(
    spark, tmp_path, run
):
    make_df(spark, RESPONSES, [make_response(9, 2, "{}")]).write.parquet(
        f"{tmp_path}/replies", mode="append"
    )
    assert run("stream replies DIR/replies DIR/landed --cities DIR/cities.csv") == 0
    assert run("--lake DIR/lake clean --streamed DIR/landed --run 2026-01-01") == 0
    silver_df = Lake(spark, f"{tmp_path}/lake").silver.read()
    assert ordered(silver_df.select("city", "weather_code")) == [
        ("Alba", 10),
        ("Brisé", 30),
    ]


def test_lenient_cleaning_backfills_older_run_from_csv(spark, tmp_path, run):
    lines = [
        "city,admin_name,lat,lng,daily",
        f'Alba,North,1,0,"{payload([1, 2], [10, 99])}"',
        "Brisé,South,2,0,{cut",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines), "utf-8")
    run("--lake DIR/lake extract --cities DIR/cities.csv --replies DIR/replies")
    assert (
        run("--lake DIR/lake clean --lenient --csv DIR/raw.csv --csv-run 2025-12-31")
        == 0
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    assert ordered(lake.silver.read().select("run_date", "forecast_date")) == [
        (day(0), day(1))
    ]
    assert lake.violations.read().count() == lake.bad_payloads.read().count() == 1


def test_stream_resumes_from_root_directory(spark, tmp_path, run):
    for _ in range(2):
        assert run("stream fetch-health DIR/replies DIR/health --max-bytes 1") == 0
    health_table = FetchHealth(spark, f"{tmp_path}/health").table
    assert ordered(health_table.read().select("requests")) == [(1,), (2,)]
    assert health_table.version.number == len(list(tmp_path.glob("replies/*.parquet")))


def test_compacting_adopted_warehouse_leaves_source_unchanged(
    spark, tmp_path, capsys, run
):
    source_dir = write_tables(
        spark,
        tmp_path / "origin",
        weather_details=[make_fact(1, 1, 1), make_fact(2, 1, 1)],
    )
    for command in ("adopt DIR/origin", "compact", "unused"):
        assert run(f"--warehouse DIR/warehouse {command}") == 0
    assert capsys.readouterr().out == ""
    assert ordered(
        read_table(spark, f"{tmp_path}/warehouse", "weather_details").select("id")
    ) == [(2,)]
    assert read_table(spark, source_dir, "weather_details").count() == 2


def test_lists_queries_and_reports_missing_setting(capsys, run):
    run("queries")
    assert (
        "top_risk_cities: The cities with the highest average risk score."
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match=WAREHOUSE_DIR):
        run("compact")
