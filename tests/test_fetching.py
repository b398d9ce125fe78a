"""Tests for fetching and parsing API responses. Malformed bodies and service responses are synthetic."""

import io
import json
import random
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from stormledger.operators import fetching
from stormledger.plans import extract
from stormledger.queries import ingest
from stormledger.schemas import LOCATIONS, METRICS, RESPONSES
from stormledger.sources import live_service
from stormledger.sources.layers import Lake
from stormledger.sources.live_service import LiveService
from stormledger.sources.reply_files import save_responses
from stormledger.sources.tables import read_table
from tests.building import day, make_df, make_location, make_response, write_tables
from tests.comparing import ordered


def extract_logged(lake, location_rows, response_rows, runs=(1,)):
    locations = make_df(lake.spark, LOCATIONS, location_rows)
    responses = make_df(lake.spark, RESPONSES, response_rows)
    return extract.extract(
        lake,
        locations,
        fetching.make_replay_service(responses),
        [day(run) for run in runs],
    )


def test_body_must_be_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, "x", null, {"b": {}}]}\n',
        '{"a": 1, "a": 2}',
        '{"seal": "1", "malformed": "x"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "1",
        "<html></html>",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
    ]
    invalid += [
        "{},{}",
        "{}]}",
        '{},{"seal":"0"}]}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,, 2]}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    responses = make_df(
        spark,
        RESPONSES,
        [
            make_response(response_id, 1, body)
            for response_id, body in enumerate(valid + invalid)
        ],
    )
    reasons = {
        row.body: row.reason
        for row in fetching.validate_responses(responses)
        .select("body", "reason")
        .collect()
    }
    assert reasons == dict.fromkeys(valid) | dict.fromkeys(invalid, "bad_body")


def test_validation_matches_python_json_parser_on_fuzzed_bodies(spark):
    rng = random.Random(1)
    valid_body = json.dumps(
        {"latitude": 1.5, "daily": {"time": ["é", None], "x": [-2.5e3]}}
    )
    spans = [
        (pos, pos + rng.randint(0, 1))
        for pos in rng.choices(range(len(valid_body) + 1), k=3_000)
    ]
    bodies = {
        valid_body[:start]
        + rng.choice([*"{}[],:'\" 0-.e\\\n", "", "{}"])
        + valid_body[end:]
        for start, end in spans
    }

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    validated = fetching.validate_responses(
        make_df(
            spark,
            RESPONSES,
            [make_response(n, 1, body) for n, body in enumerate(bodies)],
        )
    )
    assert {row.body for row in validated.filter("reason IS NULL").collect()} == set(
        filter(is_json_object, bodies)
    )


def test_extract_routes_each_location_to_bronze_or_fetch_failures(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    location_rows = [
        *(make_location(n, f"city {n}", n) for n in range(1, 8)),
        make_location(8, None, 1),
        make_location(9, "nowhere", None),
    ]
    response_rows = [
        *[make_response(1, 1, elapsed_ms=10_000, status_code=399)] * 2,
        make_response(2, 2, elapsed_ms=10_001, status_code=None),
        make_response(3, 3, status_code=None),
        make_response(4, 4, None, status_code=400),
        make_response(5, 5, "[]"),
        make_response(6, 6, status_code=503),
        make_response(7, 6),
        make_response(8, None),
    ]
    counts_by_run = extract_logged(lake, location_rows, response_rows, runs=(1, 2))
    assert counts_by_run == {
        day(1): {"bronze_rows": 2, "fetch_failures": 7},
        day(2): {"bronze_rows": 0, "fetch_failures": 9},
    }
    assert ordered(lake.bronze.read().select("source_seq", "city")) == [
        (1, "city 1"),
        (8, None),
    ]
    assert ordered(
        lake.fetch_failures.read([day(1)]).select(
            "line_no", "reason", "response_id", "status_code"
        )
    ) == [
        (2, "timeout", 2, None),
        (3, "network_error", 3, None),
        (4, "http_error", 4, 400),
        (5, "bad_body", 5, 200),
        (6, "http_error", 6, 503),
        (7, "no_reply", None, None),
        (9, "no_reply", None, None),
    ]


def test_bronze_preserves_all_response_fields(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    daily = {
        "time": ["2026-02-30", None],
        "weather_code": ["12,5", 0.1 + 0.2, 'é"\\', 10**20],
    }
    body = {
        "latitude": 1,
        "elevation": "high",
        "timezone": "GMT",
        "daily": daily,
        "extra": {"a": [1]},
    }
    extract_logged(
        lake, [make_location(1, "A", 1)], [make_response(1, 1, json.dumps(body))]
    )
    row = lake.bronze.read().first()
    assert (row.latitude, row.longitude, row.elevation, row.timezone) == (
        1.0,
        None,
        None,
        "GMT",
    )
    assert json.loads(row.daily) == daily
    assert json.loads(row.other_members["extra"]) == {"a": [1]}


def test_rerun_overwrites_only_its_partition_even_with_no_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    location_rows = [make_location(1, "A", 1)]
    extract_logged(
        lake,
        location_rows,
        [make_response(1, 1), make_response(2, 1, run=2)],
        runs=(1, 2),
    )
    extract_logged(lake, location_rows, [make_response(1, 1, status_code=500)])
    assert ordered(lake.bronze.read().select("run_date")) == [(day(2),)]
    assert ordered(lake.fetch_failures.read().select("run_date")) == [(day(1),)]


def test_refetch_adds_only_missing_locations_and_is_idempotent(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    location_rows = [make_location(n, "A", n) for n in (1, 2, 3)]
    first_attempt = [
        make_response(1, 1, '{"timezone": "first"}'),
        make_response(2, 2, None),
        make_response(3, 3, None),
    ]
    second_attempt = [
        make_response(4, 1),
        make_response(5, 2, '{"timezone": "second"}'),
        make_response(6, 3, status_code=429),
    ]
    extract_logged(lake, location_rows, first_attempt + second_attempt)
    service = fetching.make_replay_service(
        fetching.get_retry_responses(
            make_df(spark, RESPONSES, first_attempt * 2 + second_attempt)
        )
    )
    for expected_retries in ([(2, None), (3, "http_error")], [(3, "http_error")]):
        retried = extract.refetch(
            lake, make_df(spark, LOCATIONS, location_rows), service, [day(1)]
        )
        assert ordered(retried.select("line_no", "reason")) == expected_retries
        assert ordered(lake.bronze.read().select("source_seq", "timezone")) == [
            (1, "first"),
            (2, "second"),
        ]
        assert ordered(lake.fetch_failures.read().select("line_no", "reason")) == [
            (3, "http_error")
        ]


def test_missing_admin_name_column_defaults_to_empty_string(spark, tmp_path):
    locations = make_df(spark, LOCATIONS, [make_location(1, "A", 1, admin_name=None)])
    assert fetching.requests(locations, [day(1)]).first().admin_name is None
    assert (
        fetching.requests(locations.drop("admin_name"), [day(1)]).first().admin_name
        == ""
    )
    locations.drop("admin_name").write.parquet(f"{tmp_path}/locations.parquet")
    assert read_table(spark, str(tmp_path), "locations").first().admin_name == ""


def test_live_fetch_isolates_failures(spark, tmp_path):
    def fake_get(url, timeout_seconds):
        query = parse_qs(urlsplit(url).query)
        if query["latitude"] == ["2.0"]:
            raise ConnectionResetError
        echo_response = 200, json.dumps(
            {"daily": query | {"timeout": [timeout_seconds]}}
        )
        return {"3.0": (500, "{}"), "4.0": (200, "<html>")}.get(
            query["latitude"][0], echo_response
        )

    data_dir = write_tables(
        spark,
        tmp_path,
        locations=[
            *(make_location(n, "A", n) for n in range(1, 5)),
            make_location(5, "A", None),
        ],
    )
    service = LiveService(
        "https://forecast.invalid/v1?plan=test", tasks=2, get=fake_get
    )
    rows = (
        ingest.fetch_live_forecasts(spark, data_dir, service)
        .orderBy("line_no")
        .collect()
    )
    assert [row.reason for row in rows] == [
        None,
        "network_error",
        "http_error",
        "bad_body",
        "no_reply",
    ]
    assert rows[0].fetched and abs((rows[0].run_date - date.today()).days) <= 1
    assert json.loads(rows[0].daily) == {
        "plan": ["test"],
        "latitude": ["1.0"],
        "longitude": ["0.0"],
        "daily": list(METRICS),
        "timezone": ["auto"],
        "timeout": [10],
    }


def test_request_error_fails_one_location_but_invalid_url_aborts_run(spark, tmp_path):
    def fake_get(url, timeout_seconds):
        if "latitude=2.0" in url:
            raise ValueError("malformed redirect")
        return 200, "{}"

    lake = Lake(spark, str(tmp_path))
    locations = make_df(spark, LOCATIONS, [make_location(n, "A", n) for n in (1, 2, 3)])
    counts_by_run = extract.extract(
        lake,
        locations,
        LiveService("https://forecast.invalid", 1, get=fake_get),
        [day(1)],
    )
    assert counts_by_run == {day(1): {"bronze_rows": 2, "fetch_failures": 1}}
    with pytest.raises(ValueError, match="HTTP address"):
        extract.extract(
            lake, locations, LiveService("forecast.invalid", get=fake_get), [day(1)]
        )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b'{"error": true}')
        )

    monkeypatch.setattr(live_service, "urlopen", raise_http_error)
    assert live_service.http_get("https://forecast.invalid", 10) == (
        429,
        '{"error": true}',
    )


def test_parses_saved_responses_and_quarantines_invalid_bodies(spark, tmp_path):
    bodies = [
        '{"utc_offset_seconds": 3600, "daily_units": {"precipitation_sum": "mm"}, "daily": {"time": [1, null, [2]]}}',
        '{"error": true, "reason": "busy"}',
        '{"daily": {"time": "[1]"}}',
        "<p>\n</p>",
        None,
    ]
    save_responses(
        make_df(
            spark,
            RESPONSES,
            [make_response(n, 1, body) for n, body in enumerate(bodies)] * 2,
        ),
        f"{tmp_path}/saved",
    )
    parsed = extract.parse_saved_responses(
        spark, f"{tmp_path}/saved", f"{tmp_path}/rejects"
    )
    assert ordered(
        parsed.select(
            "response_id",
            "utc_offset_seconds",
            "error",
            "reason",
            "rain_unit",
            "day_count",
        )
    ) == [
        (0, 3600, None, None, "mm", 3),
        (1, None, True, "busy", None, None),
        (2, None, None, None, None, None),
    ]
    assert ordered(spark.read.parquet(f"{tmp_path}/rejects")) == [
        (3, "<p>\n</p>"),
        (4, None),
    ]
