import gzip
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from stormledger.operators.scoring import to_gold
from stormledger.plans import extract
from stormledger.schemas import GOLD, LOCATIONS, PAYLOADS, SILVER, select_fields
from stormledger.session import new_output_path
from stormledger.sources import csv_files
from stormledger.sources.layers import Lake
from tests.building import day, forecast, make_df, make_location
from tests.comparing import ordered

EDGE_CASE_TEXT = st.none() | st.text(
    alphabet="\"',\\ \t\r\n#aé’Ж😀\N{COMBINING ACUTE ACCENT}", max_size=6
)
NUMBER = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, NUMBER), min_size=100, max_size=150
    )
)
@example(
    [
        (text, text, 0.1)
        for text in (
            "null",
            "NULL",
            "\\N",
            "NaN",
            '""',
            '"',
            "\\",
            " ",
            "",
            "x" * 100_000,
        )
    ]
)
def test_city_list_round_trip(spark, values):
    locations = [
        make_location(10 * n, city, lat, admin_name=region)
        for n, (city, region, lat) in enumerate(values)
    ]
    path = new_output_path(spark, "city-list")
    csv_files.write_city_list(make_df(spark, LOCATIONS, locations), path)
    result_df = csv_files.read_city_list(spark, path).select(
        "line_no", "city", "admin_name", "lat"
    )
    assert ordered(result_df) == [
        (n, city or None, region or None, lat)
        for n, (city, region, lat) in enumerate(values, 1)
    ]


def test_city_list_is_written_with_crlf_and_doubled_quotes(spark, tmp_path):
    csv_files.write_city_list(
        make_df(spark, LOCATIONS, [make_location(1, 'A "B"', 1.5)]), f"{tmp_path}/list"
    )
    (file,) = (tmp_path / "list").glob("*.csv")
    assert file.read_bytes().split(b"\r\n") == [
        b"city,lat,lng,country,iso2,admin_name,capital,population,population_proper",
        b'"A ""B""",1.5,0.0,,,North,,,',
        b"",
    ]


def test_files_with_different_columns_are_read_in_filename_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\N{BOM}lng,note,city,lat\n2,x,first,1\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'"city",lat,lng,admin_name\r\nsecond,3,4,South\r\n')
    )
    (tmp_path / "d.csv").write_text(
        "lng,note,city,lat\n" + "".join(f"0,x,last,{n}\n" for n in range(500))
    )
    rows = ordered(
        csv_files.read_city_list(spark, str(tmp_path)).select(
            "line_no", "city", "lat", "lng", "admin_name"
        )
    )
    assert rows[:2] == [(1, "first", 1, 2, ""), (2, "second", 3, 4, "South")]
    assert rows[2:] == [(n + 3, "last", n, 0, "") for n in range(500)]


def test_raises_on_missing_files_missing_columns_and_malformed_values(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_city_list(spark, f"{tmp_path}/absent")
    (tmp_path / "short.csv").write_text("city,lat\nA,1\n")
    with pytest.raises(ValueError, match="lng"):
        csv_files.read_city_list(spark, f"{tmp_path}/short.csv")
    (tmp_path / "mistyped.csv").write_text("city,lat,lng\nA,north,1\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv_files.read_city_list(spark, f"{tmp_path}/mistyped.csv")


def test_single_line_hint_splits_large_file_into_partitions_and_preserves_order(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    lines = "".join(f"{n},A,{n},0,N,\r\n" for n in range(2_000))
    (tmp_path / "raw data.csv").write_text(f",city,lat,lng,admin_name,daily\r\n{lines}")
    hints = csv_files.Promises(single_line=True)
    schema = select_fields(PAYLOADS, "city", "lat")
    assert csv_files.read_csv(spark, str(tmp_path), schema).rdd.getNumPartitions() == 1
    assert (
        csv_files.read_csv(
            spark, str(tmp_path), schema, promises=hints
        ).rdd.getNumPartitions()
        > 5
    )
    result_df = csv_files.read_runs(
        spark, str(tmp_path), PAYLOADS, day(1), promises=hints
    )
    assert ordered(result_df.select("source_seq", "lat")) == list(
        enumerate(range(2_000), 1)
    )


def test_same_header_hint_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("lat,lng\n1,2\n")
    (tmp_path / "c.csv").write_text("lng,lat\n2,1\n")
    schema = select_fields(PAYLOADS, "lat", "lng")
    assert (
        ordered(csv_files.read_csv(spark, str(tmp_path), schema).drop("stretch"))
        == [(1, 2)] * 2
    )
    with pytest.raises(Py4JJavaError, match="header"):
        csv_files.read_csv(
            spark, str(tmp_path), schema, promises=csv_files.Promises(same_header=True)
        ).collect()


def test_gold_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    silver_df = make_df(
        spark,
        SILVER,
        [
            forecast(1, "A, B", 1, weather_code=1 / 3),
            forecast(2, "", 2, admin_name=None),
        ],
    )
    gold_df = to_gold(silver_df, datetime(2026, 1, 1, 2, 3, 4, 567891))
    csv_files.write_csv(gold_df, f"{tmp_path}/gold", keep_empty_text=True)
    assert ordered(
        csv_files.read_runs(spark, f"{tmp_path}/gold", GOLD, keep_empty_text=True)
    ) == ordered(gold_df)


def test_single_run_csv_import_preserves_line_order(spark, tmp_path):
    lines = [
        "timezone,daily,city,lat,lng,admin_name",
        "GMT,\"{'a': [1, 2]}\",Z,1,2,N",
        "GMT,,A,1,2,",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    lake = Lake(spark, f"{tmp_path}/lake")
    extract.import_bronze_csv(lake, f"{tmp_path}/raw.csv", day(5))
    assert ordered(
        lake.bronze.read().select("source_seq", "run_date", "city", "daily")
    ) == [
        (1, day(5), "Z", "{'a': [1, 2]}"),
        (2, day(5), "A", None),
    ]


def test_single_partition_write_respects_max_file_rows_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", 4)
    locations = [
        make_location(line_no, f"first\nsecond {line_no}", 1.0)
        for line_no in range(1, 51)
    ]
    path = f"{tmp_path}/cities"
    csv_files.write_city_list(make_df(spark, LOCATIONS, locations).coalesce(1), path)
    assert sorted(
        file.read_text().count("second") for file in tmp_path.glob("cities/*.csv")
    ) == [2, *[4] * 12]
    result_df = csv_files.read_city_list(spark, path).select("line_no", "city")
    assert ordered(result_df) == [
        (location["line_no"], location["city"]) for location in locations
    ]
