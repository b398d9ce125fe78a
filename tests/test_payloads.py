"""Tests for payload decoding and unnesting. All malformed payloads are synthetic."""

import json
from ast import literal_eval
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from stormledger.operators import extra_metrics, unnesting
from stormledger.schemas import METRICS, PAYLOADS
from tests.building import day, make_df, payload, raw
from tests.comparing import ordered


def bronze(spark, payloads):
    return make_df(
        spark, PAYLOADS, [raw(seq, text) for seq, text in enumerate(payloads)]
    )


def test_rejects_unreadable_and_ragged_payloads(spark):
    valid_payload = payload([1, 2])
    expected_reasons = {
        valid_payload: None,
        f" \n{valid_payload}\t": None,
        None: None,
        "{}": None,
        payload([]): None,
        payload([1], weather_code=None): None,
        payload([1], weather_code=[]): None,
        payload([1, 2], uv_index_max=[1]): None,
        payload([1, 2], ["it's", 'a "b" [c] {d}: \\ \n \xa0']): None,
        payload([1, 2], [True, False]): None,
        payload([1, 2], weather_code=[1]): "ragged",
        payload([1, 2], weather_code=None): "ragged",
        payload([1, 2], weather_code=[]): "ragged",
        payload([1], [1, 2]): "ragged",
        "{'time': ['a', 'b']}": "ragged",
        "": "unreadable",
        " ": "unreadable",
        "None": "unreadable",
        "null": "unreadable",
        "[]": "unreadable",
        f"[{valid_payload}]": "unreadable",
        valid_payload[:-1]: "unreadable",
        valid_payload[:40]: "unreadable",
        valid_payload + " x": "unreadable",
        valid_payload + valid_payload: "unreadable",
        "{'time': [1,, 2]}": "unreadable",
        "{'time': [1 2]}": "unreadable",
        "{'time': [1] 'other': [2]}": "unreadable",
        "{'time': [1.2.3]}": "unreadable",
        "{'time': [1-2]}": "unreadable",
        "{'time': [NoneNone]}": "unreadable",
        "{'time': ['a' 'b',]}": "unreadable",
        "{'time': [nan]}": "unreadable",
        "{'other': [1,, 2]}": "unreadable",
        "{time: [1]}": "unreadable",
        payload([1], weather_code=[[1]]): "unreadable",
        payload([1], weather_code=[{"a": 1}]): "unreadable",
        payload([1], weather_code=3): "unreadable",
        payload([1], other="text"): "unreadable",
        payload([1], other=""): "unreadable",
        payload([1], other={}): "unreadable",
    }
    df = bronze(spark, expected_reasons)
    actual_reasons = {
        row.daily: row.reason for row in unnesting.bad_payloads(df).collect()
    }
    assert actual_reasons == {
        text: reason for text, reason in expected_reasons.items() if reason
    }
    unnested_seqs = {row.source_seq for row in unnesting.unnest(df).collect()}
    assert unnested_seqs == {
        seq for seq, reason in enumerate(expected_reasons.values()) if reason is None
    }


def test_parses_finite_decimals_and_nulls_only_invalid_elements(spark):
    valid = {
        "1": 1,
        "-2.5": -2.5,
        "1e2": 100,
        "'3'": 3,
        "'-0.5'": -0.5,
        "'+4'": 4,
        "'.5'": 0.5,
        "'5.'": 5,
    }
    valid |= {
        "'007'": 7,
        '"1E-2"': 0.01,
        "0.30000000000000004": 0.1 + 0.2,
        str(10**25): 1e25,
    }
    invalid = [
        "None",
        "null",
        "True",
        "false",
        "1e999",
        "''",
        "'n/a'",
        "'NaN'",
        "'inf'",
        "'-Infinity'",
        "'12,5'",
    ]
    invalid += [
        "'None'",
        "'--'",
        "'1d'",
        "'2f'",
        "'0x1p3'",
        "'1 2'",
        "'1e999'",
        "'.'",
        "'1, 2'",
        "']'",
        "'٣'",
    ]
    cases = valid | dict.fromkeys(invalid)
    payloads = [payload([1, 2, 3], [7, "?", 9]).replace("'?'", text) for text in cases]
    days = ordered(
        unnesting.unnest(bronze(spark, payloads)).select(
            "source_seq", "day_index", *METRICS
        )
    )
    expected = [[7, value, 9] for value in cases.values()]
    assert days == [
        (seq, i, *[value] * 7)
        for seq, values in enumerate(expected)
        for i, value in enumerate(values)
    ]


def test_numeric_literals_and_trailing_commas_match_literal_eval(spark):
    elements = [
        "".join(parts)
        for size in range(1, 5)
        for parts in product("5.+,e", repeat=size)
    ]
    elements += ["-.5", "+.5e+1", "1e-5.", "'a.5,]', .5", "5 , ", "'5.'"]
    expected = []
    for seq, text in enumerate(elements):
        try:
            values = literal_eval(f"[{text}]") or [None]
        except (SyntaxError, ValueError):
            continue
        if ... not in values:
            expected.append(
                (seq, None if values[0] in (None, "a.5,]") else float(values[0]))
            )
    df = bronze(spark, [f"{{'extra': [{text}], }}" for text in elements])
    assert (
        ordered(unnesting.unnest(df, [*METRICS, "extra"]).select("source_seq", "extra"))
        == expected
    )


def test_parses_only_valid_iso_dates(spark):
    dates = {
        "2026-01-02": day(2),
        "2024-02-29": date(2024, 2, 29),
        "1500-03-01": date(1500, 3, 1),
    }
    invalid = [
        "2026-02-30",
        "2026-13-01",
        "2026-1-2",
        "2026-01-02T00:00",
        " 2026-01-02",
        "2026-1-2  ",
        "2026",
        "",
        "n/a",
    ]
    dates |= dict.fromkeys(
        [
            *invalid,
            "0000-01-01",
            "+2026-1-02",
            "12026-1-02",
            "2026-01-2T",
            20260102,
            None,
        ]
    )
    text = payload([], [1] * len(dates), time=list(dates))
    days = ordered(
        unnesting.unnest(bronze(spark, [text])).select("day_index", "forecast_date")
    )
    assert days == list(enumerate(dates.values()))


def test_dict_literal_json_and_struct_payloads_produce_same_rows(spark):
    daily = {
        "time": ["2026-01-01", None],
        **dict.fromkeys(reversed(METRICS), [1.5, None]),
    }
    schema = "time array<string>, " + ", ".join(
        f"{metric} array<double>" for metric in METRICS
    )
    json_df = bronze(spark, [json.dumps(daily, indent=1)])
    input_dfs = [
        bronze(spark, [repr(daily)]),
        json_df,
        json_df.withColumn("daily", F.from_json("daily", schema)),
    ]
    for df in input_dfs:
        days = ordered(
            unnesting.unnest(df).select("day_index", "forecast_date", *METRICS)
        )
        assert days == [(0, day(1), *[1.5] * 7), (1, None, *[None] * 7)]


def test_empty_payload_produces_one_null_row(spark):
    days = unnesting.unnest(bronze(spark, [None, "{}", payload([])]))
    assert (
        ordered(days.select("day_index", "forecast_date", *METRICS))
        == [(0, *[None] * 8)] * 3
    )


def test_large_payload_is_not_truncated(spark):
    text = payload(range(1, 20_001), range(20_000), note=["x" * 200_000])
    days = unnesting.unnest(bronze(spark, [text]))
    assert days.agg(F.count("forecast_date"), F.max("weather_code")).first() == (
        20_000,
        19_999,
    )


def test_short_or_missing_extra_metrics_are_padded_with_nulls(spark):
    df = bronze(spark, [payload([1, 2], uv_index_max=[4.5]), payload([3, 4])])
    days = unnesting.unnest(df, [*METRICS, "uv_index_max"]).select(
        "forecast_date", "uv_index_max"
    )
    assert ordered(days) == [
        (day(1), 4.5),
        (day(2), None),
        (day(3), None),
        (day(4), None),
    ]


def test_profile_metrics_reports_all_metric_keys_verbatim(spark):
    payloads = [
        "{'time': ['x'], 'weather_code': [1, '5', None, 'n/a'], 'None of it': None, 'a.b': []}",
        '{"weather_code": [-2], "Weather_Code": [true]}',
        "{'weather_code': [99], 'broken': 1}",
        None,
    ]
    assert ordered(
        unnesting.profile_metrics(bronze(spark, payloads)).drop("run_date")
    ) == [
        ("None of it", False, 1, 0, 0, None, None),
        ("Weather_Code", False, 1, 1, 0, None, None),
        ("a.b", False, 1, 0, 0, None, None),
        ("weather_code", True, 2, 5, 3, -2, 5),
    ]


def test_non_numeric_strings_do_not_require_json_normalization(spark, monkeypatch):
    monkeypatch.setattr(
        "stormledger.functions.payloads._as_json", lambda _: F.lit("respelled")
    )
    df = bronze(spark, [payload([1, 2, 3, 4, 5], ["3.5", "n/a", "NaN", None, 7])])
    assert ordered(unnesting.unnest(df).select("day_index", "weather_code")) == list(
        enumerate([3.5, None, None, None, 7])
    )
    assert {row.numbers for row in unnesting.profile_metrics(df).collect()} == {2}


def test_discovers_extra_metrics_that_resemble_known_keys(spark):
    keys = [
        "Time",
        "time ",
        "up time",
        "x, 'time",
        'x, "time',
        "x, 'time'",
        "\" 'time",
        "'time':",
        "None",
        "",
    ]
    rows = [
        raw(run, payload([1], **{key: [1]}), run=run) for run, key in enumerate(keys)
    ]
    rows.append(raw(99, payload([1]).replace(":", " :"), run=99))
    assert extra_metrics.discover_extra_metrics(make_df(spark, PAYLOADS, rows)) == {
        day(run): [key] for run, key in enumerate(keys)
    }
