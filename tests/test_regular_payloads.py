"""Tests comparing batch decoding with Spark's JSON parser. All payloads, valid or malformed, are synthetic."""

import json
import random
from ast import literal_eval

import pytest
from pyspark.sql import functions as F

from stormledger.functions.regular_payloads import is_regular_payload
from stormledger.operators import cleaning, short_series
from stormledger.schemas import METRICS, PAYLOADS
from tests.building import day, make_df, payload, raw
from tests.comparing import ordered

NUMBERS = [
    "0",
    "-0.0",
    "7",
    "-2.5",
    "0.30000000000000004",
    "9007199254740993",
    str(10**25),
    "None",
    "null",
]
TEXTS = [
    "3",
    "-0",
    "+4",
    ".5",
    "5.",
    "007",
    "1E-2",
    "5.e1",
    "1e999",
    "1e-999",
    "",
    " 3",
    "3 ",
    ".",
    "+-1",
    "1e",
    "1d",
]
TEXTS += ["n/a", "None", "NaN", "inf", "0x10", "1_0"]
DATES = [
    "2026-01-02",
    "2024-02-29",
    "1500-03-01",
    "2026-02-30",
    "0000-01-01",
    "2026-1-2",
    "20260102",
    "2026-W01-1",
]
IRREGULAR = ["-0", "1e2", "'12,5'", "']'", "'٣'", "True", ".5", "007", "[1]", "1 2", ""]


def random_payload(rng):
    num_days = rng.randint(0, 3)
    space = rng.choice(["", " "])
    quote = rng.choice("'\"")
    keys = [key for key in ("time", *METRICS) if rng.random() > 0.01]
    keys += rng.sample(["uv", "Time", "time", "weather_code"], rng.randint(0, 2))
    fields = []
    for key in rng.sample(keys, len(keys)):
        regular_values = [
            *NUMBERS,
            *(
                quote + text + quote
                for text in (DATES * 3 if key == "time" else TEXTS + DATES[:1])
            ),
        ]
        length = rng.randint(0, 4) if key == "uv" or rng.random() < 0.01 else num_days
        elements = (
            rng.choice(IRREGULAR if rng.random() < 0.01 else regular_values)
            for _ in range(length)
        )
        fields.append(
            f"{quote}{key}{quote}:{space}[" + f",{space}".join(elements) + "]"
        )
    text = "{" + f",{space}".join(fields) + "}"
    if rng.random() < 0.3:
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", *"[]{},:'\" .-0\\\n"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("batch_size", ["7", "10000"])
def test_batch_decoding_matches_spark_json_parser(spark, settings, batch_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    rng = random.Random(batch_size)
    city_names = [None, *map(str, range(99))]
    bronze = make_df(
        spark,
        PAYLOADS,
        [raw(seq, random_payload(rng), rng.choice(city_names)) for seq in range(3000)],
    )
    assert 1500 < bronze.filter(is_regular_payload(F.col("daily"))).count() < 2500
    batched_df, per_row_df = (
        cleaning.repaired_days(bronze, [*METRICS, "uv"], short_series_limit)
        for short_series_limit in (3000, 0)
    )
    assert sorted(map(repr, batched_df.collect())) == sorted(
        map(repr, per_row_df.collect())
    )


def test_regular_payloads_in_short_series_bypass_from_json(spark, monkeypatch):
    from_json = F.from_json
    monkeypatch.setattr(
        F,
        "from_json",
        lambda column, *args: from_json(F.raise_error(column).cast("string"), *args),
    )
    text = payload([1, None, 3], ["1.5", "n/a", 3.5])
    bronze = make_df(
        spark, PAYLOADS, [raw(1, text), raw(2, json.dumps(literal_eval(text)), "B")]
    )
    days = cleaning.clean(bronze).select("city", "forecast_date", "weather_code")
    assert ordered(days) == [
        (city_name, day(n), n + 0.5) for city_name in "AB" for n in (1, 2, 3)
    ]


def test_partition_count_rounds_up_to_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(short_series, "MIN_TASK_PAYLOADS", 1)
    monkeypatch.setattr(short_series, "MAX_TASK_PAYLOADS", 10)
    num_cores = spark.sparkContext.defaultParallelism
    bronze = make_df(
        spark,
        PAYLOADS,
        [raw(seq, payload([1]), str(seq)) for seq in range(10 * num_cores + 1)],
    )
    assert cleaning.clean(bronze).rdd.getNumPartitions() == 2 * num_cores
