"""Tests for date repair, deduplication, interpolation and the quality gate. Malformed payloads are synthetic."""

import random
from ast import literal_eval
from collections import Counter, defaultdict

import pytest

from stormledger.operators import cleaning, extra_metrics, quality
from stormledger.plans import refine
from stormledger.queries import cleaning as queries
from stormledger.schemas import METRICS, PAYLOADS, SILVER
from stormledger.sources.layers import Lake, Layer
from tests.building import day, make_df, payload, raw, write_tables
from tests.comparing import ordered

_ = None
PARAMETRIZE_MAX_SHORT = pytest.mark.parametrize(
    "max_short", [0, 6, 10_000], ids=["all sliced", "mixed", "none sliced"]
)

# Each case is (input dates, input values, expected dates, expected values).
CASES = {
    "inner date gap": ([1, _, _, 4], [10, 20, 30, 40], [1, 2, 3, 4], [10, 20, 30, 40]),
    "trailing date gap": ([1, 2, _], [10, 20, 30], [1, 2, 3], [10, 20, 30]),
    "leading gap displaces the dated row": (
        [_, _, 3, 4],
        [10, 20, 30, 40],
        [3, 4],
        [10, 40],
    ),
    "mended date collides": ([1, _, 2, 3], [10, 20, 30, 40], [1, 2, 3], [10, 20, 40]),
    "no dates": ([_, _], [10, 20], [_], [10]),
    "inner value gap": ([1, 2, 3, 4], [10, _, _, 40], [1, 2, 3, 4], [10, 20, 30, 40]),
    "gaps at both ends": (
        [1, 2, 3, 4, 5],
        [_, 10, _, 20, _],
        [1, 2, 3, 4, 5],
        [10, 10, 15, 20, 20],
    ),
    "position counts, not distance": ([1, 2, 11], [0, _, 10], [1, 2, 11], [0, 5, 10]),
    "dropped duplicate gives nothing": (
        [1, 2, 2, 3],
        [10, _, 55, 30],
        [1, 2, 3],
        [10, 20, 30],
    ),
    "unsorted dates": ([3, 1, 2], [30, _, 10], [3, 1, 2], [30, 20, 10]),
    "no values": ([1, 2], [_, _], [1, 2], [_, _]),
}


@PARAMETRIZE_MAX_SHORT
def test_clean_returns_expected_dates_and_values(spark, max_short):
    rows = [
        raw(seq, payload(*case[:2]), name)
        for seq, (name, case) in enumerate(CASES.items())
    ]
    actual = defaultdict(list)
    for row in (
        cleaning.clean(make_df(spark, PAYLOADS, rows), max_short=max_short)
        .orderBy("day_index")
        .collect()
    ):
        actual[row.city].append((row.forecast_date, row.weather_code))
    assert actual == {
        name: list(zip(map(day, case[2]), case[3])) for name, case in CASES.items()
    }


def random_series():
    """Generate series of many short payloads with missing values, as Bronze rows and as lists of daily records."""
    rng = random.Random(11)
    rows = []
    series = defaultdict(list)
    names = ["hot"] * 12 + ["sparse"] * 6 + ["undated"] * 2 + ["Hot", "hot "]
    for seq in sorted(rng.sample(range(-(10**15), 10**15), 900)):
        name = rng.choice([*names, *rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)])
        run, size = rng.randint(1, 3), rng.randint(1, 5)
        date_probability = {"sparse": 0.02, "undated": 0}.get(name, 0.6)
        dates = [
            rng.randint(1, 40) if rng.random() < date_probability else None
            for _ in range(size)
        ]
        values = {
            metric: [rng.choice([None, rng.uniform(0, 50)]) for _ in dates]
            for metric in METRICS
        }
        rows.append(raw(seq, payload(dates, **values), name, run))
        series[run, name] += [
            ((seq, i), dates[i], [values[metric][i] for metric in METRICS])
            for i in range(size)
        ]
    return rows, list(series.values())


def mended(dates):
    valid_indices = [i for i, date in enumerate(dates) if date is not None]
    for i, date in enumerate(dates):
        prev_index = max((k for k in valid_indices if k < i), default=None)
        if date is not None:
            yield date, "kept"
        elif prev_index is not None:
            yield dates[prev_index] + i - prev_index, "forward"
        else:
            yield (
                (dates[valid_indices[0]], "backward")
                if valid_indices
                else (None, "none")
            )


def reference_interpolate(values):
    valid_indices = [x for x, value in enumerate(values) if value is not None]
    for x, value in enumerate(values):
        x0 = max((k for k in valid_indices if k < x), default=None)
        x1 = min((k for k in valid_indices if k > x), default=None)
        if value is not None or not valid_indices:
            yield value
        elif x0 is None or x1 is None:
            yield values[x1 if x0 is None else x0]
        else:
            yield (values[x1] - values[x0]) / (x1 - x0) * (x - x0) + values[x0]


@PARAMETRIZE_MAX_SHORT
def test_random_series_match_brute_force(spark, max_short):
    rows, all_series = random_series()
    repaired, deduped, cleaned = [], [], []
    for series in all_series:
        dates = list(mended([date for _, date, _ in series]))
        date_counts, first_by_date = Counter(date for date, _ in dates), {}
        for (row_key, _, values), (date, repair) in zip(series, dates):
            repaired.append((*row_key, day(date), repair))
            first_by_date.setdefault(date, (row_key, values))
        columns = [
            list(reference_interpolate(column))
            for column in zip(*(values for _, values in first_by_date.values()))
        ]
        for (date, (row_key, before)), after in zip(
            first_by_date.items(), zip(*columns)
        ):
            deduped.append((*row_key, day(date), *before, date_counts[date]))
            cleaned.append(
                (*row_key, day(date), *after, before.count(None) - after.count(None))
            )

    bronze_df = make_df(spark, PAYLOADS, rows)
    key_cols = ("source_seq", "day_index", "forecast_date")
    assert ordered(
        cleaning.repaired_days(bronze_df, METRICS, max_short).select(
            *key_cols, "repair"
        )
    ) == ordered(repaired)
    assert ordered(
        cleaning.first_days(bronze_df, METRICS, max_short).select(
            *key_cols, *METRICS, "copies"
        )
    ) == ordered(deduped)
    result_df = cleaning.clean(bronze_df, METRICS, max_short).select(
        *key_cols, *METRICS, "filled_values"
    )
    assert ordered(result_df) == ordered(cleaned)


@PARAMETRIZE_MAX_SHORT
def test_clean_by_keys_separates_cities_with_same_name(spark, max_short):
    rows = [
        raw(1, payload([1, 2], [1, None])),
        raw(2, payload([1, 2], [None, 5]), lat=9.0),
        raw(3, payload([3], [3])),
    ]
    cleaned_df = cleaning.clean_by_keys(
        make_df(spark, PAYLOADS, rows), ["lat", "lng"], max_short
    )
    assert ordered(
        cleaned_df.select("city", "lat", "forecast_date", "weather_code")
    ) == [
        *(("A", 1, day(n), n) for n in (1, 2, 3)),
        *(("A", 9, day(n), 5) for n in (1, 2)),
    ]


@pytest.mark.parametrize(
    "step", [cleaning.repaired_days, cleaning.first_days, cleaning.clean]
)
def test_short_series_span_small_arrow_batches_without_aggregation(
    spark, settings, step
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    payloads = [
        *(payload(*case[:2]) for case in CASES.values()),
        "{broken",
        "{broken",
        None,
    ]
    names = ("A", "a", None)
    bronze_df = make_df(
        spark,
        PAYLOADS,
        [raw(seq, text, names[seq % 3]) for seq, text in enumerate(payloads * 3)],
    )
    unsliced_df = step(bronze_df)
    sliced_df = step(bronze_df, max_short=0)
    assert (
        "Aggregate" not in unsliced_df._jdf.queryExecution().executedPlan().toString()
    )
    assert ordered(unsliced_df) == ordered(sliced_df)


def test_extra_metric_is_interpolated_like_standard_metric(spark, tmp_path):
    rows, _ = random_series()
    for row in rows:
        daily = literal_eval(row["daily"])
        if row["run_date"] != day(1):
            row["daily"] = repr(daily | {"uv_index_max": daily["weather_code"]})
    data_dir = write_tables(
        spark,
        tmp_path,
        bronze_forecasts=[*rows, raw(0, "{broken"), raw(1, payload([1]), None)],
    )
    baseline_df = queries.interpolate_metrics(spark, data_dir).select(
        "run_date", "city", "forecast_date", "weather_code"
    )
    expected = [
        (*row[:3], None if row.run_date == day(1) else row.weather_code)
        for row in baseline_df.collect()
    ]
    assert ordered(queries.interpolate_extra_metrics(spark, data_dir)) == ordered(
        expected
    )


def test_all_metrics_propagate_to_gold_without_affecting_other_runs(spark, tmp_path):
    extras = {
        "uv": [1, None, 3],
        "UV": ["n/a", 5, None],
        "risk_score": [9, 9, 9],
        "a.b`": [None] * 3,
    }
    rows = [
        *(raw(1, payload([1, 2, 3], **extras)), raw(2, payload([2]), "B")),
        raw(3, payload([2], pollen=[7]), run=2),
        *(
            raw(4, payload([1, 2], uv=[1, 2]), run=3),
            raw(5, payload([1, 2]), "B", run=3),
        ),
        raw(6, "{broken", run=4),
    ]
    refine.clean(
        Lake(spark, str(tmp_path)),
        make_df(spark, PAYLOADS, [raw(7, payload([2], uv=[1]), run=5)]),
    )
    lake = Lake(spark, str(tmp_path), all_metrics=True)
    outcomes = refine.clean(lake, make_df(spark, PAYLOADS, rows))
    assert [outcomes[day(run)].get("problem") for run in (1, 2, 3, 4)] == [
        None,
        None,
        "payload",
        "payload",
    ]

    refine.score(lake, lake.silver.read())
    actual = [
        row
        for row in extra_metrics.unpivot_metrics(lake.gold.read()).collect()
        if row.forecast_date == day(2)
    ]
    assert {row.risk_score for row in actual} == {26.88} and sum(
        row.metric in METRICS for row in actual
    ) == 4 * 7
    assert {
        (row.run_date.day, row.city, row.metric): row.value
        for row in actual
        if row.metric not in METRICS
    } == {
        **{(1, "A", name): value for name, value in zip(extras, (2, 5, 9, None))},
        **{(1, "B", name): None for name in extras},
        (2, "A", "pollen"): 7,
    }


RUNS = [
    raw(
        1,
        payload(
            [1, 2],
            temperature_2m_max=[-20, 60],
            temperature_2m_min=[-99, _],
            precipitation_sum=[0, 0],
        ),
    ),
    raw(2, payload([2], temperature_2m_max=[900])),
    raw(3, "{broken", run=2),
    raw(4, "{broken", run=2),
    raw(5, payload([1, 2], weather_code=[1]), None, run=2),
    raw(6, payload([1]), run=2),
    raw(7, payload([1, 2, 3]), None, run=3),
    raw(
        8,
        payload(
            [1, 2, 3], temperature_2m_max=[60.1, _, 70], precipitation_sum=[-1, 0, 0]
        ),
        run=4,
    ),
    raw(9, payload([1]), "B", run=4),
    raw(10, payload([1], precipitation_sum=[_]), run=5),
    raw(11, payload([1], wind_speed_10m_max=[-0.1]), run=6),
    raw(12, payload([_, _]), run=7),
    raw(13, None, run=8),
]


@PARAMETRIZE_MAX_SHORT
def test_quality_report_counts_violations_and_reports_first_failed_rule(
    spark, max_short
):
    report_df = quality.build_quality_report(
        cleaning.clean(make_df(spark, PAYLOADS, RUNS), max_short=max_short)
    )
    assert ordered(report_df) == [
        (day(1), 0, 0, 2, 0, 0, 0, 0, "passed"),
        (day(2), 3, 1, 1, 0, 0, 0, 0, "payload"),
        (day(3), 0, 1, 0, 0, 0, 0, 0, "city"),
        (day(4), 0, 0, 4, 3, 1, 0, 0, "temperature"),
        (day(5), 0, 0, 1, 0, 1, 0, 0, "rain"),
        (day(6), 0, 0, 1, 0, 0, 1, 0, "wind"),
        (day(7), 0, 0, 1, 0, 0, 0, 1, "date"),
        (day(8), 0, 0, 1, 1, 1, 1, 1, "temperature"),
    ]


def test_only_passing_runs_overwrite_their_silver_partition(spark, tmp_path, caplog):
    lake = Lake(spark, str(tmp_path))
    refine.clean(
        lake,
        make_df(
            spark, PAYLOADS, [raw(run, payload([1]), "old", run) for run in (1, 2, 3)]
        ),
    )
    rerun_rows = [raw(1, payload([1]), "new", 1), raw(2, payload([1], [99]), "new", 2)]
    outcomes = refine.clean(lake, make_df(spark, PAYLOADS, rerun_rows))
    assert outcomes == {day(1): {"silver_rows": 1}, day(2): {"problem": "temperature"}}
    assert ordered(lake.silver.read().select("run_date", "city")) == [
        (day(1), "new"),
        (day(2), "old"),
        (day(3), "old"),
    ]
    assert (
        "run 2026-01-02 fails the quality gate on the temperature rule" in caplog.text
    )


def test_new_run_is_published_to_silver_without_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Layer, "write", lambda *_: pytest.fail("written again"))
    lake = Lake(spark, str(tmp_path))
    outcomes = refine.clean(lake, make_df(spark, PAYLOADS, RUNS))
    expected_problems = [
        None,
        "payload",
        "city",
        "temperature",
        "rain",
        "wind",
        "date",
        "temperature",
    ]
    assert [
        outcomes[day(run)].get("problem") for run in range(1, 9)
    ] == expected_problems
    silver_df = spark.read.parquet(lake.silver.path)
    assert sorted(silver_df.columns) == sorted(SILVER.names)
    assert ordered(silver_df.select("run_date", "temperature_2m_max")) == [
        (day(1), -20),
        (day(1), 60),
    ]


def test_silver_can_use_different_file_system_than_shared_dir(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.other.link./data", tmp_path.as_uri()
    )
    lake = Lake(spark, "viewfs://other/data/lake")
    assert refine.clean(lake, make_df(spark, PAYLOADS, [raw(1, payload([1]))])) == {
        day(1): {"silver_rows": 1}
    }
    assert ordered(lake.silver.read().select("run_date", "city")) == [(day(1), "A")]


def test_lenient_cleaning_routes_each_day_to_either_silver_or_quarantine(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    bronze_df = make_df(spark, PAYLOADS, RUNS)
    refine.clean_with_quarantine(lake, bronze_df)
    key_cols = ("run_date", "city", "forecast_date")
    combined_df = (
        lake.silver.read()
        .select(*key_cols)
        .union(lake.violations.read().select(*key_cols).distinct())
    )
    assert ordered(combined_df) == ordered(
        cleaning.first_days(bronze_df).select(*key_cols)
    )
    assert ordered(
        lake.violations.read([day(4)]).select("day_index", "rule", "bad_value")
    ) == [
        (0, "rain", -1),
        (0, "temperature", 60.1),
        (1, "temperature", 65.05),
        (2, "temperature", 70),
    ]


def test_corrected_run_is_removed_from_quarantine(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    refine.quarantine_payloads(
        lake, make_df(spark, PAYLOADS, [raw(1, "{broken"), raw(2, "{broken", run=2)])
    )
    refine.quarantine_payloads(lake, make_df(spark, PAYLOADS, [raw(1, payload([1]))]))
    assert ordered(lake.bad_payloads.read()) == [
        (2, day(2), "A", "unreadable", "{broken")
    ]
