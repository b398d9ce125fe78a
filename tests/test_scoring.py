import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormledger import schemas
from stormledger.functions import hazards, numbers
from stormledger.functions.hazards import RiskModel
from stormledger.operators import scoring
from stormledger.session import create_small_df
from tests.building import CALM_WEATHER, make_fact, forecast, make_df

WEATHER_SCHEMA = "precipitation_sum double, wind_speed_10m_max double, temperature_2m_max double, temperature_2m_min double"


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("digits", [1, 2])
def test_round_half_even_matches_python_round_near_ties(spark, digits):
    rng = random.Random(digits)
    values = [step / 200 for step in range(-2_000, 20_001)] + [
        rng.uniform(-100, 100) for _ in range(5_000)
    ]
    rounded = evaluate(
        spark, "x double", values, numbers.round_half_even(F.col("x"), digits)
    )
    assert rounded == [round(value, digits) for value in values]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_millionths_matches_decimal_sum_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(5)
    values = [
        rng.choice([0.1, 1 / 3, 2 / 3, -7.25, 0.0078125, rng.uniform(0, 900)])
        for _ in range(20_000)
    ]
    expected = float(
        sum(
            Decimal(repr(value)).quantize(Decimal("1e-6"), "ROUND_HALF_UP")
            for value in values
        )
    )
    df = create_small_df(
        spark, [(value,) for value in [*values, None]], "x double"
    ).repartition(partitions)
    assert df.agg(numbers.sum_millionths("x") / 1e6).first()[0] == expected


def test_sum_millionths_returns_zero_for_nulls_and_handles_large_values(spark):
    assert evaluate(spark, "x double", [None], numbers.sum_millionths("x") / 1e6) == [
        0.0
    ]
    assert evaluate(
        spark, "x double", [1e20, 1e20], numbers.sum_millionths("x") / 1e6
    ) == [pytest.approx(2e20)]


def test_format_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(3)
    values = [
        41.0,
        -3.5,
        1234.5,
        0.1 + 0.2,
        *(rng.uniform(-100, 2000) for _ in range(5_000)),
    ]
    formatted = evaluate(
        spark,
        "x double",
        [*values, 1e-5, 1e7, None],
        numbers.format_plain_decimal(F.col("x")),
    )
    assert formatted == [*map(repr, values), "0.00001", "10000000.0", None]


def test_risk_score_at_caps_thresholds_and_rounding_ties(spark):
    cases = {
        (0, 0, 21.5, 21.5): 0.0,
        (50, 75, 41.5, 21.5): 100.0,
        (500, 200, 60, -20): 100.0,
        (25, 37.5, 31.5, 21.5): 50.0,
        (0, 40, 21.5, 21.5): 20.0,
        (0, 0, 22, 1.5): 25.0,
        (0, 0, 31.5, None): 12.5,
        (0, 0, 22, 21.5): 0.62,
        (10, 30, 30, 15): 33.13,
        (-10, 0, 21.5, 21.5): -7.5,
        (None, 10, 20, 10): None,
        (10, None, 20, 10): None,
        (10, 10, None, 10): None,
    }
    scored = scoring.with_risk_score(create_small_df(spark, cases, WEATHER_SCHEMA))
    assert {row[:4]: row.risk_score for row in scored.collect()} == cases


@pytest.mark.parametrize(
    ("name", "edges"),
    [
        (
            "temp_category",
            {
                "Extreme Freezing": [-15.1],
                "Very Freezing": [-15, -5.1],
                "Freezing": [-5, -0.1],
                "Very Cold": [0, 9.9],
                "Cold": [10, 17.9],
                "Moderate": [18, 24.9],
                "Hot": [25, 31.9],
                "Very Hot": [32, 39.9],
                "Extreme Hot": [40],
            },
        ),
        (
            "rain_category",
            {
                "Dry": [0, -0.0],
                "Light Rain": [-1, 0.1, 2.5],
                "Moderate Rain": [2.6, 10],
                "Heavy Rain": [10.1, 50],
                "Extreme Rain": [50.1],
            },
        ),
        (
            "wind_category",
            {
                "Calm": [9.9],
                "Breezy": [10, 30],
                "Strong Wind": [30.1, 50],
                "Gale": [50.1, 75],
                "Severe Storm": [75.1],
            },
        ),
    ],
)
def test_category_boundaries(spark, name, edges):
    labels, values = zip(
        *((label, value) for label, values in edges.items() for value in values),
        (None, None),
    )
    metric = hazards.CATEGORY_SCALES[name][0]
    assert evaluate(spark, f"{metric} double", values, hazards.category(name)) == list(
        labels
    )


def test_risk_band_upper_bounds_are_inclusive(spark):
    bands = evaluate(
        spark, "risk_score double", [20, 20.01, 50, 50.01, None], hazards.risk_band()
    )
    assert bands == ["low", "moderate", "moderate", "extreme", None]


def test_main_hazard_prefers_rain_then_wind_on_ties(spark):
    rows = [
        (50, 75, 21.5, None),
        (0, 50, 41.5, None),
        (1, 1, 0, None),
        (0, 0, 21.5, 21.5),
    ]
    assert evaluate(spark, WEATHER_SCHEMA, rows, RiskModel().main_hazard()) == [
        "rain",
        "wind",
        "temperature",
        "none",
    ]


def test_to_gold_sets_exact_scoring_timestamp_on_all_rows(spark):
    silver = make_df(spark, schemas.SILVER, [forecast(1, "A", 1), forecast(2, "B", 1)])
    scored_at = datetime(2026, 1, 1, 23, 59, 59, 123456)
    gold = scoring.to_gold(silver, scored_at)
    assert gold.columns == schemas.GOLD.names
    assert {row.extracted_at for row in gold.collect()} == {scored_at}


def test_rescore_treats_null_score_as_no_alert(spark):
    rainy_weather = CALM_WEATHER | {"precipitation_sum": 25.0}
    rows = [
        make_fact(1, 1, 1, 18.75, **rainy_weather),
        make_fact(2, 1, 2, None, **rainy_weather),
        make_fact(3, 1, 3, 30),
        make_fact(4, 1, 4, None),
    ]
    rescored = scoring.rescore(
        make_df(spark, schemas.FACTS, rows), RiskModel(0.5, 0.3, 0.2)
    )
    changes = {row.id: (row.new_score, row.alert_change) for row in rescored.collect()}
    assert changes == {
        1: (25, "raised"),
        2: (25, "raised"),
        3: (None, "cleared"),
        4: (None, "same"),
    }
