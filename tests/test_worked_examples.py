"""Report tests on a small synthetic dataset with hand-calculated expected values. Day 5 is a Monday."""

import math
from datetime import date

import pytest

from stormledger.operators.diversions import find_nearest_safe_cities
from stormledger.queries.catalog import named_queries
from stormledger.schemas import CITIES, FACTS
from tests.building import (
    city,
    day,
    make_fact,
    forecast,
    make_df,
    make_location,
    region,
    write_tables,
)
from tests.comparing import ordered

JANUARY = date(2026, 1, 1)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a query runner over a city name with two IDs, a second city, an orphan city and an orphan fact."""
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("worked"),
        admin_regions=[region(1, "North"), region(2, "South")],
        cities=[
            city(1, "A", 1, 0.1, 0.1),
            city(2, "A", 1, 0.3, 0.1),
            city(3, "B", 2, -0.1, 5.0),
            city(4, "C", 9),
        ],
        weather_details=[
            make_fact(
                1,
                1,
                1,
                10,
                temp_category="Hot",
                temperature_2m_max=30.0,
                precipitation_sum=1.0,
            ),
            make_fact(
                2,
                1,
                4,
                40,
                temp_category="Hot",
                temperature_2m_min=2.0,
                precipitation_sum=2.5,
            ),
            make_fact(3, 2, 4, 40, temp_category="Cold", wind_speed_10m_max=60.0),
            make_fact(4, 2, 5, None),
            make_fact(5, 3, 4, 20, temp_category="hot"),
            make_fact(6, 3, 5, 20),
            make_fact(7, 3, 5, 5),
            make_fact(8, 8, 2, 90),
        ],
        locations=[
            *(
                make_location(1, "A", 0.0, population=100),
                make_location(2, "A", 1.0, population=7),
                make_location(3, "A", 0.0),
            ),
            *(
                make_location(4, "B", 5.0),
                make_location(5, " b", 5.0, admin_name="South"),
                make_location(6, "Alone", 6.0),
            ),
        ],
        silver_forecasts=[
            forecast(1, "A", 3, 1, 30, admin_name="South"),
            forecast(2, "A", 3, 2, 10),
            forecast(3, "A", 3, 3, 25),
            forecast(4, "B", 3, 2, 25, wind_gusts_10m_max=49.0),
            forecast(
                5, "B", 3, 3, 5, weather_code=3.5, precipitation_probability_max=101.0
            ),
            forecast(6, "C", 9, 3, 0, temperature_2m_min=-99.0),
            forecast(7, "D", 9, 3, 30, temperature_2m_min=-99.0),
        ],
    )
    return lambda name, where="true": ordered(
        named_queries()[name](spark, data_dir).filter(where)
    )


def test_peak_and_top_risk_dates(ask):
    assert ask("peak_risk_date") == [
        ("A", "North", day(4), 40),
        ("B", "South", day(4), 20),
    ]
    assert ask("top_risk_dates") == [
        (1, day(2), 90),
        (2, day(4), 40),
        (3, day(5), 20),
        (4, day(1), 10),
    ]


def test_weeks_start_on_monday(ask):
    assert ask("trend_by_period", "period = 'week'") == [
        ("A", "week", day(-2), 3, 2, 30, 3.5, 60, 30),
        ("B", "week", day(-2), 1, None, None, 0, None, 20),
        ("B", "week", day(5), 2, None, None, 0, None, 12.5),
    ]


def test_kpis_at_min_risk_boundary(ask):
    assert ask(
        "kpis_for_every_filter", "min_risk IN (20, 21) AND region <> 'North'"
    ) == [
        (False, "South", 20, 2, 1, 20, None, None),
        (False, "South", 21, 0, 0, None, None, None),
        (True, "All Regions", 20, 4, 2, 40, None, 2.5),
        (True, "All Regions", 21, 2, 1, 40, None, 2.5),
    ]


def test_map_tiles_floor_coordinates_and_count_distinct_city_names(ask):
    assert ask("risk_map_tiles", "forecast_date = '2026-01-04' AND zoom <> 1") == [
        (0, -1, 1, day(4), 1, 0, 20, 20),
        (0, 0, 0, day(4), 1, 2, 40, 40),
        (2, -1, 20, day(4), 1, 0, 20, 20),
        (2, 0, 0, day(4), 1, 1, 40, 40),
        (2, 1, 0, day(4), 1, 1, 40, 40),
    ]


def test_hazard_days_and_population_under_alert(ask):
    assert ask(
        "hazard_days_by_region", "region = 'North' AND hazard = 'temperature'"
    ) == [
        ("North", JANUARY, "temperature", "Cold", 1, 0.25),
        ("North", JANUARY, "temperature", "Hot", 2, 0.5),
        ("North", JANUARY, "temperature", "Unknown", 1, 0.25),
    ]
    assert ask("population_under_alert", "forecast_date <= '2026-01-04'") == [
        ("North", day(1), 1, 0, 0, 100, 0),
        ("North", day(4), 1, 1, 0, 100, 100),
        ("South", day(4), 1, 0, 1, 0, 0),
    ]


def test_drift_and_alert_reliability_use_same_day_forecast_as_baseline(ask):
    assert ask("forecast_drift_by_lead", "metric = 'wind_speed_10m_max'") == [
        (1, "wind_speed_10m_max", 2, 5, 35, math.sqrt((30**2 + 40**2) / 2)),
        (2, "wind_speed_10m_max", 1, 10, 10, 10),
    ]
    assert ask("alert_reliability_by_lead") == [
        ("North", 1, 0, 1, 1, 0, 0, 1),
        ("North", 2, 1, 0, 0, 0, 1, 0),
    ]


def test_reports_duplicate_city_names(ask):
    assert ask("audit_city_names") == [("a", 3, 1, 2, 1, 1), ("b", 2, 2, 1, 2, 4)]
    assert ask("shadowed_places") == [
        (2, "A", 1, 0, 1, pytest.approx(6371 * math.pi / 180))
    ]


def test_reports_constraint_violations(ask):
    assert ask("audit_warehouse_constraints", "violations > 0") == [
        ("cities", "missing_parent", 4, 1),
        ("cities", "repeated_name", 4, 2),
        ("weather_details", "bad_category", 8, 1),
        ("weather_details", "missing_parent", 8, 1),
        ("weather_details", "repeated_key", 8, 2),
    ]


def test_reports_coverage_gaps_and_stale_forecasts(ask):
    assert ask("forecast_coverage_gaps") == [(1, day(2), "A", day(3), 2)]
    assert ask("stale_city_forecasts") == [
        (1, "A", day(4), day(5), 1),
        (4, "C", None, day(5), None),
    ]


def test_reports_metric_anomalies_and_affected_alerts(ask):
    assert ask("audit_unchecked_metrics") == [
        (day(2), "gusts_below_wind", 1, 0),
        (day(3), "minimum_below_record", 2, 1),
        (day(3), "probability_out_of_range", 1, 0),
        (day(3), "unknown_weather_code", 1, 0),
    ]


def test_nearest_safe_city_handles_antimeridian_pole_and_ties(spark):
    city_data = {
        1: (0.0, 179.9, 30),
        2: (0.0, -179.9, 20),
        3: (0.0, 179.89, None),
        4: (89.9, 0.0, 30),
        5: (89.9, 180.0, 5),
        6: (10.0, 10.0, 30),
        7: (10.0, 10.0, 7),
        8: (10.0, 10.0, 1),
        9: (50.0, 0.0, 30),
        10: (50.9, 0.0, 0),
        11: (95.0, 0.0, 30),
    }
    cities_df = make_df(
        spark,
        CITIES,
        [
            city(city_id, "A", 1, lat, lng)
            for city_id, (lat, lng, _) in city_data.items()
        ],
    )
    facts_df = make_df(
        spark,
        FACTS,
        [
            make_fact(city_id, city_id, 1, score)
            for city_id, (*_, score) in city_data.items()
        ],
    )
    assert ordered(
        find_nearest_safe_cities(cities_df, facts_df).drop(
            "forecast_date", "risk_score"
        )
    ) == [
        (1, 2, 20, 22_239),
        (4, 5, 5, 22_239),
        (6, 7, 7, 0),
        (9, None, None, None),
    ]
