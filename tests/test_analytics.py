"""Tests for dashboard, alert and audit queries on small edge-case tables."""

import random

import pytest

from stormledger.operators import episodes
from stormledger.queries import (
    alerts,
    alerts_sql,
    examples,
)
from stormledger.schemas import FACTS
from stormledger.session import DATABASE_URL
from stormledger.sources.database import Database
from tests.building import (
    city,
    day,
    make_fact,
    make_df,
    make_location,
    region,
    make_star_schema,
    write_tables,
)
from tests.comparing import ordered, run_sql

NAMES = [
    "A",
    "a",
    "A ",
    "É",
    "E\N{COMBINING ACUTE ACCENT}",
    "",
    "All Regions",
    'q"\\,',
    "x" * 101,
    "😀",
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Write tables with name collisions within and across regions, orphan keys, duplicates, nulls and boundary scores."""
    rng = random.Random(8)
    regions = [
        region(1, examples.SAMPLE_REGION),
        region(2, "All Regions"),
        region(3, "É"),
        region(5, "Empty"),
    ]
    coords = [-0.1, 0.0, 0.1, 0.25, 3.9, 4.0, 95.0]
    cities = [
        city(
            n,
            rng.choice(NAMES),
            rng.randint(1, 4),
            rng.choice(coords),
            rng.choice(coords),
        )
        for n in range(25)
    ]
    cities += [
        city(n, f"only {n}", rng.randint(1, 3), rng.choice(coords), rng.choice(coords))
        for n in range(25, 35)
    ]
    facts = [
        make_fact(
            fact_id,
            rng.choice([3, rng.randint(0, 37), rng.randint(0, 37)]),
            rng.randint(-12, 14),
            rng.choice(
                [None, -1.0, 0.0, 19.99, 20.0, 20.01, 33.35, 50.0, 50.01, 100.0, 250.0]
            ),
            temperature_2m_max=rng.choice([None, -3.0, 41.0]),
            temperature_2m_min=rng.choice([None, -99.0, 4.5]),
            precipitation_sum=rng.choice([None, 0.0, 0.1, 1 / 3]),
            wind_speed_10m_max=rng.choice([None, 12.5]),
            temp_category=rng.choice([None, "Hot", "hot", "Unknown"]),
            rain_category=rng.choice([None, "Dry"]),
        )
        for fact_id in range(900)
    ]
    city_names = [*NAMES, None, "only 30"]
    populations = [None, 7, 100]
    locations = [
        make_location(
            n,
            rng.choice(city_names),
            rng.choice([*coords, None]),
            population=rng.choice(populations),
        )
        for n in range(30)
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("awkward"),
        admin_regions=[*regions, region(6, "Unscored")],
        cities=[*cities, city(40, "Silent", 6)],
        weather_details=[*facts, make_fact(1_000, 40, 1)],
        locations=locations,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "data_dir"])
def test_approx_percentiles_are_observed_scores_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact = {
        (name, month): scores
        for name, month, scores in run_sql(alerts_sql.SORTED_MONTHLY_SCORES, data_dir)[
            1
        ]
    }
    estimates = {
        row[:2]: row
        for row in alerts.approx_risk_percentiles(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, scores in exact.items():
        assert estimates[key].score_count == len(scores)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[key][3:]):
            ranks = [rank for rank, score in enumerate(scores, 1) if score == estimate]
            assert (
                min(abs(rank - quantile * len(scores)) for rank in ranks)
                <= 0.002 * len(scores) + 1
            )


@pytest.mark.parametrize("folder", ["awkward_dir", "data_dir"])
def test_approx_alerted_cities_is_within_tolerance_of_exact_count(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact = ordered(run_sql(alerts_sql.EXACT_ALERTED_CITIES, data_dir)[1])
    estimates = ordered(alerts.approx_alerted_cities(spark, data_dir))
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimates, exact):
        assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


@pytest.fixture(scope="module")
def small(spark):
    cities = [city(1, "A"), city(2, "B"), city(3, "C", 2)]
    facts = [
        make_fact(1, 1, 1, 10),
        make_fact(2, 1, 2, 25),
        make_fact(3, 1, 3, 35),
        make_fact(4, 2, 2, 30),
    ]
    facts.append(make_fact(5, 3, 3, 40.25, precipitation_sum=3.0))
    return make_star_schema(
        spark, [region(1, "North"), region(2, "South")], cities, facts
    )


def test_missing_score_ends_episode_but_not_safe_day_search(spark):
    scores = [(1, 30), (2, 40), (2, 5), (3, 40), (4, None), (5, 21), (7, 20), (8, 25)]
    facts_df = make_df(
        spark,
        FACTS,
        [make_fact(i, 1, day_num, score) for i, (day_num, score) in enumerate(scores)],
    )
    assert ordered(episodes.find_alert_episodes(facts_df)) == [
        (1, day(1), day(3), 3, day(2), 40),
        (1, day(5), day(5), 1, day(5), 21),
        (1, day(8), day(8), 1, day(8), 25),
    ]
    delays_df = episodes.find_next_safe_days(facts_df).select(
        "forecast_date", "delay_days"
    )
    assert ordered(delays_df) == [
        (day(1), 6),
        (day(2), 5),
        (day(3), 4),
        (day(5), 2),
        (day(8), None),
    ]
