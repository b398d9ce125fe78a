import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F
from stormledger.learning import climate_zones, code_repair
from stormledger.learning.alert_odds import AlertOdds
from stormledger.learning.temperature_bias import TemperatureBias
from stormledger.operators.scoring import with_risk_score
from stormledger.queries import models
from stormledger.queries.revisions_sql import FORECAST_PAIRS
from stormledger.schemas import FACTS, SILVER
from stormledger.session import create_small_df
from stormledger.sources.tables import read_table, table_path
from tests.building import make_fact, forecast, make_df
from tests.comparing import ordered, run_sql

CUTOFF = "(SELECT max(run_date) - 7 FROM silver_forecasts)"
PAST_PAIRS = f"({FORECAST_PAIRS}) WHERE settled.run_date <= {CUTOFF}"
RECENT_KEYS = f"""
    SELECT city, forecast_date, run_date FROM silver_forecasts WHERE run_date > {CUTOFF} AND forecast_date > run_date
"""


def mean_square(errors):
    return np.mean(np.square(list(errors)))


def test_temperature_correction_beats_lead_time_bias_baseline(spark, data_dir):
    rows = models.learn_temperature_correction(spark, data_dir).collect()
    assert ordered(row[:3] for row in rows) == ordered(
        run_sql(RECENT_KEYS, data_dir)[1]
    )
    error_sql = "early.temperature_2m_max - settled.temperature_2m_max"
    bias_by_lead = dict(
        run_sql(
            f"SELECT lead_days, avg({error_sql}) FROM {PAST_PAIRS} GROUP BY 1", data_dir
        )[1]
    )
    labeled = [row for row in rows if row.settled_value is not None]
    baseline_mse = mean_square(
        row.raw_value - bias_by_lead.get(row.lead_days, 0) - row.settled_value
        for row in labeled
    )
    assert len(labeled) > 1_000
    assert (
        mean_square(row.corrected_value - row.settled_value for row in labeled)
        < 0.9 * baseline_mse
    )


def test_alert_probabilities_beat_conditional_alert_rate_baseline(spark, data_dir):
    rows = models.learn_alert_probability(spark, data_dir).collect()
    assert ordered(row[:3] for row in rows) == ordered(
        run_sql(RECENT_KEYS, data_dir)[1]
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    alert_rates_sql = f"SELECT early.risk_score > 20, avg((settled.risk_score > 20)::INT) FROM {PAST_PAIRS} GROUP BY 1"
    alert_rates = dict(run_sql(alert_rates_sql, data_dir)[1])
    labeled = [row for row in rows if row.settled_alert is not None]
    baseline_brier = mean_square(
        alert_rates[row.risk_score > 20] - row.settled_alert for row in labeled
    )
    assert (
        mean_square(row.probability - row.settled_alert for row in labeled)
        < 0.9 * baseline_brier
    )


@pytest.mark.parametrize(
    "query", [models.learn_temperature_correction, models.learn_alert_probability]
)
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, query
):
    ((cutoff,),) = run_sql(f"SELECT {CUTOFF}", data_dir)[1]
    is_holdout_label = (F.col("run_date") > cutoff) & (
        F.col("run_date") == F.col("forecast_date")
    )
    perturbed_temperature = F.when(is_holdout_label, 59.0).otherwise(
        F.col("temperature_2m_max")
    )
    silver = read_table(spark, data_dir, "silver_forecasts").withColumn(
        "temperature_2m_max", perturbed_temperature
    )
    silver.write.parquet(table_path(str(tmp_path), "silver_forecasts"))
    original, perturbed = (
        [row[-1] for row in ordered(query(spark, input_dir))]
        for input_dir in (data_dir, str(tmp_path))
    )
    assert perturbed == pytest.approx(original, abs=1e-9)


def test_city_bias_shrinks_toward_zero_on_random_noise(spark):
    rng = random.Random(2)
    keys = [
        (f"city {n}", forecast_day, run)
        for n in range(300)
        for forecast_day in range(2, 8)
        for run in (forecast_day - 1, forecast_day)
    ]
    silver_rows = [
        forecast(seq, *key, temperature_2m_max=rng.gauss(20, 2))
        for seq, key in enumerate(keys)
    ]
    model = TemperatureBias.fit(make_df(spark, SILVER, silver_rows))
    sampling_variance = 2 * 2**2 / 6
    assert (
        mean_square(row.city_bias for row in model.by_city.collect())
        < 0.05 * sampling_variance
    )


def test_empty_training_data_gives_neutral_predictions(spark, tmp_path):
    empty_df = make_df(spark, SILVER, [])
    silver = make_df(spark, SILVER, [forecast(1, "A", 3, score=30)])
    assert TemperatureBias.fit(empty_df).correct(silver).first().corrected_value == 21.5
    AlertOdds.fit(with_risk_score(empty_df)).save(spark, str(tmp_path))
    assert (
        AlertOdds.load(spark, str(tmp_path))
        .predict(with_risk_score(silver))
        .first()
        .probability
        == 0.5
    )
    facts = make_df(spark, FACTS, [make_fact(1, 1, 1, weather_code=32)])
    assert (
        code_repair.predict(code_repair.fit(facts), facts).first().predicted_code
        is None
    )


def test_reloaded_decision_tree_handles_null_features_and_single_class(spark, tmp_path):
    facts = make_df(
        spark,
        FACTS,
        [make_fact(1, 1, 1, weather_code=95), make_fact(2, 1, 2, weather_code=None)],
    )
    code_repair.fit(facts).save(f"{tmp_path}/tree")
    model = DecisionTreeClassificationModel.load(f"{tmp_path}/tree")
    assert ordered(
        code_repair.predict(model, facts).select("id", "predicted_code")
    ) == [(1, 95), (2, 95)]


def assert_valid_clusters(rows):
    profiles = np.array([row[1:4] for row in rows])
    zones = np.array([row.zone for row in rows])
    num_distinct = len(np.unique(profiles, axis=0))
    assert set(zones) <= set(range(8)) and len(set(zones)) == min(8, num_distinct)
    assert (
        len({(*profile, zone) for profile, zone in zip(profiles, zones)})
        == num_distinct
    )
    scaled = (profiles - profiles.mean(0)) / np.where(
        profiles.std(0) > 1e-12, profiles.std(0), np.inf
    )
    labels = np.unique(zones)
    distances = np.array(
        [np.square(scaled - scaled[zones == zone].mean(0)).sum(1) for zone in labels]
    )
    assert np.mean(labels[distances.argmin(0)] == zones) >= 0.98


def test_sample_cities_are_assigned_to_nearest_centroid(spark, data_dir):
    rows = models.cluster_city_climates(spark, data_dir).orderBy("city_id").collect()
    assert_valid_clusters(rows)
    means_sql = """
        SELECT city_id, avg(temperature_2m_max), avg(precipitation_sum), avg(wind_speed_10m_max) FROM weather_details
        WHERE temperature_2m_max + precipitation_sum + wind_speed_10m_max IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    np.testing.assert_allclose(
        [row[:4] for row in rows], run_sql(means_sql, data_dir)[1], rtol=1e-12
    )


@pytest.mark.parametrize(
    "profiles",
    [
        [(0.1, 0.1, 0.1)] * 3,
        [(n % 3, 0.1, 0) for n in range(30)],
        [(0, 0, 0)] * 500 + [(n / 1000, 0, 0) for n in range(1, 7)] + [(1e6, 0, 0)],
        [(n % 20, n // 20, 0) for n in range(400)] + [(1e7, 1e7, 0)],
    ],
    ids=["one profile", "three profiles", "just eight", "dwarfed by an outlier"],
)
def test_assign_zones_handles_duplicate_profiles_and_outliers(spark, profiles):
    schema = "city_id long, mean_temperature double, mean_rain double, mean_wind double"
    df = create_small_df(
        spark, [(city_id, *profile) for city_id, profile in enumerate(profiles)], schema
    )
    assert_valid_clusters(climate_zones.assign_zones(df).collect())
