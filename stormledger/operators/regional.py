"""Hazard, alert and exposure metrics per region. All operators use partial aggregation before shuffling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.dates import explode_periods, period_start
from stormledger.functions.hazards import is_alert, risk_band
from stormledger.functions.numbers import total
from stormledger.operators.ordering import build_lookup_table
from stormledger.operators.serving import Serving
from stormledger.schemas import CATEGORIES, StarSchema

_HAZARD_COLUMNS = {
    "temperature": "temp_category",
    "rain": "rain_category",
    "wind": "wind_category",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_hazard_days(serving: Serving) -> DataFrame:
    """Count city-days per region, month, hazard and category, with each category's share of the monthly total."""
    month = period_start("forecast_date", "month").alias("month_start")
    combination_counts = serving.rows().groupBy("region", month, *CATEGORIES).count()
    category_cols = [
        F.coalesce(column, F.lit("Unknown")).alias(hazard)
        for hazard, column in _HAZARD_COLUMNS.items()
    ]
    category_counts = (
        combination_counts.unpivot(
            ["region", "month_start", "count"], category_cols, "hazard", "category"
        )
        .groupBy("region", "month_start", "hazard", "category")
        .agg(F.sum("count").alias("city_days"))
    )
    monthly_total = F.sum("city_days").over(
        Window.partitionBy("region", "month_start", "hazard")
    )
    return category_counts.withColumn("share", F.col("city_days") / monthly_total)


def get_alert_status(star: StarSchema) -> DataFrame:
    """Return an alert flag and fact counts per risk band for every region, including regions without facts."""
    band = F.coalesce(risk_band(), F.lit("unscored"))
    counts = {
        f"{name}_days": F.count_if(band == name)
        for name in ("low", "moderate", "extreme", "unscored")
    }
    city_counts = Serving.of(star).per_city_id(**counts).select("region", *counts)
    all_regions = city_counts.unionByName(
        star.regions.selectExpr("name AS region"), allowMissingColumns=True
    )
    has_alerts = total(F.col("moderate_days") + F.col("extreme_days")) > 0
    return all_regions.groupBy("region").agg(
        has_alerts.alias("has_alerts"),
        *(total(F.col(name)).alias(name) for name in counts),
    )


def compute_exposed_population(serving: Serving, locations: DataFrame) -> DataFrame:
    """Compute total and alerted city counts and population per region and date.

    Population comes from the first entry for each city name in ``locations``.
    """
    population_lookup = build_lookup_table(
        locations.select("city", "line_no", "population"), ["city"], "line_no"
    )
    city_days = (
        serving.with_name_details(population_lookup)
        .with_place(serving.facts)
        .groupBy("region", "forecast_date", "city", "population")
        .agg(F.bool_or(is_alert()).alias("alerted"))
    )
    return city_days.groupBy("region", "forecast_date").agg(
        F.count("*").alias("city_count"),
        F.count_if("alerted").alias("alerted_cities"),
        F.count_if(F.isnull("population")).alias("unknown_cities"),
        total(F.col("population")).alias("population"),
        total(F.when(F.col("alerted"), F.col("population"))).alias(
            "alerted_population"
        ),
    )


def score_percentiles(serving: Serving, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 scores per region and month, with a relative rank error of at most 1/accuracy."""
    summary = (
        serving.where_fact(F.isnotnull("risk_score"))
        .rows()
        .groupBy("region", period_start("forecast_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("score_count"),
            F.percentile_approx(
                "risk_score", list(_QUANTILES.values()), accuracy
            ).alias("scores"),
        )
    )
    return summary.withColumns(
        {name: F.col("scores")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("scores")


def daily_alert_sketches(serving: Serving, log2_buckets: int = 14) -> DataFrame:
    """Compute the alert count and a mergeable HyperLogLog sketch of alerted city names per region and day.

    At the default size a sketch takes 16 KB at most and has a standard error of 0.8%. Names are hashed
    first because the sketch ignores empty strings.
    """
    return (
        serving.where_fact(is_alert())
        .rows()
        .groupBy("region", "forecast_date")
        .agg(
            F.count("*").alias("alert_count"),
            F.hll_sketch_agg(F.xxhash64("city"), log2_buckets).alias("cities"),
        )
    )


def alerted_cities(
    sketches: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Roll up daily sketches into alert counts and estimated distinct alerted cities per region and period."""
    return (
        sketches.select("*", explode_periods("forecast_date", periods))
        .groupBy("region", "period", "period_start")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("alerted_cities"),
        )
    )
