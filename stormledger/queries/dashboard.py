"""Dashboard queries: KPIs, listings, maps, trends and rankings.

``region`` is an exact region name, or None for all regions. ``min_risk`` is the minimum risk score, from 0 to
100; forecasts with a null score are always excluded. Both filters apply before aggregation.
"""

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import dashboard, maps, rankings, trends
from stormledger.operators.serving import Serving
from stormledger.sources.tables import read_star, read_table


def _read_filtered_serving(
    spark: SparkSession, data_dir: str, region: str | None, min_risk: float
) -> Serving:
    return Serving.of(read_star(spark, data_dir)).filtered(region, min_risk)


def filtered_records(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Return the stored forecasts that match the filters, numbered in date order."""
    return dashboard.records(_read_filtered_serving(spark, data_dir, region, min_risk))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Return the city count and maximum risk, temperature and daily rainfall, with formatted display text."""
    return dashboard.kpis(_read_filtered_serving(spark, data_dir, region, min_risk))


def kpis_for_every_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for every combination of region and minimum-risk filter values."""
    return dashboard.kpi_grid(Serving.of(read_star(spark, data_dir)))


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Return sorted options for the region and city pickers. The filters apply only to the city options."""
    serving = Serving.of(read_star(spark, data_dir))
    return dashboard.filter_options(serving, serving.filtered(region, min_risk))


def ranked_alerts(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Rank forecasts scoring above 20 by descending risk, with their hazard categories and severity band."""
    return dashboard.alerts(_read_filtered_serving(spark, data_dir, region, min_risk))


def map_points(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Count forecasts and distinct cities per coordinate pair."""
    return maps.aggregate_points(
        _read_filtered_serving(spark, data_dir, region, min_risk)
    )


def risk_map_tiles(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Aggregate daily risk by map tile at three zoom levels, for maps with too many cities to plot as points."""
    return maps.aggregate_tiles(
        _read_filtered_serving(spark, data_dir, region, min_risk)
    )


def city_trend(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    region: str | None = None,
    min_risk: float = 0,
    factor: str | None = None,
) -> DataFrame:
    """Return one city's daily time series in long format, defaulting to the first city by name and all factors.

    ``factor`` may be 'temperature', 'precipitation', 'wind' or 'risk'.
    """
    return trends.city_series(
        _read_filtered_serving(spark, data_dir, region, min_risk), city, factor
    )


def trend_by_period(
    spark: SparkSession, data_dir: str, region: str | None = None, min_risk: float = 0
) -> DataFrame:
    """Aggregate each city's weather metrics and mean risk by day and by week."""
    return trends.period_summaries(
        _read_filtered_serving(spark, data_dir, region, min_risk)
    )


def top_hottest_cities(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    region: str | None = None,
    min_risk: float = 0,
) -> DataFrame:
    """Return the top ``k`` cities by highest daily maximum temperature."""
    return rankings.top_cities(
        _read_filtered_serving(spark, data_dir, region, min_risk), "hottest", k
    )


def top_rainiest_cities(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    region: str | None = None,
    min_risk: float = 0,
) -> DataFrame:
    """Return the top ``k`` cities by total rainfall."""
    return rankings.top_cities(
        _read_filtered_serving(spark, data_dir, region, min_risk), "rainiest", k
    )


def top_risk_cities(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    region: str | None = None,
    min_risk: float = 0,
) -> DataFrame:
    """The cities with the highest average risk score."""
    return rankings.top_cities(
        _read_filtered_serving(spark, data_dir, region, min_risk), "riskiest", k
    )


def top_cities_per_region(
    spark: SparkSession, data_dir: str, k: int = 5, min_risk: float = 0
) -> DataFrame:
    """Return the top ``k`` hottest, rainiest and riskiest cities in each region."""
    return rankings.top_cities_by_region(
        _read_filtered_serving(spark, data_dir, None, min_risk), k
    )


def top_risk_dates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` dates by maximum risk score across all cities."""
    return rankings.top_dates(read_table(spark, data_dir, "weather_details"), k)


def peak_risk_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast date with the highest risk score for each city."""
    return rankings.peak_dates(Serving.of(read_star(spark, data_dir)))
