"""Aggregations for map rendering: points for a few cities, tiles for many."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.hazards import is_alert
from stormledger.operators.ordering import build_lookup_table
from stormledger.operators.serving import Serving

# The width of a tile in degrees at zoom 0, 1 and 2.
TILE_DEGREES = (4.0, 1.0, 0.25)


def aggregate_points(serving: Serving) -> DataFrame:
    """Count rows (``marks``) and distinct city names per coordinate pair."""
    agg_exprs = [
        F.sum("row_count").alias("marks"),
        F.count_distinct("city").alias("city_count"),
    ]
    return serving.per_city_id().groupBy("lat", "lng").agg(*agg_exprs)


def aggregate_tiles(
    serving: Serving, tile_degrees: Sequence[float] = TILE_DEGREES
) -> DataFrame:
    """Compute city and alert counts and the maximum and mean score per zoom level, tile and date.

    After facts are aggregated per city id and day, each row is a distinct city unless its name has several ids.
    Only those few names reach the final shuffle; all other rows are partially aggregated by tile first.
    """
    id_counts = build_lookup_table(
        serving.cities.select("city"), ["city"], ids=F.count("*")
    )
    city_days = serving.with_name_details(
        id_counts.filter(F.col("ids") > 1)
    ).per_city_id(
        "forecast_date",
        alerts=F.count_if(is_alert()),
        max_risk=F.max("risk_score"),
        total_risk=F.sum("risk_score"),
        scores=F.count("risk_score"),
    )
    duplicate_name = F.when(F.isnotnull("ids"), F.col("city"))
    return (
        city_days.select(
            "*", F.posexplode(F.lit(list(tile_degrees))).alias("zoom", "width")
        )
        .groupBy(
            "zoom",
            F.floor(F.col("lat") / F.col("width")).alias("tile_row"),
            F.floor(F.col("lng") / F.col("width")).alias("tile_col"),
            "forecast_date",
        )
        .agg(
            (F.count_if(F.isnull("ids")) + F.count_distinct(duplicate_name)).alias(
                "city_count"
            ),
            F.sum("alerts").alias("alert_count"),
            F.max("max_risk").alias("max_risk"),
            F.try_divide(F.sum("total_risk"), F.sum("scores")).alias("mean_risk"),
        )
    )
