"""The serving view behind all dashboard queries: facts joined to the city and region dimensions.

The city table grows with the data, so it is broadcast only while it is small enough. Where possible,
queries pre-aggregate by ``city_id`` before the join. This avoids shuffling the fact rows and prevents
join skew from cities with many facts.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.schemas import CATEGORIES, StarSchema
from stormledger.session import materialize_to_parquet

ALL_REGIONS = "All Regions"

# Maximum number of city ids collected to the driver for predicate pushdown into the fact scan.
MAX_PUSHED_IDS = 200

SERVING_COLUMNS = (
    "fact_id",
    "city",
    "region",
    "lat",
    "lng",
    "forecast_date",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
    *CATEGORIES,
    "risk_score",
)


@dataclass(frozen=True)
class Serving:
    """The region, city and fact tables of the serving view, joined only when a query requires it."""

    regions: DataFrame
    cities: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, star: StarSchema) -> "Serving":
        """Build the serving view from a star schema, including unscored facts."""
        return cls(
            star.regions.withColumnsRenamed({"id": "admin_id", "name": "region"}),
            star.cities.withColumnsRenamed({"id": "city_id", "name": "city"}),
            star.facts.withColumnRenamed("id", "fact_id"),
        )

    def filtered(self, region: str | None = None, min_risk: float = 0) -> "Serving":
        """Apply the dashboard's minimum score and optional region filters. Null scores are always excluded."""
        if not 0 <= min_risk <= 100:
            raise ValueError(f"min_risk must lie between 0 and 100, not {min_risk}")
        filtered_view = self.where_fact(F.col("risk_score") >= min_risk)
        if region is None:
            return filtered_view
        regions_df = self.regions.filter(F.col("region") == region)
        return replace(
            filtered_view,
            regions=regions_df,
            cities=self.cities.join(regions_df, "admin_id", "left_semi"),
        )

    def where_city(self, condition: Column) -> "Serving":
        """Filter the view by a condition on the city dimension."""
        return replace(self, cities=self.cities.filter(condition))

    def of_city(self, name: str | None) -> "Serving":
        """Filter by city name, pushing its ids down to the fact scan if there are fewer than ``MAX_PUSHED_IDS``."""
        city_view = self.where_city(F.col("city") == name)
        city_ids = city_view.first_city_ids()
        return (
            city_view
            if len(city_ids) == MAX_PUSHED_IDS
            else city_view.where_fact(F.col("city_id").isin(city_ids))
        )

    def first_city_ids(self) -> list[int]:
        """Collect up to ``MAX_PUSHED_IDS`` city ids, ordered by city name."""
        return [
            row.city_id
            for row in self.cities.orderBy("city")
            .select("city_id")
            .take(MAX_PUSHED_IDS)
        ]

    def where_fact(self, condition: Column) -> "Serving":
        """Filter the view by a condition on the fact table."""
        return replace(self, facts=self.facts.filter(condition))

    def with_name_details(self, details_df: DataFrame) -> "Serving":
        """Enrich the city dimension from a lookup table with at most one row per ``city`` name.

        Spark overestimates the size of this join so much that it would broadcast the facts instead.
        Materializing the result gives the optimizer its actual size.
        """
        return replace(
            self,
            cities=materialize_to_parquet(
                self.cities.join(details_df, "city", "left"), "detailed-cities"
            ),
        )

    def with_place(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the city and region dimensions to a DataFrame with a ``city_id`` column.

        The dimensions are joined one at a time because Spark has size statistics for each, but not for their join.
        """
        return df.join(self.cities, "city_id", how).join(self.regions, "admin_id", how)

    def rows(self) -> DataFrame:
        """Return one row per fact, with its city's name, region and coordinates."""
        return self.with_place(self.facts).selectExpr(*SERVING_COLUMNS)

    def per_city_id(self, *keys: Column | str, **measures: Column) -> DataFrame:
        """Aggregate facts by ``city_id`` and ``keys``, including a ``row_count``, then join the dimensions."""
        aggregates = [measure.alias(name) for name, measure in measures.items()]
        return self.with_place(
            self.facts.groupBy("city_id", *keys).agg(
                F.count("*").alias("row_count"), *aggregates
            )
        )
