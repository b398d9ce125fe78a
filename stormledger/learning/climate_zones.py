"""Cluster cities into climate zones using k-means on mean temperature, rain and wind."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.session import checkpoint_reliably

PROFILE_FEATURES = {
    "mean_temperature": "temperature_2m_max",
    "mean_rain": "precipitation_sum",
    "mean_wind": "wind_speed_10m_max",
}

# Round means to this precision so that floating-point summation order cannot make equal profiles differ.
_DECIMALS = 9


def build_city_profiles(facts_df: DataFrame) -> DataFrame:
    """Average the three profile metrics per ``city_id``, skipping rows where any of them is missing."""
    complete_df = facts_df.dropna(subset=list(PROFILE_FEATURES.values()))
    return complete_df.groupBy("city_id").agg(
        *(F.avg(metric).alias(name) for name, metric in PROFILE_FEATURES.items())
    )


def assign_zones(
    profiles_df: DataFrame, num_zones: int = 8, max_misassigned_ratio: float = 0.01
) -> DataFrame:
    """Add a zero-based ``zone`` by clustering standardised profiles on Euclidean distance.

    Spark ML's k-means can leave a cluster empty or stop early, so its result is checked and refined
    until as many zones as possible are populated and at most ``max_misassigned_ratio`` of the cities are
    closer to another zone's centroid than to their own.
    """
    points_df = _standardise_profiles(checkpoint_reliably(profiles_df))
    if points_df is None:
        return profiles_df.withColumn("zone", F.lit(0))
    features_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=num_zones, maxIter=100, tol=0.01, seed=0).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    while True:
        assigned_df = points_df.withColumn(
            "nearest", _find_nearest_centroid(centroids)
        ).select("*", "nearest.*")
        zone_stats = sorted(_summarise_zones(assigned_df).collect())
        split_candidates = [row.farthest for row in zone_stats if row.divisible]
        if len(zone_stats) < num_zones and split_candidates:
            centroids = [
                *(centroids[row.zone] for row in zone_stats),
                max(split_candidates).point,
            ]
            continue
        centroids = [row.centre for row in zone_stats]
        misassigned_ratio = assigned_df.agg(
            F.avg(
                (_find_nearest_centroid(centroids)["zone"] != F.col("zone")).cast("int")
            )
        ).first()[0]
        if misassigned_ratio <= max_misassigned_ratio:
            return assigned_df.select(*profiles_df.columns, "zone")


def zone_centres(assigned_df: DataFrame) -> DataFrame:
    """Return the city count and mean profile of each zone, in the original metric units."""
    return assigned_df.groupBy("zone").agg(
        F.count("*").alias("cities"),
        *(F.avg(name).alias(name) for name in PROFILE_FEATURES),
    )


def _standardise_profiles(profiles_df: DataFrame) -> DataFrame | None:
    """Add a ``point`` column with each profile's z-scores. Return None if there are no profiles."""
    features = [F.round(name, _DECIMALS) for name in PROFILE_FEATURES]
    stats = profiles_df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if stats[0][0] is None:
        return None
    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return profiles_df.withColumn("point", F.array(*z_scores))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared ``distance`` and the ``zone`` of the centroid nearest to ``point``."""
    candidates = []
    for zone, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(
            F.expr(f"named_struct('distance', {distance_sql}, 'zone', {zone})")
        )
    return F.array_min(F.array(*candidates))


def _summarise_zones(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.groupBy("zone").agg(
        F.array(
            *(F.avg(F.col("point")[axis]) for axis in range(len(PROFILE_FEATURES)))
        ).alias("centre"),
        F.max(F.struct("distance", "point")).alias("farthest"),
        (F.min("point") != F.max("point")).alias("divisible"),
    )
