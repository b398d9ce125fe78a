"""Find delivery diversions: for each city under alert, the nearest city that is safe on the same day.

Space is partitioned into cubic tiles. An alert is assigned to its own tile, and a safe city is replicated to every
tile in range (at most eight). Shuffle size is therefore linear in the number of city-days, regardless of city density.
Each tile and day is then searched independently, and exact distances are computed only for candidate pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.globe import EARTH_RADIUS_KM, to_cartesian_km
from stormledger.functions.hazards import is_alert
from stormledger.schemas import FACT_KEY
from stormledger.session import register_module_by_value

MAX_DISTANCE_METRES = 100_000

_MIN_TILE_KM = 800
_MAX_PAIRS = 30_000

# Distances that round to the same metre differ by less than this.
_TIE_TOLERANCE_KM = 0.002

_AXES = ["x", "y", "z"]
_DIVERSION_SCHEMA = "city_id long, forecast_date date, risk_score double, safe_city_id long, safe_score double, distance_m int"

register_module_by_value(__name__)


def find_nearest_safe_cities(
    cities: DataFrame, facts: DataFrame, max_metres: int = MAX_DISTANCE_METRES
) -> DataFrame:
    """Return each city's alert days with the nearest safe city within ``max_metres``, or nulls if there is none.

    Each city-day uses the maximum score of its facts, and cities with invalid coordinates are excluded. Distances
    are rounded to whole metres before comparison, and ties are broken by the lowest id.
    """
    valid_cities = cities.filter(
        F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    )
    scores = (
        facts.filter(F.isnotnull("risk_score"))
        .groupBy(*FACT_KEY)
        .agg(F.max("risk_score").alias("risk_score"))
    )
    city_days = scores.join(
        valid_cities.selectExpr("id AS city_id", "lat", "lng"), "city_id"
    ).withColumn("alert", is_alert())
    city_days = city_days.filter(F.col("alert") | F.isnotnull("forecast_date"))

    search_radius_km = max(max_metres, 0) / 1000 + _TIE_TOLERANCE_KM
    tile_km = max(_MIN_TILE_KM, 4 * search_radius_km)
    margin = F.when(F.col("alert"), 0.0).otherwise(search_radius_km)
    for axis, coord in zip(_AXES, to_cartesian_km("lat", "lng")):
        tiles = F.sequence(
            F.floor((coord - margin) / tile_km), F.floor((coord + margin) / tile_km)
        )
        city_days = city_days.withColumn(axis, F.explode(tiles))
    tiled = city_days.withColumn("tile", F.xxhash64(*_AXES)).drop(*_AXES)
    return tiled.groupBy("forecast_date", "tile").applyInArrow(
        lambda tile: _find_tile_diversions(tile, max_metres), _DIVERSION_SCHEMA
    )


def _find_tile_diversions(tile: pa.Table, max_metres: int) -> pa.Table:
    """Find diversions for one tile and day. Safe cities are deduplicated by coordinates, keeping the lowest id."""
    ids, lat, lng, alert_mask = (
        tile[name].to_numpy() for name in ("city_id", "lat", "lng", "alert")
    )
    alert_idx = np.flatnonzero(alert_mask)
    safe_idx = np.flatnonzero(~alert_mask)
    safe_idx = safe_idx[np.argsort(ids[safe_idx])]
    safe_idx = safe_idx[
        np.unique(lat[safe_idx] + 1j * lng[safe_idx], return_index=True)[1]
    ]

    lat, lng = np.radians(lat), np.radians(lng)
    points = EARTH_RADIUS_KM * np.array(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    nearest = np.full(len(ids), -1)
    distance = np.zeros(len(ids), np.int32)
    for src, dst in _find_candidate_pairs(
        points, alert_idx, safe_idx, max_metres / 1000
    ):
        sin_half_dlat = np.sin((lat[src] - lat[dst]) / 2)
        sin_half_dlng = np.sin((lng[src] - lng[dst]) / 2)
        haversine = np.minimum(
            sin_half_dlat**2 + np.cos(lat[src]) * np.cos(lat[dst]) * sin_half_dlng**2, 1
        )
        metres = np.floor(
            2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) * 1000 + 0.5
        )
        ranked = np.lexsort((ids[dst], metres))
        best = ranked[np.unique(src[ranked], return_index=True)[1]]
        best = best[metres[best] <= max_metres]
        nearest[src[best]], distance[src[best]] = dst[best], metres[best]

    unmatched = nearest[alert_idx] < 0
    origins = tile.select([*FACT_KEY, "risk_score"]).take(alert_idx)
    destinations = tile.select(["city_id", "risk_score"]).take(
        pa.array(nearest[alert_idx], mask=unmatched)
    )
    columns = [
        *origins.columns,
        *destinations.columns,
        pa.array(distance[alert_idx], mask=unmatched),
    ]
    return pa.table(
        columns,
        names=[*origins.column_names, "safe_city_id", "safe_score", "distance_m"],
    )


def _find_candidate_pairs(
    points: np.ndarray,
    origins: np.ndarray,
    targets: np.ndarray,
    search_radius_km: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair origins with their nearest targets, including possible ties. An origin's pairs are yielded in one batch.

    The origins' bounding box is bisected until few pairs remain. Using distances from its centre, each box prunes
    the targets that cannot be both within the search radius and the nearest neighbour of a point in the box.
    """
    boxes = [(origins, targets)] if len(origins) and len(targets) else []
    while boxes:
        origins, targets = boxes.pop()
        origin_points = points[:, origins]
        box_min = origin_points.min(axis=1)
        box_max = origin_points.max(axis=1)
        radius = np.linalg.norm(box_max - box_min) / 2
        centre_dists = np.linalg.norm(
            points[:, targets] - (box_min + box_max)[:, None] / 2, axis=0
        )
        targets = targets[
            centre_dists
            <= min(centre_dists.min() + radius, search_radius_km)
            + radius
            + _TIE_TOLERANCE_KM
        ]
        if len(origins) > 1 and len(origins) * len(targets) > _MAX_PAIRS:
            sorted_by_longest_axis = origins[
                np.argsort(origin_points[np.argmax(box_max - box_min)])
            ]
            boxes += [
                (half, targets) for half in np.array_split(sorted_by_longest_axis, 2)
            ]
        elif len(targets):
            sq_dists = sum(
                (axis[origins, None] - axis[targets]) ** 2 for axis in points
            )
            rows, columns = np.nonzero(
                sq_dists
                <= (np.sqrt(sq_dists.min(axis=1, keepdims=True)) + _TIE_TOLERANCE_KM)
                ** 2
            )
            yield origins[rows], targets[columns]
