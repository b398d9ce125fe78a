"""Storm system detection: clustering of extreme-risk forecasts that are adjacent in space and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.hazards import EXTREME_SCORE
from stormledger.operators.components import BLOCK_SIDE, grid_connected_components
from stormledger.session import checkpoint_reliably

_CELL_DAY_KEY = ["day", "row", "col"]


def detect_storm_systems(
    cities_df: DataFrame,
    facts_df: DataFrame,
    score_threshold: float = EXTREME_SCORE,
    cells_per_degree: int = 4,
    block_side: int = BLOCK_SIDE,
) -> DataFrame:
    """Return one row per connected component of extreme-risk grid cell-days, identified by its first cell-day."""
    city_cells_df = cities_df.select(
        F.col("id").alias("city_id"),
        F.floor(F.col("lat") * cells_per_degree).alias("row"),
        F.floor(F.col("lng") * cells_per_degree).alias("col"),
    )
    grouped_extremes = facts_df.filter(F.col("risk_score") > score_threshold).groupBy(
        "city_id", F.unix_date("forecast_date").alias("day")
    )
    extremes_df = checkpoint_reliably(
        grouped_extremes.agg(F.max("risk_score").alias("risk_score")).join(
            city_cells_df, "city_id"
        )
    )
    nodes_df = checkpoint_reliably(
        extremes_df.select(*_CELL_DAY_KEY)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    components_df = nodes_df.join(
        grid_connected_components(nodes_df, _CELL_DAY_KEY, block_side), "node"
    )

    systems_df = (
        extremes_df.join(components_df, _CELL_DAY_KEY)
        .groupBy("component")
        .agg(
            F.min(F.struct(*_CELL_DAY_KEY)).alias("seed"),
            F.date_from_unix_date(F.max("day")).alias("last_date"),
            F.count_distinct("node").alias("cell_days"),
            F.count_distinct("city_id").alias("city_count"),
            F.max("risk_score").alias("peak_score"),
        )
    )
    return systems_df.select(
        F.date_from_unix_date("seed.day").alias("first_date"),
        F.col("seed.row").alias("seed_row"),
        F.col("seed.col").alias("seed_col"),
        "last_date",
        "cell_days",
        "city_count",
        "peak_score",
    )
