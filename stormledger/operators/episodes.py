"""Find each city's episodes of consecutive alert days, and the next safe day after each alert.

Facts are first aggregated to one score per city id and day, so window partitions are bounded by the
number of calendar days, regardless of duplicate city-days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.hazards import is_alert
from stormledger.schemas import FACT_KEY


def get_daily_max_scores(facts: DataFrame) -> DataFrame:
    """Return the maximum score per city id and day, excluding unscored facts."""
    return (
        facts.filter(F.isnotnull("risk_score"))
        .groupBy(*FACT_KEY)
        .agg(F.max("risk_score").alias("risk_score"))
    )


def find_alert_episodes(facts: DataFrame) -> DataFrame:
    """Return each maximal sequence of consecutive alert days per city, with its length and earliest peak."""
    epoch_day = F.unix_date("forecast_date")
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    episode_key = epoch_day - F.row_number().over(
        Window.partitionBy("city_id").orderBy("forecast_date")
    )
    return (
        get_daily_max_scores(facts.filter(is_alert()))
        .withColumn("episode", episode_key)
        .groupBy("city_id", "episode")
        .agg(
            F.min("forecast_date").alias("start_date"),
            F.max("forecast_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max_by("forecast_date", F.struct("risk_score", -epoch_day)).alias(
                "peak_date"
            ),
            F.max("risk_score").alias("peak_score"),
        )
        .drop("episode")
    )


def find_next_safe_days(facts: DataFrame) -> DataFrame:
    """Return each alert day with the city's next scored non-alert day, or null if there is none."""
    date_desc_window = Window.partitionBy("city_id").orderBy(F.desc("forecast_date"))
    lookahead_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_safe_cols = {
        name: F.last(F.when(~is_alert(), F.col(source)), True).over(lookahead_window)
        for name, source in {
            "next_safe_date": "forecast_date",
            "safe_score": "risk_score",
        }.items()
    }
    alert_days = (
        get_daily_max_scores(facts).withColumns(next_safe_cols).filter(is_alert())
    )
    return alert_days.withColumn(
        "delay_days", F.datediff("next_safe_date", "forecast_date")
    )
