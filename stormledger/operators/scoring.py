"""Hazard categories and risk scores for cleaned forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.control import first_matching_label
from stormledger.functions.hazards import STANDARD_RISK, RiskModel, category, is_alert
from stormledger.functions.numbers import round_half_even
from stormledger.schemas import CATEGORIES


def with_risk_score(
    df: DataFrame, model: RiskModel = STANDARD_RISK, output_col: str = "risk_score"
) -> DataFrame:
    """Add a risk score from 0 to 100, rounded to two decimal places."""
    return df.withColumn(output_col, model.unrounded_score()).withColumn(
        output_col, round_half_even(F.col(output_col), 2)
    )


def with_hazards(df: DataFrame, model: RiskModel = STANDARD_RISK) -> DataFrame:
    """Add the temperature, rain and wind categories and the risk score."""
    return with_risk_score(
        df.withColumns({name: category(name) for name in CATEGORIES}), model
    )


def to_gold(
    silver_df: DataFrame,
    scored_at: datetime | None = None,
    model: RiskModel = STANDARD_RISK,
) -> DataFrame:
    """Score Silver rows and add a shared wall-clock timestamp, which defaults to the current time."""
    timestamp = (scored_at or datetime.now()).isoformat(sep=" ")
    return with_hazards(silver_df, model).withColumn(
        "extracted_at", F.lit(timestamp).cast("timestamp_ntz")
    )


def explain_risk(df: DataFrame, model: RiskModel = STANDARD_RISK) -> DataFrame:
    """Add each hazard's unweighted severity and the name of the hazard that contributes most to the score."""
    severities = model.parts()
    return df.withColumns(
        {
            "rain_risk": severities["rain"],
            "wind_risk": severities["wind"],
            "temp_risk": severities["temperature"],
            "main_hazard": model.main_hazard(),
        }
    )


def rescore(facts_df: DataFrame, model: RiskModel) -> DataFrame:
    """Rescore stored facts with another model and label each alert change as 'same', 'raised' or 'cleared'."""
    old_alert, new_alert = (
        is_alert(score_col).eqNullSafe(True)
        for score_col in ("risk_score", "new_score")
    )
    alert_change = first_matching_label(
        {"same": old_alert == new_alert, "raised": new_alert}
    ).otherwise("cleared")
    return with_risk_score(facts_df, model, "new_score").select(
        "id",
        "city_id",
        "forecast_date",
        F.col("risk_score").alias("old_score"),
        "new_score",
        alert_change.alias("alert_change"),
    )
