"""Predict weather codes from the other metrics to impute missing and invalid codes."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.weather_codes import DESCRIPTIONS, is_known
from stormledger.schemas import METRICS

_WEATHER_CODES = list(DESCRIPTIONS)
_PREDICTORS = [metric for metric in METRICS if metric != "weather_code"]
# Lower than any valid value, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1000.0


def fit(
    facts_df: DataFrame, max_depth: int = 8
) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on the rows with a known weather code. Return None if there are no such rows.

    A tree is a good fit because the codes follow thresholds on rain, temperature and wind.
    """
    code = F.col("weather_code")
    label = (F.array_position(F.lit(_WEATHER_CODES), code) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(_WEATHER_CODES)}}
    train_df = _with_features(facts_df.filter(is_known(code))).select(
        "features", label.alias("label", metadata=label_metadata)
    )
    if train_df.isEmpty():
        return None
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=64, minInstancesPerNode=5, seed=0
    ).fit(train_df)


def predict(
    model: DecisionTreeClassificationModel | None, facts_df: DataFrame
) -> DataFrame:
    """Add ``predicted_code``, which is independent of the stored code and null if ``model`` is None."""
    if model is None:
        return facts_df.withColumn("predicted_code", F.lit(None).cast("int"))
    predicted_code = F.get(F.lit(_WEATHER_CODES), F.col("prediction").cast("int"))
    predictions_df = model.transform(
        _with_features(facts_df), {model.rawPredictionCol: "", model.probabilityCol: ""}
    )
    return predictions_df.select(
        *facts_df.columns, predicted_code.alias("predicted_code")
    )


def _with_features(facts_df: DataFrame) -> DataFrame:
    features = [F.coalesce(metric, F.lit(_MISSING_SENTINEL)) for metric in _PREDICTORS]
    return facts_df.withColumn("features", array_to_vector(F.array(*features)))
