"""Predict the probability that an early forecast ends in an alert on the forecast date."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.hazards import ALERT_SCORE, is_alert
from stormledger.operators.revisions import join_settled_forecasts
from stormledger.session import checkpoint_reliably, create_small_df
from stormledger.sources.files import Folder

_SCORE_STEP = 0.25
_MODEL_FILENAME = "model.json"


@dataclass(frozen=True)
class AlertOdds:
    """Logistic regression on lead time and the margin between an early risk score and the alert threshold."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "AlertOdds":
        """Fit the model on all early forecasts that have a matching settled forecast.

        Forecasts are pre-aggregated by lead time, score bin and label in a single pass, so the optimiser
        iterates over a weighted table whose size is independent of the number of cities.
        """
        pairs_df = join_settled_forecasts(
            scored_df.withColumn("alert", is_alert()), ["alert"]
        )
        binned_score = (
            F.ceil(F.col("risk_score") / _SCORE_STEP) * _SCORE_STEP - _SCORE_STEP / 2
        )
        label = F.col("settled_alert").cast("double")
        counts_df = pairs_df.groupBy(
            "lead_days", binned_score.alias("risk_score"), label.alias("label")
        ).count()
        # Add one pseudo-observation per class at the threshold, so the model predicts 0.5 when there is no data.
        prior_rows = [(1, ALERT_SCORE, outcome, 1) for outcome in (0.0, 1.0)]
        train_df = counts_df.unionByName(
            create_small_df(scored_df.sparkSession, prior_rows, counts_df.schema)
        )

        features = _build_features()
        train_df = train_df.withColumn(
            "features", array_to_vector(F.array(*features.values()))
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1e-4, tol=1e-4, family="binomial"
        )
        model = regression.fit(checkpoint_reliably(train_df.hint("rebalance")))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AlertOdds":
        """Load a saved model."""
        return cls(**Folder(spark, path).read_json(_MODEL_FILENAME))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        Folder(spark, path).create_json(_MODEL_FILENAME, asdict(self))

    def predict(self, scored_df: DataFrame) -> DataFrame:
        """Return each early forecast with its alert ``probability`` and, if known, ``settled_alert`` for comparison."""
        log_odds = (
            sum(
                feature * self.weights[name]
                for name, feature in _build_features().items()
            )
            + self.intercept
        )
        return join_settled_forecasts(
            scored_df.withColumn("alert", is_alert()), ["alert"], "left"
        ).select(
            "city",
            "forecast_date",
            "run_date",
            "lead_days",
            "risk_score",
            "settled_alert",
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )


def _build_features() -> dict[str, Column]:
    """Build features, scaling and damping the margin because errors grow with sqrt(lead time) and are heavy-tailed."""
    margin = F.col("risk_score") - ALERT_SCORE
    scaled_margin = margin / F.sqrt("lead_days")
    return {
        "far_margin": F.asinh(scaled_margin),
        "near_margin": F.tanh(scaled_margin / 4),
        "side": F.tanh(margin),
        "lead": F.log("lead_days"),
    }
