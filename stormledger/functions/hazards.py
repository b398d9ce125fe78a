"""Hazard categories, risk score components and alert bands. Missing inputs yield null."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import eq, le, lt, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.control import first_matching_label

ALERT_SCORE = 20.0
EXTREME_SCORE = 50.0

# Maps each category column to its source metric and per-label thresholds. The first match wins.
CATEGORY_SCALES = {
    "temp_category": (
        "temperature_2m_max",
        {
            "Extreme Freezing": (lt, -15.0),
            "Very Freezing": (lt, -5.0),
            "Freezing": (lt, 0.0),
            "Very Cold": (lt, 10.0),
            "Cold": (lt, 18.0),
            "Moderate": (lt, 25.0),
            "Hot": (lt, 32.0),
            "Very Hot": (lt, 40.0),
            "Extreme Hot": (le, math.inf),
        },
    ),
    "rain_category": (
        "precipitation_sum",
        {
            "Dry": (eq, 0.0),
            "Light Rain": (le, 2.5),
            "Moderate Rain": (le, 10.0),
            "Heavy Rain": (le, 50.0),
            "Extreme Rain": (le, math.inf),
        },
    ),
    "wind_category": (
        "wind_speed_10m_max",
        {
            "Calm": (lt, 10.0),
            "Breezy": (le, 30.0),
            "Strong Wind": (le, 50.0),
            "Gale": (le, 75.0),
            "Severe Storm": (le, math.inf),
        },
    ),
}


def category(col_name: str) -> Column:
    """Compute the label for one of the three category columns."""
    metric, thresholds = CATEGORY_SCALES[col_name]
    value = F.col(metric)
    return first_matching_label(
        {label: op(value, threshold) for label, (op, threshold) in thresholds.items()}
    )


def get_category_labels(col_name: str) -> list[str]:
    """Return all valid labels for a category column."""
    return list(CATEGORY_SCALES[col_name][1])


def encode_label(col_name: str) -> Column:
    """Encode a category label as its zero-based ordinal. Unknown labels raise an error."""
    case_expr = F.when(F.isnull(col_name), None)
    for ordinal, label in enumerate(get_category_labels(col_name)):
        case_expr = case_expr.when(F.col(col_name) == label, ordinal)
    return case_expr.otherwise(
        F.raise_error(F.concat(F.lit(f"unknown {col_name}: "), col_name))
    )


def decode_label(col_name: str) -> Column:
    """Decode an ordinal to its category label. Inverse of ``encode_label``."""
    return F.get(F.lit(get_category_labels(col_name)), F.col(col_name))


def has_unknown_label() -> Column:
    """Return true if any category column contains an unknown label, otherwise false or null."""
    return reduce(
        or_,
        (
            ~F.col(col_name).isin(get_category_labels(col_name))
            for col_name in CATEGORY_SCALES
        ),
    )


@dataclass(frozen=True)
class RiskModel:
    """Risk scoring model with a weight and a saturation threshold for each hazard."""

    rain_weight: float = 0.375
    wind_weight: float = 0.375
    temperature_weight: float = 0.25
    full_rain_mm: float = 50.0
    full_wind_kmh: float = 75.0
    comfortable_celsius: float = 21.5
    full_deviation_celsius: float = 20.0

    def parts(self) -> dict[str, Column]:
        """Return each hazard's severity, capped at 1. A missing minimum temperature is ignored."""
        max_temp = F.col("temperature_2m_max")
        min_temp = F.col("temperature_2m_min")
        deviation = F.greatest(
            *(F.abs(temp - self.comfortable_celsius) for temp in (max_temp, min_temp))
        )
        return {
            "rain": _capped_ratio(F.col("precipitation_sum"), self.full_rain_mm),
            "wind": _capped_ratio(F.col("wind_speed_10m_max"), self.full_wind_kmh),
            "temperature": F.when(
                max_temp.isNotNull(),
                _capped_ratio(deviation, self.full_deviation_celsius),
            ),
        }

    def weighted_parts(self) -> tuple[Column, Column, Column]:
        """Return the weighted rain, wind and temperature contributions to a score on a 0-1 scale."""
        severities = self.parts()
        return (
            severities["rain"] * self.rain_weight,
            severities["wind"] * self.wind_weight,
            severities["temperature"] * self.temperature_weight,
        )

    def unrounded_score(self) -> Column:
        """Compute the risk score from 0 to 100. Reordering the operations would change how ties round."""
        rain, wind, temperature = self.weighted_parts()
        return (rain + wind + temperature) * 100.0

    def main_hazard(self) -> Column:
        """Return the top contributing hazard, or 'none' if all contributions are 0. Ties go to rain, then wind."""
        rain, wind, temperature = self.weighted_parts()
        largest = F.greatest(rain, wind, temperature)
        return first_matching_label(
            {
                "none": largest == 0,
                "rain": rain == largest,
                "wind": wind == largest,
                "temperature": temperature == largest,
            }
        )


STANDARD_RISK = RiskModel()


def _capped_ratio(value: Column, cap: float) -> Column:
    """Return ``min(value / cap, 1)``. Spark's ``least`` skips nulls and would score missing data as maximum risk."""
    return F.when(value > cap, 1.0).otherwise(value / cap)


def is_alert(score_col: str = "risk_score") -> Column:
    """Return whether the score exceeds the alert threshold, or null for a null score."""
    return F.col(score_col) > ALERT_SCORE


def risk_band(score_col: str = "risk_score") -> Column:
    """Classify a score as 'extreme', 'moderate' or 'low'. A null score yields null."""
    score = F.col(score_col)
    return first_matching_label(
        {
            "extreme": score > EXTREME_SCORE,
            "moderate": score > ALERT_SCORE,
            "low": score.isNotNull(),
        }
    )
