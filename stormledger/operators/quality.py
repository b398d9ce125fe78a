"""Data quality checks between Bronze and Silver."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.control import all_matching_labels, first_matching_label
from stormledger.functions.numbers import total
from stormledger.operators.unnesting import NO_CITY

PASSED = "passed"

# Maps each rule to the metric it checks and the minimum and maximum allowed values.
PLAUSIBLE_RANGES = {
    "temperature": ("temperature_2m_max", -20.0, 60.0),
    "rain": ("precipitation_sum", 0.0, float("inf")),
    "wind": ("wind_speed_10m_max", 0.0, float("inf")),
}


def _build_violation_conditions() -> dict[str, Column]:
    """Build each rule's violation condition for cleaned days, in order of precedence. Nulls are violations."""
    range_conditions = {
        rule: F.isnull(metric) | ~F.col(metric).between(min_value, max_value)
        for rule, (metric, min_value, max_value) in PLAUSIBLE_RANGES.items()
    }
    return range_conditions | {"date": F.isnull("forecast_date")}


def build_quality_report(cleaned: DataFrame) -> DataFrame:
    """Report violation counts per rule and a ``verdict`` for each run in the output of ``clean``.

    The verdict is the first rule that the run violates, or 'passed'.
    """
    conditions = _build_violation_conditions()
    is_well_formed = F.isnull("defect")
    copies = F.col("copies")
    counts = cleaned.groupBy("run_date").agg(
        total(F.when(F.col("defect") != NO_CITY, copies)).alias("bad_payloads"),
        total(F.when(F.isnull("city"), copies)).alias("null_cities"),
        F.count_if(is_well_formed).alias("cleaned_rows"),
        *(
            F.count_if(is_well_formed & condition).alias(f"bad_{rule}")
            for rule, condition in conditions.items()
        ),
    )
    count_cols = {"payload": "bad_payloads", "city": "null_cities"} | {
        rule: f"bad_{rule}" for rule in conditions
    }
    verdict = first_matching_label(
        {rule: F.col(count_col) > 0 for rule, count_col in count_cols.items()}
    ).otherwise(PASSED)
    return counts.withColumn("verdict", verdict)


def violations(days: DataFrame) -> DataFrame:
    """Return one row per cleaned day and violated ``rule``, with the offending value in ``bad_value``."""
    conditions = _build_violation_conditions()
    value_exprs = [
        F.when(F.col("rule") == rule, F.col(metric))
        for rule, (metric, *_) in PLAUSIBLE_RANGES.items()
    ]
    return (
        days.filter(reduce(or_, conditions.values()))
        .withColumn("rule", F.explode(all_matching_labels(conditions)))
        .withColumn("bad_value", F.coalesce(*value_exprs))
    )


def filter_plausible_days(days: DataFrame) -> DataFrame:
    """Return the cleaned days that pass every rule."""
    return days.filter(~reduce(or_, _build_violation_conditions().values()))
