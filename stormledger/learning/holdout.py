"""Time-based train/test splitting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_cutoff_date(df: DataFrame, date_col: str, holdout_days: int) -> date | None:
    """Return the last training date, ``holdout_days`` before the latest ``date_col``, or None if ``df`` is empty."""
    latest_date = df.agg(F.max(date_col)).first()[0]
    return latest_date and latest_date - timedelta(days=holdout_days)


def split_train_test_runs(
    forecasts_df: DataFrame, holdout_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split forecasts into training runs (on or before the cutoff date) and test runs (after it)."""
    is_train = F.col("run_date") <= F.lit(
        get_cutoff_date(forecasts_df, "run_date", holdout_days)
    )
    return forecasts_df.filter(is_train), forecasts_df.filter(~is_train)
