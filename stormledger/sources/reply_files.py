"""Saved forecast service responses, stored as JSON Lines with one raw body and its ID per record."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.schemas import RESPONSES, select_fields

SAVED_RESPONSES = select_fields(RESPONSES, "response_id", "body")


def save_responses(responses_df: DataFrame, path: str) -> None:
    """Append responses to a directory. Bodies are stored as strings because many are not valid JSON."""
    responses_df.select(*SAVED_RESPONSES.names).write.json(path, mode="append")


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses in a directory, including duplicates."""
    return spark.read.json(path, SAVED_RESPONSES, mode="FAILFAST")
