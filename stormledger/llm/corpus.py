"""Helpers for document DataFrames: keys, fold assignment and staging tables that survive executor loss."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.session import new_output_path

WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies documents and defines their sort order. See ``document_key``.
KEY = ("doc_rank", "text_hash")

# Row limit for broadcasting a table of a few numeric columns: about 100 MB as a hash table.
MAX_LOOKUP_ROWS = 1_000_000

_LAST_RANK = 2**63 - 1
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the ``KEY`` columns, which order documents even when ids are null or duplicated.

    Documents are sorted by id with nulls last, and ties are broken by a hash of the text.
    Rows with the same id and text are treated as the same document.
    """
    return [
        F.coalesce(doc_id(), F.lit(_LAST_RANK)).alias(KEY[0]),
        F.xxhash64(text_or_empty()).alias(KEY[1]),
    ]


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, so Spark is configured to clean up the upstream shuffle files.
    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_output_path(spark, purpose)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def fits_broadcast(staged_df: DataFrame) -> bool:
    """Check whether a staged table of a few numeric columns is small enough to broadcast."""
    return staged_df.count() <= MAX_LOOKUP_ROWS


def stage_lookup_table(df: DataFrame, purpose: str) -> DataFrame:
    """Stage the narrow side of a join. Hint a broadcast join if its row count allows, otherwise a sort-merge join."""
    staged_df = stage_table(df, purpose)
    return staged_df.hint("broadcast" if fits_broadcast(staged_df) else "merge")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable.

    Only the process that submits the job opens the file. Its contents are serialised with the tasks.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
