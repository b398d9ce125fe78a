"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including extra ones.
Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm import decontamination, line_dedup, packing, quality_rules, simhash
from stormledger.llm.corpus import stage_table, resolve_tokenizer_path
from stormledger.llm.queries import PACKING_TOKENIZER, read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static or learned quality rules, including null and empty texts.

    Rows are evaluated on their text only, so duplicate rows and null IDs get no special handling.
    """
    return quality_rules.drop_low_quality(
        docs, quality_rules.fit_quality_rules(docs, read(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line sequences already seen in the same or an earlier document, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are unchanged. Null IDs sort
    last, and duplicate rows are cleaned identically.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID (nulls last) in each group.

    Identical rows count as duplicates, and all texts with no words form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark passage, regardless of ID. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with their token ``ids`` and packed positions. Null or empty text yields only EOS."""
    pieces_df = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
