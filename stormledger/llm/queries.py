"""Named queries that run each operator on a data directory's ``documents`` table with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm import (
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
)
from stormledger.llm.corpus import in_fold, resolve_tokenizer_path
from stormledger.session import repartition_if_small
from stormledger.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte substring, and hash the remaining content."""
    removed_bytes = F.col("n_bytes") - F.octet_length("kept")
    return substring_dedup.dedup_substrings(
        repartition_if_small(read(spark, data_dir))
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions_df = language_id.identify_languages(
        repartition_if_small(docs),
        language_id.fit_language_model(docs.filter(~is_held_out)),
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.tokenize_into_pieces(
        repartition_if_small(read(spark, data_dir)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and those learned from ``labels``."""
    docs = read(spark, data_dir)
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_quality_rules(docs, read(spark, data_dir, "labels"))
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(
        repartition_if_small(read(spark, data_dir)),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines with at least three lines or 50 words from each document."""
    return line_dedup.dedup_lines(read(spark, data_dir)).drop("removed")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that share 13 consecutive words with a ``benchmark`` item, allowing up to two substitutions.

    Shorter items must match over their full length, with one substitution allowed if they have at least six words.
    """
    return decontamination.find_overlaps(
        repartition_if_small(read(spark, data_dir)), read(spark, data_dir, "benchmark")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license detected in each document, or a single row with a null license if there are none."""
    return license_scan.scan_licenses(
        repartition_if_small(read(spark, data_dir))
    ).select("doc_id", F.inline_outer("matches"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of documents from training."""
    is_held_out = in_fold(0, 10)
    scores_df = lm_scoring.score_texts(
        repartition_if_small(read(spark, data_dir)),
        resolve_tokenizer_path(SCORING_VOCABULARY),
        ~is_held_out,
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(
        repartition_if_small(read(spark, data_dir))
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
