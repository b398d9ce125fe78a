"""Score texts with a subword unigram model, marginalized over all segmentations, and a word-count baseline.

The subword vocabulary is pretrained and fixed. Its scores serve as both the initialization and the prior, and are
adapted to the corpus by expectation-maximization (EM) over the training words. Pieces never cross word boundaries,
so a text's probability is the product of its word and end-of-sequence (EOS) probabilities, and each distinct word
needs only one lattice.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm import ragged
from stormledger.llm.batches import Batches, map_batches, slice_batches
from stormledger.llm.corpus import doc_id, stage_table, text_or_empty
from stormledger.llm.lattice import Lattice, Vocabulary

ADAPTATION_PASSES = 2
SMOOTHING = 0.1
MAX_COMMON_WORDS = 1 << 18

_PRIOR_PIECES = 1_000.0
_COMMON_WORD_BYTES = 32
_TEXT_BYTES, _LATTICE_BYTES = 1 << 23, 1 << 17
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class _TrainingCounts:
    """Training set counts. ``tokens`` and ``distinct`` include the EOS token."""

    texts: int
    tokens: int
    distinct: int

    def base_score(self, count: Column) -> Column:
        return F.log10(
            (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1))
        )


def score_texts(
    docs: DataFrame,
    vocabulary_file: str,
    is_training: Column,
    num_passes: int = ADAPTATION_PASSES,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an EOS token. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training set size) and two base-10 log
    probabilities: ``base_score`` from smoothed word counts and ``score`` from the subword model. If
    ``num_passes`` is zero, the subword model uses the scores from the SentencePiece file.

    Up to ``max_common_words`` of the most frequent short words are scored from a broadcast table, which avoids
    hot keys in the join that scores the rest. This setting doesn't affect the result.

    Null and empty texts contain only the EOS token. Each row is a separate text, so duplicate rows each count in
    training. Duplicate rows and null ids are preserved in the output. With no training rows, all tokens are
    unknown and the file's scores are used. Other columns are ignored.
    """
    texts_df = docs.select(
        doc_id(), text_or_empty(), is_training.eqNullSafe(True).alias("is_training")
    )
    partial_counts_df = map_batches(
        texts_df.drop("doc_id"), _count_words, "word string, seen long, count long"
    )
    counts_df = stage_table(
        partial_counts_df.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("seen", "count"))
        ),
        "words",
    )
    is_eos = F.col("word") == ""
    count = F.col("count")
    totals_row = counts_df.agg(
        F.sum(F.when(is_eos, count)), F.sum(count), F.count_if(count > 0)
    ).first()
    totals = _TrainingCounts(*(total or 0 for total in totals_row))

    vocabulary = Vocabulary.read(vocabulary_file)
    words_df = counts_df.filter(~is_eos)
    piece_scores, eos_score = _adapt_piece_probabilities(
        vocabulary, words_df.filter(count > 0), totals, num_passes
    )
    word_scores_df = stage_table(
        _score_words(words_df, vocabulary, piece_scores, totals), "word-scores"
    )

    eos_values = {
        "n_known": int(totals.texts > 0),
        "base_score": totals.base_score(F.lit(totals.texts)),
        "score": eos_score,
    }
    n_known, base_score, score = (
        (F.col(name) + eos_values[name]).alias(name) for name in _SUM_COLUMNS
    )
    n_tokens = F.col("n_words") + 1
    train_tokens = F.lit(totals.tokens).cast("long")
    return _sum_scores_by_document(
        texts_df.drop("is_training"), word_scores_df, max_common_words
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known,
        train_tokens.alias("train_tokens"),
        base_score,
        score,
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        ragged.lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def _count_words(batches: Batches) -> Iterator[dict]:
    """Yield word frequencies per slice, overall (``seen``) and in training (``count``). The empty string is EOS."""
    for batch in slice_batches(batches, "text", _TEXT_BYTES):
        words, offsets = _split_words(batch["text"])
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        total_counts = np.bincount(word_ids)
        train_counts = np.bincount(
            word_ids[is_training.repeat(np.diff(offsets))], minlength=len(total_counts)
        )
        yield {"word": encoded.dictionary, "seen": total_counts, "count": train_counts}
        yield {"word": [""], "seen": [len(batch)], "count": [is_training.sum()]}


def _adapt_piece_probabilities(
    vocabulary: Vocabulary,
    words_df: DataFrame,
    totals: _TrainingCounts,
    num_passes: int,
) -> tuple[np.ndarray, float]:
    """Run EM and return the natural log probability of each piece and the base-10 log probability of EOS.

    Each pass collects one value per piece to the driver.
    """
    probabilities = vocabulary.probabilities
    total_pieces = totals.tokens - totals.texts
    for _ in range(num_passes):
        counts = _compute_expected_counts(vocabulary, words_df, np.log(probabilities))
        total_pieces = counts.sum()
        probabilities = (counts + _PRIOR_PIECES * vocabulary.probabilities) / (
            total_pieces + _PRIOR_PIECES
        )
    eos_probability = (totals.texts + 1) / (total_pieces + totals.texts + 2)
    return np.log(probabilities * (1 - eos_probability)), math.log10(eos_probability)


def _compute_expected_counts(
    vocabulary: Vocabulary, words_df: DataFrame, scores: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(batches: Batches) -> Iterator[dict]:
        expected_counts = np.zeros(len(scores))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            expected_counts += Lattice(vocabulary, batch["word"]).expected_counts(
                scores, batch["count"].to_numpy()
            )
        yield {
            "piece": expected_counts.nonzero()[0],
            "uses": expected_counts[expected_counts > 0],
        }

    partial_counts_df = map_batches(
        words_df.select("word", "count"),
        compute_partial_counts,
        "piece long, uses double",
    )
    piece_counts = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        piece_counts["piece"].to_numpy(), piece_counts["uses"].to_numpy(), len(scores)
    )


def _score_words(
    words_df: DataFrame,
    vocabulary: Vocabulary,
    scores: np.ndarray,
    totals: _TrainingCounts,
) -> DataFrame:
    def add_log_likelihoods(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            yield batch.append_column(
                "score",
                Lattice(vocabulary, batch["word"]).log_likelihoods(scores) / np.log(10),
            )

    count = F.col("count")
    scored_df = map_batches(
        words_df,
        add_log_likelihoods,
        "word string, seen long, count long, score double",
    )
    return scored_df.withColumns(
        {"n_known": (count > 0).cast("long"), "base_score": totals.base_score(count)}
    )


def _sum_scores_by_document(
    texts_df: DataFrame, word_scores_df: DataFrame, max_common_words: int
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the summed word scores for each row."""
    short_words_df = word_scores_df.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    common_scores = (
        short_words_df.filter(
            F.col("seen") > _find_frequency_cutoff(short_words_df, max_common_words)
        )
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    broadcast_scores = texts_df.sparkSession.sparkContext.broadcast(
        common_scores.combine_chunks()
    )

    def sum_common_word_scores(batches: Batches) -> Iterator[dict]:
        lookup = broadcast_scores.value
        values = {name: np.append(lookup[name].to_numpy(), 0) for name in _SUM_COLUMNS}
        for batch in slice_batches(batches, "text", _TEXT_BYTES):
            words, offsets = _split_words(batch["text"])
            indices = (
                pc.index_in(words, lookup["word"]).fill_null(len(lookup)).to_numpy()
            )
            is_rare = indices == len(lookup)
            rare_words = pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
            )
            sums = {
                name: ragged.sum_segments(values[name][indices], offsets)
                for name in _SUM_COLUMNS
            }
            yield {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "rare": rare_words,
                **sums,
            }

    schema = "doc_id long, n_words long, rare array<string>, n_known long, base_score double, score double"
    partial_scores_df = map_batches(
        texts_df, sum_common_word_scores, schema
    ).withColumn("serial", F.monotonically_increasing_id())
    partial_scores_df = stage_table(partial_scores_df, "partial-scores")
    rare_words_df = partial_scores_df.select(
        "serial", F.explode("rare").alias("word")
    ).join(word_scores_df, "word")
    rare_scores_df = rare_words_df.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "serial", "left")
        .withColumns(totals)
    )


def _find_frequency_cutoff(words_df: DataFrame, max_words: int) -> int:
    """Return the lowest frequency exceeded by at most ``max_words`` words."""
    cumulative_count = 0
    for frequency, count in (
        words_df.groupBy("seen").count().orderBy(F.desc("seen")).take(max_words + 1)
    ):
        cumulative_count += count
        if cumulative_count > max_words:
            return frequency
    return 0
