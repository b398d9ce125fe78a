"""Quality filtering with two fixed rules followed by a decision list trained on labelled documents.

All metrics and rules are row-level Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.control import bind
from stormledger.llm.corpus import WORD, doc_id, row_as_struct, text_or_empty
from stormledger.llm.decision_list import DecisionList, fit_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3
_START_BITS = 32

# These characters make up most Latin-script prose and match no class below, so strip them once before counting.
_UNCOUNTED_CHARS_PATTERN = r"[ abcdefghijklmnopqrstuvwxyz]+"

# Regex character class for each count column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}

# Features available to the rules, as (numerator, denominator) count columns.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Fit a decision list that predicts ``quality`` 0 in ``labels`` for documents that pass the fixed rules.

    At most ``max_examples`` labelled documents are sampled by id hash, and their features are collected to the
    driver. Null labels and ids are ignored. Conflicting labels are resolved by majority vote, and ties are dropped.
    Examples are deduplicated by id. Returns an empty decision list if there are no examples.
    """
    votes_df = labels.groupBy(doc_id()).agg(
        F.avg((F.col("quality").cast("int") == 0).cast("int")).alias("bad")
    )
    majority_df = votes_df.filter(F.col("doc_id").isNotNull() & (F.col("bad") != 0.5))
    sample_df = majority_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)

    metrics_df = _compute_text_metrics(
        docs.select(doc_id(), text_or_empty()).join(F.broadcast(sample_df), "doc_id")
    )
    passed_df = metrics_df.filter(~F.col("base_failed"))
    examples = (
        passed_df.groupBy("doc_id").agg(F.min(F.array("bad", *FEATURES))).collect()
    )
    training_data = np.array([values for _, values in sorted(examples)]).reshape(
        -1, 1 + len(FEATURES)
    )
    return fit_decision_list(
        list(FEATURES), training_data[:, 1:], training_data[:, 0] > 0.5
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Compute quality metrics over each full text, along with a ``kept`` flag and a ``rejected_by`` reason.

    Words are split on ASCII whitespace. Also returns ``doc_id``, ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of earlier lines), ``n_repeat_words`` (words in a
    repeated trigram) and ``base_failed`` (too few words or too many repeated words).

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null and empty texts have zero
    counts and fail. A value equal to a threshold does not exceed it. Other columns are ignored.
    """
    evaluated_df = _with_verdict(docs.select(doc_id(), text_or_empty()), rules)
    return evaluated_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return (
        _with_verdict(docs.select(row_as_struct(), text_or_empty()), rules)
        .filter("kept")
        .select("row.*")
    )


def _with_verdict(texts_df: DataFrame, rules: DecisionList) -> DataFrame:
    rejection_reason = F.when(F.col("base_failed"), "base rules").otherwise(
        rules.first_match()
    )
    return _compute_text_metrics(texts_df).withColumns(
        {"rejected_by": rejection_reason, "kept": rejection_reason.isNull()}
    )


def _compute_text_metrics(texts_df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its counts, features and ``base_failed`` flag."""
    passthrough_columns = texts_df.drop("text").columns
    words = F.col("words")
    lines = F.col("lines")
    windows = F.col("windows")
    tokenized_df = texts_df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
            "marks": F.regexp_replace("text", _UNCOUNTED_CHARS_PATTERN, ""),
        }
    ).withColumn("windows", _sorted_window_hashes(words))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, windows),
        **{
            name: F.regexp_count("marks", F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    # Wrap the counts in a generator so the optimizer doesn't inline and recompute them in downstream filters.
    count_columns = F.inline(
        F.array(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )
        )
    )
    features = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return tokenized_df.select(*passthrough_columns, count_columns).withColumns(
        features | {"base_failed": base_failed}
    )


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array with one long per window: a truncated hash in the high bits, the start index in the low.

    Longs sort much faster than structs.
    """

    def encode_window(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(word, *next_words), _START_BITS).bitwiseOR(start)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.sort_array(F.transform(start_words, encode_window))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows. Hash matches are verified by text to rule out collisions."""

    def has_duplicate_hash(window: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(window.bitwiseXOR(F.get(windows, index + offset)), _START_BITS)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**_START_BITS - 1).cast("int")
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def find_repeated_positions(candidates: Column) -> Column:
        def has_duplicate_text(window: Column, index: Column) -> Column:
            return window["text"].isin(
                F.get(candidates, index - 1)["text"],
                F.get(candidates, index + 1)["text"],
            )

        def get_word_positions(start: Column) -> Column:
            return F.array(*(start + offset for offset in range(_REPEAT_WINDOW)))

        return F.flatten(
            F.transform(
                F.filter(candidates, has_duplicate_text)["start"], get_word_positions
            )
        )

    candidates = F.sort_array(
        F.transform(F.filter(windows, has_duplicate_hash), decode_window)
    )
    return F.size(F.array_distinct(bind(candidates, find_repeated_positions)))
