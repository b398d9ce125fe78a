"""Remove duplicate runs of lines using winnowing, implemented entirely with native Spark expressions.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes each n-gram of lines and selects the minimum hash in
each window as a fingerprint. Identical runs that span a full window are guaranteed to share a fingerprint, so only
repeated fingerprints are candidates. Each candidate is expanded to every window that contains it, and each window
is joined with its earliest occurrence. Longer matches are covered by overlapping windows.

A single line can hold an entire paragraph, so a run that is shorter than a window but meets the word threshold
gets its own fingerprint and needs no expansion.

Occurrences of a fingerprint are never compared pairwise. All joins are many-to-one, so adaptive query execution
can split skewed partitions when a line appears in a large fraction of the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.control import bind, evaluate_once
from stormledger.llm.corpus import (
    KEY,
    WORD,
    doc_id,
    document_key,
    stage_table,
    stage_lookup_table,
    row_as_struct,
    text_or_empty,
)

MIN_LINES = 3
NGRAM_LINES = 2
MIN_WORDS = 50

_WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    ngram_lines: int = NGRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove previously seen runs of whole lines with at least ``min_lines`` lines or ``min_words`` words.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, the original ``n_lines``, ``n_removed``
    and the zero-based ``removed`` line numbers. ``ngram_lines`` (lines per fingerprint) only affects performance.

    Occurrences are ordered by document id, then by position. Runs may overlap but never cross documents. Lines
    are trimmed before comparison. Blank lines neither count toward nor break a run, and are removed only when
    inside one. Null and empty texts are preserved, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows are treated as one document and get the
    same result. Words are split on whitespace. Other columns are ignored.
    """
    deduped_df = _remove_duplicate_runs(
        docs.select(doc_id(), "text"), min_lines, ngram_lines, min_words
    )
    counts = [
        F.col("n_lines").cast("long"),
        F.size("removed").cast("long").alias("n_removed"),
    ]
    return deduped_df.select("row.doc_id", "text", *counts, "removed")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    ngram_lines: int = NGRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, preserving all columns and dropping rows that lose all their words."""
    deduped_df = _remove_duplicate_runs(docs, min_lines, ngram_lines, min_words)
    retained_df = deduped_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(WORD)
    )
    return retained_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_runs(
    docs: DataFrame, min_lines: int, ngram_lines: int, min_words: int
) -> DataFrame:
    if not 1 <= ngram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    duplicates_df = _find_duplicate_runs(
        _expand_candidate_runs(
            _fingerprints(docs, min_lines, ngram_lines, min_words),
            min_lines,
            ngram_lines,
        )
    )
    line_numbers = F.flatten(F.collect_set(F.sequence("first", "last")))
    removals_df = stage_table(
        duplicates_df.groupBy(*KEY).agg(
            F.sort_array(F.array_distinct(line_numbers)).alias("removed")
        ),
        "lines",
    )

    original_text = F.col("row.text").cast("string")
    removed = F.col("removed")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.when(removed.isNull(), original_text).otherwise(
        bind(F.split(original_text, "\n"), join_retained_lines)
    )
    newline_count = F.octet_length(original_text) - F.octet_length(
        F.replace(original_text, F.lit("\n"))
    )
    # Force a sort-merge join: line numbers compress so well that file size is an unsafe broadcast size estimate.
    joined_df = docs.select(row_as_struct(), *document_key()).join(
        removals_df.hint("merge"), list(KEY), "left"
    )
    return joined_df.select(
        "row",
        evaluate_once(text).alias("text"),
        F.when(original_text != "", newline_count + 1).otherwise(0).alias("n_lines"),
        F.coalesce(removed, F.array()).alias("removed"),
    )


def _fingerprints(
    docs: DataFrame, min_lines: int, ngram_lines: int, min_words: int
) -> DataFrame:
    """Return each selected ``fingerprint`` with nearby line numbers and hashes in ``around`` (null if out of bounds).

    A ``passage`` (at least ``min_words`` words in under ``min_lines`` lines) stores its first and last line instead.
    """
    context_lines = min_lines - ngram_lines

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
        # Cap the count at ``min_words``: any run containing such a line already meets the threshold.
        word_count = F.size(
            F.split(trimmed, f"[{_WHITESPACE_CHARS}]+", min_words)
        ).alias("words")
        return F.when(
            line.rlike(WORD),
            F.struct(
                line_number.alias("number"),
                F.xxhash64(trimmed).alias("hash"),
                word_count,
            ),
        )

    lines, ngrams = F.col("lines"), F.col("grams")

    def get_window_starts(width: int) -> Column:
        return F.when(
            F.size(lines) >= width, F.sequence(F.lit(0), F.size(lines) - width)
        ).otherwise(F.array())

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(lines[start + offset]["hash"] for offset in range(ngram_lines))
        )

    def find_leftmost_minimum(start: Column) -> Column:
        window = F.slice(ngrams, start + 1, context_lines + 1)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def build_fingerprint_struct(
        fingerprint: Column, context: Column, passage: Column
    ) -> Column:
        return F.struct(
            fingerprint.alias("fingerprint"),
            context.alias("around"),
            passage.alias("passage"),
        )

    def build_ngram_fingerprint(index: Column) -> Column:
        context = F.array(
            *(
                F.get(lines, index + offset)
                for offset in range(-context_lines, min_lines)
            )
        )
        return build_fingerprint_struct(
            ngrams[index], context, F.lit(None).cast("struct<first: int, last: int>")
        )

    def fingerprint_passages(width: int) -> Column:
        def has_min_words(start: Column) -> Column:
            return (
                sum(lines[start + offset]["words"] for offset in range(width))
                >= min_words
            )

        def build_passage_fingerprint(start: Column) -> Column:
            run = [lines[start + offset] for offset in range(width)]
            # Include the width in the hash so a passage doesn't collide with its own winnowed fingerprint.
            fingerprint = F.xxhash64(F.lit(width), *(line["hash"] for line in run))
            bounds = F.struct(
                run[0]["number"].alias("first"), run[-1]["number"].alias("last")
            )
            return build_fingerprint_struct(fingerprint, F.lit(None), bounds)

        return F.transform(
            F.filter(get_window_starts(width), has_min_words), build_passage_fingerprint
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split(text_or_empty(), "\n"), build_line_struct)
    )
    hashed_df = docs.select(
        *document_key(), evaluate_once(non_blank_lines).alias("lines")
    )
    min_indices = F.array_distinct(
        F.transform(get_window_starts(min_lines), find_leftmost_minimum)
    )
    ngrams_df = hashed_df.withColumn(
        "grams", evaluate_once(F.transform(get_window_starts(ngram_lines), hash_ngram))
    )
    fingerprints = F.concat(
        F.transform(min_indices, build_ngram_fingerprint),
        *map(fingerprint_passages, range(1, min_lines)),
    )
    return stage_table(
        ngrams_df.select(*KEY, F.inline(fingerprints)), "line-fingerprints"
    )


def _expand_candidate_runs(
    fingerprints_df: DataFrame, min_lines: int, ngram_lines: int
) -> DataFrame:
    """Return each ``run`` (passage or window) containing a repeated fingerprint, with its ``first`` and ``last`` line."""
    counts_df = fingerprints_df.groupBy("fingerprint").count()
    repeated_df = stage_lookup_table(
        counts_df.filter(F.col("count") > 1).drop("count"), "repeated-fingerprints"
    )

    def build_window_run(start: int) -> Column:
        lines = [F.col("around")[start + offset] for offset in range(min_lines)]
        run_hash = F.xxhash64(*(line["hash"] for line in lines))
        return F.struct(
            run_hash.alias("run"),
            lines[0]["number"].alias("first"),
            lines[-1]["number"].alias("last"),
        )

    window_runs = F.array(*map(build_window_run, range(min_lines - ngram_lines + 1)))
    passage_runs = F.array(
        F.struct(F.col("fingerprint").alias("run"), "passage.first", "passage.last")
    )
    candidate_runs = F.when(F.isnull("passage"), window_runs).otherwise(passage_runs)
    runs_df = fingerprints_df.join(repeated_df, "fingerprint").select(
        *KEY, F.inline(candidate_runs)
    )
    return stage_table(runs_df.dropna(), "line-runs")


def _find_duplicate_runs(runs_df: DataFrame) -> DataFrame:
    position = F.struct(*KEY, "first")
    earliest_df = runs_df.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    repeated_df = stage_lookup_table(
        earliest_df.filter(F.col("count") > 1), "earliest-runs"
    )
    return runs_df.join(repeated_df, "run").filter(position > F.col("earliest"))
