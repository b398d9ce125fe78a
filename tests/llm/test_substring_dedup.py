import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm import queries, substring_dedup
from stormledger.llm.suffix_array import build_suffix_arrays
from tests.comparing import ordered
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_distinct_rows,
    documents,
    generate_text,
)


def brute_force(rows, width):
    """Return each row's id, size, removed ranges and remaining bytes, using a set of previously seen windows."""
    seen, results = set(), {}
    for row in sort_distinct_rows(rows):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[row] = (
            row[0],
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            remaining,
        )
    return [results[row] for row in rows]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)
        | st.binary(max_size=20),
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    expected = [
        offset + start
        for offset, string in zip(np.cumsum(lengths) - lengths, strings)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), lengths
        ).tolist()
        == expected
    )


def test_duplicates_shared_passages_boilerplate_and_edge_cases(spark):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    phrase = generate_text(rng, 12)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        *[original] * 50,
        long_text,
        long_text[60_000:70_000],
        "é" * 400,
        "é" * 49,
        "a" * 70_000,
    ]
    texts += [
        f"{generate_text(rng, 30)} {shared} {generate_text(rng, 30)}"
        for shared in (passage, phrase)
        for _ in range(45)
    ]
    texts += [original[:pos] + "#" + original[pos + 1 :] for pos in range(500, 700, 4)]
    texts += [
        f"<{long_text[:99]}>",
        f"[{long_text[200:300]}]",
        long_text[400:450],
        long_text[450:520],
        texts[-60][100:],
        "\0" * 150,
    ]
    duplicate_text = generate_text(rng, 40)
    rows = [
        *enumerate(texts, -5),
        (7, texts[12]),
        *[(10**15, generate_text(rng, 50))] * 3,
    ]
    rows += [
        (None, original),
        (None, duplicate_text),
        (None, duplicate_text + "!"),
        (500, "x" + passage[::-1]),
        (500, passage[::-1]),
    ]
    assert ordered(substring_dedup.dedup_substrings(documents(spark, rows))) == ordered(
        brute_force(rows, 100)
    )


@pytest.mark.parametrize(
    "max_shard_pieces", [2, 10_000], ids=["most shards split", "no shard split"]
)
def test_dense_duplicates_across_small_arrow_batches(
    spark, settings, monkeypatch, max_shard_pieces
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(substring_dedup, "_SIFTED_PIECES", 40)
    monkeypatch.setattr(substring_dedup, "_BLOCK_WINDOWS", 50)
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 70))))
        for doc_id in range(60)
    ]
    result_df = substring_dedup.dedup_substrings(
        documents(spark, rows), 13, max_shard_pieces
    )
    assert ordered(result_df) == ordered(brute_force(rows, 13))


def test_handles_empty_table_and_rejects_zero_window_width(spark):
    assert substring_dedup.dedup_substrings(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        substring_dedup.dedup_substrings(documents(spark, []), 0)


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = [
        tuple(row)
        for row in queries.read(spark, small_dir).select("doc_id", "text").collect()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(removed_ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, removed_ranges, remaining in brute_force(rows, 100)
    ]
    assert ordered(queries.repeated_bytes(spark, small_dir)) == ordered(expected)
