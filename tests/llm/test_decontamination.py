"""Tests for benchmark decontamination. The benchmark items here are synthetic."""

import random
import re
from itertools import combinations

import pytest

from stormledger.llm import queries
from stormledger.llm.decontamination import SeedConfig, drop_contaminated, find_overlaps
from stormledger.session import create_small_df
from tests.comparing import ordered
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def brute_force(rows, items, window, max_substitutions):
    """Find overlaps by comparing every window of every document with every window of every benchmark item."""
    for doc_id, text in rows:
        for item_id, item in items:
            doc_words, item_words, matches = (
                tokenize_words(text),
                tokenize_words(item),
                [],
            )
            for doc_start in range(len(doc_words) - window + 1):
                for item_start in range(len(item_words) - window + 1):
                    window_matches = [
                        (doc_start + n, item_start + n)
                        for n in range(window)
                        if doc_words[doc_start + n] == item_words[item_start + n]
                    ]
                    matches += window_matches * (
                        len(window_matches) >= window - max_substitutions
                    )
            if matches:
                count = len({item_pos for _, item_pos in matches})
                yield doc_id, item_id, count, count / len(item_words), min(matches)[
                    0
                ], max(matches)[0]


def test_matches_up_to_two_substitutions_at_any_position_but_not_three(spark):
    item = [f"word{number}" for number in range(13)]
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, " ".join(item))])
    )
    expected = [
        (doc_id, 13 - len(positions))
        for doc_id, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert ordered(overlaps.select("doc_id", "matched_words")) == expected


def test_short_items_match_exactly_or_with_one_substitution_if_at_least_six_words(
    spark,
):
    items = {size: [f"item{size}word{n}" for n in range(size)] for size in range(1, 13)}
    texts = []
    expected = []
    for size, item in items.items():
        texts += [" ".join(item[1:]), " ".join(item[:-1])]
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(size), count)
        ):
            if len(positions) <= (size >= 6):
                expected.append((len(texts), size, size - len(positions)))
            texts.append(
                " ".join(
                    [
                        "before",
                        *(
                            "other" if n in positions else word
                            for n, word in enumerate(item)
                        ),
                    ]
                )
            )
    benchmark_df = benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    overlaps = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    assert ordered(overlaps.select("doc_id", "item_id", "matched_words")) == expected


@pytest.mark.parametrize("seeding", [SeedConfig(), SeedConfig(9, 1, ("11011",))])
def test_matches_brute_force_on_texts_with_many_random_overlaps(spark, seeding):
    rng = random.Random(11)
    rows, items = (
        [(n, " ".join(rng.choices("ab", k=rng.randint(13, 30)))) for n in range(size)]
        for size in (40, 8)
    )
    overlaps = find_overlaps(documents(spark, rows), benchmark(spark, items), seeding)
    assert (
        ordered(overlaps)
        == ordered(brute_force(rows, items, seeding.window, seeding.substitutions))
        != []
    )


def test_handles_formatting_short_items_and_edge_case_rows(spark):
    rng = random.Random(12)
    passage = generate_text(rng, 30)
    short_item = "seven small words make up this item"
    kana = "あいうえおかきくけこさしすせそ"
    items = [
        (1, passage),
        (1, passage),
        (None, short_item),
        (3, "Two words"),
        (4, None),
        (5, ""),
        (6, kana),
    ]
    contaminated = [
        *[(100, f"Intro: {passage.upper().replace(' ', ',  ')}!")] * 2,
        (None, f"({short_item})"),
        (101, f"{generate_text(rng, 200_000)}\n{passage}"),
        (102, f"漢{kana}字"),
        (103, "Two words"),
        (104, short_item.replace("item", "text")),
    ]
    fragments = [" ".join(passage.split()[start : start + 12]) for start in (12, 0)]
    edge_cases = [text for text in EDGE_CASE_TEXTS if text != "Two words"]
    clean = [
        *enumerate(
            [*edge_cases, *fragments, short_item.replace("this item", "a text")]
        ),
        (None, "x"),
        (100, "another text"),
    ]
    docs = documents(spark, contaminated + clean)

    assert ordered(find_overlaps(docs, benchmark(spark, items))) == [
        (None, None, 7, 1, 0, 6),
        (100, 1, 30, 1, 1, 30),
        (101, 1, 30, 1, 200_000, 200_029),
        (102, 6, 15, 1, 1, 15),
        (103, 3, 2, 1, 0, 1),
        (104, None, 6, 6 / 7, 0, 5),
    ]
    assert ordered(
        assert_columns_preserved(drop_contaminated(docs, benchmark(spark, items)), docs)
    ) == ordered(clean)


def test_handles_empty_tables_and_rejects_masks_that_miss_overlaps(spark):
    rows = [(1, "one two three four five six")]
    assert find_overlaps(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    with pytest.raises(ValueError, match="no mask"):
        SeedConfig(masks=("111111",))


def test_finds_benchmark_items_in_sample_documents(spark, data_dir):
    texts, items = (
        {
            row[0]: f" {' '.join(tokenize_words(row.text))} "
            for row in queries.read(spark, data_dir, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    exact_matches = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    overlaps = queries.benchmark_overlaps(spark, data_dir).collect()
    assert (
        ordered(row[:2] for row in overlaps if row.coverage == 1)
        == ordered(exact_matches)
        != []
    )
    assert all(row.coverage > 0.8 for row in overlaps)
