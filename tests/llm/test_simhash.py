import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stormledger.llm import golay, queries, simhash
from stormledger.session import create_small_df
from tests.comparing import ordered
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    sort_distinct_rows,
    documents,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows):
    """Compare all pairs and return each distinct row's fingerprint and the first row in its connected component."""
    fingerprints = {
        row: reference_fingerprint(row[1]) for row in sort_distinct_rows(rows)
    }
    roots = {}
    for root in fingerprints:
        frontier = [root]
        while frontier:
            if (row := frontier.pop()) not in roots:
                roots[row] = root
                frontier += [
                    other
                    for other in fingerprints
                    if (fingerprints[row] ^ fingerprints[other]).bit_count() <= 2
                ]
    return fingerprints, roots


def test_golay_decodes_to_unique_codeword_within_three_bits():
    messages = np.arange(4_096)
    codewords = np.bitwise_xor.reduce(
        [messages << shift for shift in (0, 2, 4, 5, 6, 10, 11)]
    )
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(17).integers(0, 1 << 23, 500)
    for word, indices in zip(words, golay.find_nearby_codeword_indices(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert [indices[0]] == list(codewords[distances <= 3] >> 11)
        assert set(indices) == set(codewords[distances <= 4] >> 11)


def test_fingerprints_within_hamming_distance_two_share_a_key():
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(64), count)
    ]
    for centre in np.random.default_rng(18).integers(0, 1 << 64, 40, np.uint64):
        keys, row_indices = golay.generate_fuzzy_keys(
            (np.array(masks, np.uint64) ^ centre).view(np.int64)
        )
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            masks
        )
        assert np.bincount(row_indices).max() <= 33


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 1_000), (2, 4), (1, 64)])
def test_bucket_splitting_preserves_all_pairs_in_dense_clusters(
    spark, max_distance, max_bucket
):
    rng = random.Random(19)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), n % 4))
        for n in range(700)
    }
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64)).tolist()
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs_df = simhash.links(
        create_small_df(spark, zip(signed), "fingerprint long"),
        max_distance,
        max_bucket,
    )
    assert ordered(pairs_df) == expected


def test_transitive_near_duplicates_and_edge_cases(spark, broadcasts):
    rng = random.Random(20)
    words = generate_text(rng, 400).split()
    texts = [*EDGE_CASE_TEXTS, "TWO \t words", "a b c d", generate_text(rng, 40_000)]
    for _ in range(60):
        words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *[rows[20]] * 100,
        (None, texts[30]),
        (None, "without any id"),
        (900, "twin one"),
        (900, "TWIN one"),
    ]
    docs_df, (fingerprints, roots) = documents(spark, rows), brute_force(rows)
    assert (
        max(
            (fingerprints[row] ^ fingerprints[root]).bit_count()
            for row, root in roots.items()
        )
        > 2
    )

    actual = [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in simhash.find_near_duplicates(docs_df).collect()
    ]
    assert ordered(actual) == ordered(
        (row[0], fingerprints[row], roots[row][0]) for row in rows
    )
    assert ordered(
        assert_columns_preserved(simhash.drop_near_duplicates(docs_df), docs_df)
    ) == ordered(set(roots.values()))


def test_dedup_avoids_window_functions_and_shuffles_text_only_without_broadcast(
    spark, broadcasts, written_plans
):
    rows = [(1, "one and the same"), (2, "ONE and the same"), (3, "quite another text")]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts
    assert "Window" not in "".join(written_plans)
    assert ordered(deduped_df.select("doc_id", "text")) == [rows[0], rows[2]]


def test_handles_empty_table_and_rejects_unsupported_distance(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        simhash.links(spark.range(1).toDF("fingerprint"), 3)


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = [
        tuple(row)
        for row in queries.read(spark, small_dir).select("doc_id", "text").collect()
    ]
    fingerprints, roots = brute_force(rows)
    expected = [(row[0], f"{fingerprints[row]:016x}", roots[row][0]) for row in rows]
    assert ordered(queries.near_duplicate_groups(spark, small_dir)) == ordered(expected)
