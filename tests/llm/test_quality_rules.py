import random
import re
from collections import Counter

import numpy as np

from stormledger.llm import decision_list, quality_rules, queries, queries_sql
from stormledger.llm.decision_list import Condition, DecisionList
from stormledger.session import create_small_df
from tests.comparing import ordered
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    sql_rows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_counts_and_base_rules_on_edge_cases_and_thresholds(spark):
    def unique_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        *EDGE_CASE_TEXTS,
        unique_words(49),
        unique_words(50),
        unique_words(25) + " a" * 25,
        unique_words(25) + " a" * 26,
        "a a a",
    ]
    texts += [
        "x\n\nx\n \n \nx \nx\r\nx",
        "#*$%&|<> @!",
        generate_text(random.Random(7), 100_000, "a b c d"),
        "z" * 300_000,
    ]
    rows = [*enumerate(texts), (None, unique_words(60)), (16, texts[16])]
    reference_rows = [(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    expected = [
        (*row, not row[-1], "base rules" if row[-1] else None) for row in reference_rows
    ]
    assert ordered(
        quality_rules.evaluate_quality(documents(spark, rows), DecisionList())
    ) == ordered(expected)


def test_32_bit_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on 32 bits of their hash.
    text = " ".join(f"w{i}" for i in range(300_000))
    quality_df = quality_rules.evaluate_quality(
        documents(spark, [(1, text), (2, f"{text} w7 w8 w9")]), DecisionList()
    )
    assert ordered(quality_df.select("doc_id", "n_repeat_words")) == [(1, 0), (2, 6)]


def test_decision_list_recovers_rules_from_noisy_labels_and_ignores_pure_noise():
    rng = np.random.default_rng(8)
    features = rng.random((4_000, 4))
    true_labels = (features[:, 0] > 0.9) | (
        (features[:, 1] <= 0.3) & (features[:, 2] > 0.6)
    )
    noise = rng.random(len(features)) < 0.03
    model = decision_list.fit_decision_list("abcd", features, true_labels ^ noise)
    rules = {
        frozenset((cond.feature, cond.above, round(cond.threshold, 1)) for cond in rule)
        for rule in model.rules
    }
    assert rules == {
        frozenset({("a", True, 0.9)}),
        frozenset({("b", False, 0.3), ("c", True, 0.6)}),
    }
    assert decision_list.fit_decision_list("abcd", features, noise) == DecisionList()
    assert (
        decision_list.fit_decision_list("abcd", features * 0, true_labels)
        == DecisionList()
    )


def test_first_match_reports_first_rule_and_uses_strict_greater_than(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 2),),
            (Condition("id", True, 0), Condition("id", False, 3)),
        )
    )
    assert ordered(spark.range(4).select("id", rules.first_match())) == list(
        enumerate([None, "id > 0 and id <= 3", "id > 0 and id <= 3", "id > 2"])
    )


def test_learned_rules_drop_unlabelled_low_quality_rows_and_keep_clean_rows(spark):
    rng = random.Random(9)
    transforms = [str.upper, lambda text: text.replace(" ", " | "), *[str] * 6]
    rows = [
        (doc_id, transforms[doc_id % 8](generate_text(rng, rng.randint(60, 120))))
        for doc_id in range(240)
    ]
    label_rows = [(doc_id, int(doc_id % 8 > 1)) for doc_id in range(160)]
    label_rows += [(2, 0), (3, 0), (3, 0), (None, 0), (4, None), (9_999, 0), (0, 0)]
    docs_df = documents(
        spark, [*rows, rows[2], (None, rows[3][1]), (300, None), (301, "")]
    )

    rules = quality_rules.fit_quality_rules(
        docs_df, labels(spark, label_rows), max_examples=150
    )
    filtered_df = quality_rules.drop_low_quality(docs_df, rules)
    clean_rows = [row for row in rows if row[0] % 8 > 1]
    assert ordered(assert_columns_preserved(filtered_df, docs_df)) == ordered(
        [*clean_rows, rows[2], (None, rows[3][1])]
    )


def test_empty_tables(spark):
    rules = quality_rules.fit_quality_rules(documents(spark, []), labels(spark, []))
    assert (
        rules == DecisionList()
        and quality_rules.evaluate_quality(documents(spark, []), rules).isEmpty()
    )


def test_sample_documents_match_sql_and_labels_without_udfs_or_shuffles(
    spark, data_dir
):
    quality_df = queries.quality_verdicts(spark, data_dir)
    rows = quality_df.collect()
    assert ordered(row[:7] for row in rows) == ordered(
        sql_rows(queries_sql.QUALITY_COUNTS_SQL, data_dir)
    )

    labels_by_id = dict(
        queries.read(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    labelled_rows = [
        row for row in rows if row.doc_id in labels_by_id and row.n_words >= 50
    ]
    assert (
        np.mean([row.kept == labels_by_id[row.doc_id] for row in labelled_rows]) > 0.95
    )
    plan = quality_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    # Trigrams are hashed once, with one sort for the hashes and one for the trigrams that share a hash.
    assert (plan.count("xxhash64("), plan.count("sort_array(")) == (1, 2)
