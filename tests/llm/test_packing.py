import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormledger.llm import packing, queries
from stormledger.llm.corpus import resolve_tokenizer_path
from stormledger.llm.packing_plan import (
    ConfigurationProgram,
    pack_best_fit,
    plan_sequences,
)
from tests.comparing import ordered
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(token_ids), 0, -capacity)[::-1]]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_packed_sequences(packed_rows, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the rows by sequence ID."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def assert_plan_matches_demand(plan, demand):
    planned_counts = sum(
        count * histogram(lengths, len(demand) - 1) for lengths, count in plan.items()
    )
    assert (planned_counts == demand).all() and all(
        0 < sum(lengths) < len(demand) for lengths in plan
    )


def test_linear_program_finds_optimum_where_best_fit_is_suboptimal():
    demand = histogram([51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200, 100)
    plan = plan_sequences(demand)
    assert_plan_matches_demand(plan, demand)
    assert ConfigurationProgram(demand).sequences() == pytest.approx(900, rel=0.01)
    assert plan.total() <= 903 and pack_best_fit(demand, Counter()).total() == 1_100


@pytest.mark.parametrize(
    ("lengths", "capacity", "sequences"),
    [
        ([1], 1, 1),
        ([1] * 1_000, 64, 16),
        ([513] * 99, 1_024, 99),
        ([22] * 99, 64, 50),
        ([64] * 9 + [5, 59], 64, 10),
    ],
)
def test_handles_skewed_histograms(lengths, capacity, sequences):
    plan = plan_sequences(histogram(lengths, capacity))
    assert_plan_matches_demand(plan, histogram(lengths, capacity))
    assert plan.total() == sequences


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    demand = (
        histogram(np.random.default_rng(5).integers(20, 70, 10_000), 128) * 1_000_003
    )
    plan = plan_sequences(demand)
    assert_plan_matches_demand(plan, demand)
    assert len(plan) < 20_000 and plan.total() < 1.002 * (demand @ np.arange(129)) / 128


def test_edge_case_rows_round_trip_through_packing(spark, broadcasts):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127, 128)),
        generate_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), *[(3, "the same row")] * 200, (None, "no id")]
    pieces = packing.tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 64
    )
    extra_columns = {
        name: F.lit("mine")
        for name in ("row", "serial", "task", "place", "copies", "offset")
    }
    packed_df = packing.pack_pieces(pieces.withColumns(extra_columns), 64)
    assert (
        "hashpartitioning"
        not in packed_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts

    packed_rows = packed_df.collect()
    assert ordered(row[:5] for row in packed_rows) == ordered(expected_pieces(rows, 64))
    assert {
        row[name] for row in packed_rows for name in extra_columns if name != "offset"
    } == {"mine"}
    assert ordered(packing.assemble_sequences(packed_df)) == ordered(
        (
            sequence_id,
            b"".join(row.ids for row in sequence_rows),
            [row.doc_id for row in sequence_rows],
        )
        for sequence_id, sequence_rows in validate_packed_sequences(
            packed_rows, 64
        ).items()
    )


def test_handles_empty_table_and_rejects_invalid_piece_lengths(spark):
    empty_df = documents(spark, [])
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(
            empty_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )
    ).isEmpty()
    pieces = documents(
        spark, [(None, ""), (0, ""), (9, ""), (8, "")]
    ).withColumnRenamed("doc_id", "length")
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(pieces, 8)
    assert packing.pack_pieces(pieces.filter("length = 8"), 8).first()[2:] == (
        *CLASHING_NAMES,
        0,
        0,
    )


def test_packs_sample_documents(spark, small_dir):
    rows = queries.read(spark, small_dir).select("doc_id", "text").collect()
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1_024)
    ]
    assert ordered(row[:5] for row in packed_rows) == ordered(expected)
    baseline = pack_best_fit(
        histogram([row.length for row in packed_rows], 1_024), Counter()
    )
    assert len(validate_packed_sequences(packed_rows, 1_024)) <= baseline.total() + 1
