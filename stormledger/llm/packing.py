"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm import chunks, ragged
from stormledger.llm.batches import Batches, to_binary_array, map_batches, slice_batches
from stormledger.llm.corpus import (
    doc_id,
    stage_table,
    stage_lookup_table,
    row_as_struct,
    text_or_empty,
)
from stormledger.llm.packing_plan import Configuration, plan_sequences
from stormledger.llm.token_counts import BytePairEncoder
from stormledger.session import create_small_df

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, copies long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split it into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder and the others are full. Returns ``doc_id``, the zero-based ``piece`` index,
    its ``start`` offset in the document, its ``length`` and its token ``ids`` as little-endian uint32 values. The
    ids match the output of the ``tokenizers`` library. The file must define a byte-level BPE tokenizer that splits
    on whitespace.

    Null and empty texts produce one piece containing only the EOS token. Rows are processed independently, so
    duplicate rows produce duplicate pieces and null ids are preserved. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = BytePairEncoder(Path(tokenizer_file).read_text("utf-8"))

    def tokenize_and_split(batches: Batches) -> Iterator[dict]:
        cache = chunks.ChunkCache(encoder.encode)
        for batch in slice_batches(batches, "text", chunks.SLICE_BYTES):
            token_ids, token_counts = cache.ids(batch["text"])
            token_ids = np.insert(
                token_ids, np.cumsum(token_counts), eos_token_id
            ).astype("<u4")
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.arange(len(batch)).repeat(piece_counts)
            piece_indices = ragged.concat_ranges(0, piece_counts)
            end_offsets = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(end_offsets, capacity)
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": end_offsets - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    token_ids.view(np.uint8),
                    ragged.lengths_to_offsets(lengths) * token_ids.itemsize,
                ),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(doc_id(), text_or_empty()), tokenize_and_split, schema
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between pieces.

    Only the length histogram is collected to the driver. The broadcast plan has one row per configuration and
    length rather than per sequence. Each piece is matched to a slot by its rank among pieces of the same length.
    Ranks are computed within each partition, so common lengths cause no skew. The pieces themselves are shuffled
    only if the table of per-partition rank offsets is too large to broadcast.

    Pieces of equal length, including duplicate rows, are interchangeable and each get their own slot. All columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    sorted_df = pieces_df.select(
        row_as_struct(), F.col("length").cast("long")
    ).sortWithinPartitions("length")
    id_columns = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = stage_table(sorted_df.withColumns(id_columns), "pieces")

    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in indexed_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        demand[length] = count
    slots_df = create_small_df(
        pieces_df.sparkSession, _generate_slots(plan_sequences(demand)), _SLOT_SCHEMA
    )

    partition_counts_df = indexed_df.groupBy("length", "task").agg(
        F.min("serial").alias("first"), F.count("*").alias("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    rank_offsets_df = stage_lookup_table(
        partition_counts_df.select(
            "length", "task", (preceding_count - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    rank = F.col("serial") + F.col("shift")
    assigned_df = indexed_df.join(rank_offsets_df, ["length", "task"]).join(
        F.broadcast(slots_df), "length"
    )
    assigned_df = assigned_df.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )

    assigned_df = assigned_df.withColumn("place", rank - F.col("first_rank"))
    row = F.col("row").withField(
        "sequence_id", F.expr("first_sequence + place div copies")
    )
    row = row.withField("offset", F.expr("first_offset + place % copies * length"))
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and its ``doc_ids`` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.doc_id").alias("doc_ids")
    )


def _generate_slots(plan: Counter[Configuration]) -> Iterator[tuple]:
    """Yield one slot row per configuration and length, with the range of piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_sequences, first_sequence, copies, offset
            next_rank[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences
