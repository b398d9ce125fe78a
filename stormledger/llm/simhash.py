"""Near-duplicate detection using SimHash fingerprints, Golay-code bucketing and connected components."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stormledger.llm import golay
from stormledger.llm.batches import Batches, map_batches, slice_batches
from stormledger.llm.corpus import (
    KEY,
    doc_id,
    document_key,
    fits_broadcast,
    stage_table,
    stage_lookup_table,
    row_as_struct,
    text_or_empty,
)
from stormledger.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 64

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id``
    (the smallest id in the group). Text is split on ASCII whitespace, and only A-Z is lowercased.
    A fingerprint bit is set if it is set in more than half of the shingle hashes, so ties give zero.

    A text shorter than ``shingle_words`` forms a single shingle. Null and empty texts have fingerprint zero and
    are matched like any other. Long texts are not truncated. Duplicate rows share a group. Null ids sort last,
    so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    components = _find_group_representatives(fingerprints, max_distance).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return fingerprints.join(stage_table(components, "groups"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` group, preserving all columns.

    Ties between different texts with the same id are broken by text hash. Duplicate rows are reduced to one.
    The corpus is shuffled only if the duplicate keys are too large to broadcast.
    """
    duplicate_keys = _find_duplicate_keys(
        _fingerprints(docs, shingle_words), max_distance
    )
    keyed_docs = docs.select(row_as_struct(), *document_key())
    join_keys = list(KEY)
    if not fits_broadcast(duplicate_keys):
        return (
            keyed_docs.dropDuplicates(join_keys)
            .join(duplicate_keys.filter(~F.col("leads")), join_keys, "left_anti")
            .select("row.*")
        )

    deduplicated = keyed_docs.join(F.broadcast(duplicate_keys), join_keys, "left_anti")
    representative_keys = duplicate_keys.filter("leads")
    if not representative_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                F.broadcast(representative_keys), join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")


def links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are bucketed by Golay key and compared within each bucket. Those in buckets larger than
    ``max_bucket_size`` are rebucketed by their exact one-bit neighbours, so at most 65 share a key. This bounds
    the work per fingerprint regardless of group size, without missing any pair. Bucket sizes are computed by
    partial aggregation, so no single task ever holds an oversized bucket.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {golay.MAX_DISTANCE}")
    keyed = map_batches(
        fingerprints.select("fingerprint"),
        _explode_fuzzy_keys,
        "key long, fingerprint long",
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    candidates = stage_table(
        keyed.join(stage_lookup_table(bucket_sizes, "bucket-sizes"), "key"), "buckets"
    )

    flip_masks = [
        F.lit(0).cast("long"),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)),
    ]
    oversized = (
        candidates.filter(F.col("size") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    neighbours = oversized.withColumn("key", F.explode(F.array(*flip_masks)))
    rebucketed = neighbours.withColumn(
        "key", F.col("key").bitwiseXOR(F.col("fingerprint"))
    )
    buckets = (
        candidates.filter(F.col("size") <= max_bucket_size)
        .drop("size")
        .unionByName(rebucketed)
    )

    a, b = F.col("a"), F.col("b")
    pairs = buckets.toDF("key", "a").join(buckets.toDF("key", "b"), "key")
    return (
        pairs.filter((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select("a", "b")
        .distinct()
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of a UTF-8 text."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            fingerprints = np.array(
                [
                    fingerprint(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ],
                np.uint64,
            )
            yield batch.append_column("fingerprint", fingerprints.view(np.int64))

    texts = docs.select(
        doc_id(), *document_key(), text_or_empty().cast("binary").alias("text")
    )
    return stage_table(
        map_batches(
            texts,
            add_fingerprints,
            "doc_id long, doc_rank long, text_hash long, fingerprint long",
        ),
        "prints",
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its group representative, ``leader``. Duplicates are combined before any shuffle."""
    first_doc = F.min(F.struct(*KEY, "doc_id")).alias("first")
    nodes = stage_table(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-prints"
    )
    labels = connected_components(
        stage_table(links(nodes, max_distance), "links")
    ).toDF("fingerprint", "group")
    members = stage_table(nodes.join(labels, "fingerprint", "left"), "members")

    linked = members.filter(F.col("group").isNotNull())
    representatives = stage_table(
        linked.groupBy("group").agg(F.min("first").alias("leader")), "leaders"
    )
    singletons = members.filter(F.col("group").isNull()).select(
        "fingerprint", F.col("first").alias("leader")
    )
    return (
        linked.join(representatives, "group")
        .select("fingerprint", "leader")
        .unionByName(singletons)
    )


def _find_duplicate_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``KEY`` of each document with rows to drop. ``leads`` marks representatives, which keep one row."""
    representatives = (
        _find_group_representatives(fingerprints, max_distance)
        .select("leader.*")
        .select(*KEY, F.lit(True).alias("leads"))
    )
    flagged_keys = fingerprints.select(*KEY, F.lit(False).alias("leads")).unionByName(
        representatives
    )
    key_counts = flagged_keys.groupBy(*KEY).agg(
        F.count_if(~F.col("leads")).alias("rows"), F.bool_or("leads").alias("leads")
    )
    return stage_table(
        key_counts.filter(~F.col("leads") | (F.col("rows") > 1)).drop("rows"), "surplus"
    )


def _explode_fuzzy_keys(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.generate_fuzzy_keys(fingerprints)
        yield {"key": keys, "fingerprint": fingerprints[row_indices]}
