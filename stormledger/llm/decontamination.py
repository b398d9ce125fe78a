"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen
so that, for any placement of the allowed substitutions in a window, at least one mask avoids them all. Joining
documents to benchmark items on the seed therefore misses no overlap. Each candidate is then verified against
the surrounding words.

Items shorter than the window use lower-weight masks. Documents are seeded only with masks used by some item.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm import ragged
from stormledger.llm.batches import Batches, map_batches, slice_batches
from stormledger.llm.corpus import (
    KEY,
    doc_id,
    document_key,
    stage_table,
    row_as_struct,
    text_or_empty,
)
from stormledger.llm.words import split_words
from stormledger.session import broadcast_if_small

_MAX_SLICE_BYTES = 1 << 18
_MAX_WINDOW = 32
_SEED_SCHEMA = "seed long, signature long, place int, around array<long>, n_words int"

# Cap the Bloom filter at 2^22 blocks of 8 bytes. A very large benchmark only raises the false positive rate.
_MAX_FILTER_BITS = 22


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. ``masks`` must detect any ``window`` aligned words with up to ``substitutions`` changed."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        if (
            not 0 <= self.substitutions < self.window <= _MAX_WINDOW
            or max(map(len, self.masks)) > self.window
        ):
            raise ValueError(
                f"the window must hold the masks and substitutions, and at most {_MAX_WINDOW} words"
            )
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask avoids substitutions at the words {substituted}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within its window or shorter item."""
        return max(
            size - len(mask)
            for size in range(1, self.window + 1)
            for mask in self.masks_for(size)
        )

    def tolerated(self, size: int) -> int:
        """Return the substitution limit for ``size <= window`` words. By default 0 up to 5 words, and 1 up to 12."""
        return min((size + 1) * self.substitutions // (self.window + 1), size - 1)

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return masks that detect every overlap of ``size <= window`` words.

        A shorter item is split into two more blocks than its substitution limit, so at least two match exactly.
        """
        if size == self.window:
            return self.masks
        max_substitutions = self.tolerated(size)
        block_size = size // (max_substitutions + 2)
        if not max_substitutions or not block_size:
            return ("1" * (size - max_substitutions),)
        return tuple(
            "1" * block_size + "0" * block_size * gap + "1" * block_size
            for gap in range(max_substitutions + 1)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are case-insensitive runs of letters and digits. The output has ``doc_id``, ``item_id``, ``matched_words``
    (number of item words matched), ``coverage`` (fraction matched), and ``first_word`` and ``last_word`` (zero-based
    positions of the document's first and last matched words). An item shorter than the window is compared over its
    own length, with proportionally fewer substitutions (``SeedConfig.tolerated``). There is no minimum item length:
    a single-word item matches wherever it occurs.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows on either side count once.
    Null ids are preserved, and different texts with the same id are reported separately. Other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, seeding).drop(*KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeding: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop the rows for which ``find_overlaps`` reports an overlap, preserving all columns."""
    contaminated_keys = stage_table(
        _compute_overlaps(docs, benchmark, seeding).select(*KEY).distinct(),
        "contaminated",
    )
    keyed_docs = docs.select(row_as_struct(), *document_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), list(KEY), "left_anti"
    ).select("row.*")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeding: SeedConfig
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("item_hash"),
        text_or_empty(),
    )
    generate_item_seeds = partial(
        _generate_seeds, seeding, range(1, seeding.window + 1)
    )
    item_seeds = map_batches(
        items.distinct(),
        generate_item_seeds,
        f"item_id long, item_hash long, {_SEED_SCHEMA}",
    )
    item_seeds = stage_table(item_seeds, "benchmark-seeds")
    sizes = item_seeds.agg(
        F.collect_set(F.least("n_words", F.lit(seeding.window)))
    ).first()[0]

    texts = docs.select(doc_id(), *document_key(), text_or_empty())
    generate_doc_seeds = partial(
        _generate_seeds, seeding, sizes, bloom=_build_bloom_filter(item_seeds)
    )
    doc_seeds = map_batches(
        texts,
        generate_doc_seeds,
        f"doc_id long, doc_rank long, text_hash long, {_SEED_SCHEMA}",
    )
    renamed = item_seeds.withColumnsRenamed(
        {"place": "item_place", "around": "item_around", "n_words": "item_words"}
    )
    hits = doc_seeds.drop("signature", "n_words").join(renamed, "seed")
    verified_hits = _verify_hits(hits, seeding)

    def get_matched_positions(hit: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.lit(seeding.lead + seeding.window - 1))
        matched_offsets = F.filter(
            offsets, lambda offset: F.getbit(hit["matched"], offset) == 1
        )
        return F.transform(matched_offsets, lambda offset: hit["item_place"] + offset)

    matched = F.col("matched")
    context_start = F.col("place") - seeding.lead
    lowest_bit = F.bit_count(matched.bitwiseXOR(matched - 1)) - 1
    highest_bit = F.length(F.bin(matched)) - 1
    overlaps = verified_hits.groupBy(
        "doc_id", *KEY, "item_id", "item_hash", "item_words"
    ).agg(
        F.collect_set(F.struct("item_place", "matched")).alias("hits"),
        F.min(context_start + lowest_bit).cast("long").alias("first_word"),
        F.max(context_start + highest_bit).cast("long").alias("last_word"),
    )
    matched_words = F.size(
        F.array_distinct(F.flatten(F.transform("hits", get_matched_positions)))
    ).cast("long")
    coverage = (F.col("matched_words") / F.col("item_words")).alias("coverage")
    with_counts = overlaps.withColumn("matched_words", matched_words)
    return with_counts.select(
        *KEY, "doc_id", "item_id", "matched_words", coverage, "first_word", "last_word"
    )


def _verify_hits(hits: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Keep seed hits that are part of an overlap, adding a ``matched`` bitmask of its matching words near the seed."""
    doc_context = F.col("around")
    item_context = F.col("item_around")
    offsets = range(seeding.lead + seeding.window)

    def to_bitmask(flags: list[Column]) -> Column:
        return reduce(
            Column.__add__,
            (F.shiftleft(flag.cast("long"), i) for i, flag in enumerate(flags)),
        )

    present = to_bitmask(
        [(doc_context[i] != 0) & (item_context[i] != 0) for i in offsets]
    )
    equal = to_bitmask(
        [(doc_context[i] != 0) & (doc_context[i] == item_context[i]) for i in offsets]
    )
    compared = hits.select(
        "*", F.inline(F.array(F.struct(present.alias("present"), equal.alias("equal"))))
    )

    present, equal = F.col("present"), F.col("equal")
    item_words = F.col("item_words")
    min_matches = F.get(
        F.lit(
            [size - seeding.tolerated(size) for size in range(1, seeding.window + 1)]
        ),
        item_words - 1,
    )
    matched = F.when(
        (F.bit_count(present) == item_words) & (F.bit_count(equal) >= min_matches),
        equal,
    ).otherwise(0)
    for shift in range(seeding.lead + 1):
        window_mask = (1 << seeding.window) - 1 << shift
        is_match = (
            F.bit_count(equal.bitwiseAND(window_mask))
            >= seeding.window - seeding.substitutions
        )
        window_matches = F.when(
            is_match & (present.bitwiseAND(window_mask) == window_mask),
            equal.bitwiseAND(window_mask),
        ).otherwise(0)
        matched = matched.bitwiseOR(window_matches)
    return compared.withColumn("matched", matched).filter(F.col("matched") != 0)


def _generate_seeds(
    seeding: SeedConfig,
    sizes: Collection[int],
    batches: Batches,
    bloom: Broadcast | None = None,
) -> Iterator[dict]:
    """Yield seeds for overlaps of the given ``sizes``, with the non-text columns and surrounding word hashes.

    With ``bloom`` (documents), emit every seed that passes the filter. Without it (benchmark items), use only the
    masks for each item's own length.
    """
    context_offsets = np.arange(-seeding.lead, seeding.window)
    sizes_by_mask = {}
    for size in sizes:
        for mask in seeding.masks_for(size):
            sizes_by_mask.setdefault(mask, []).append(size)
    for batch in slice_batches(batches, "text", _MAX_SLICE_BYTES):
        words = split_words(batch["text"])
        n_words = np.diff(words.offsets)
        for mask, overlap_sizes in sizes_by_mask.items():
            seeds = np.full(
                max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64
            )
            for offset in _get_mask_offsets(mask):
                seeds = ragged.mix64(seeds + words.hashes[offset : offset + len(seeds)])
            positions = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            rows = ragged.find_segment_ids(words.offsets, positions)
            is_valid = positions + len(mask) <= words.offsets[rows + 1]
            if bloom is None:
                is_valid &= np.isin(np.minimum(n_words, seeding.window), overlap_sizes)[
                    rows
                ]
            positions, rows = positions[is_valid], rows[is_valid]
            context = words.around(positions[:, None] + context_offsets, rows).view(
                np.int64
            )
            yield {
                **{
                    name: batch[name].take(rows)
                    for name in batch.schema.names
                    if name != "text"
                },
                "seed": seeds[positions].view(np.int64),
                "signature": _compute_signatures(seeds[positions]).view(np.int64),
                "place": positions - words.offsets[rows],
                "around": pa.FixedSizeListArray.from_arrays(
                    context.ravel(), len(context_offsets)
                ),
                "n_words": n_words[rows],
            }


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter. A seed's high bits select the block that stores its signature."""
    index_bits = min(_MAX_FILTER_BITS, seeds.count().bit_length() + 2)
    block_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    populated_blocks = (
        seeds.groupBy(block_index)
        .agg(F.bit_or("signature").alias("signatures"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.uint64)
    blocks[populated_blocks["cell"].to_numpy()] = (
        populated_blocks["signatures"].to_numpy().view(np.uint64)
    )
    return seeds.sparkSession.sparkContext.broadcast(blocks)


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    signatures = _compute_signatures(seeds)
    seed_blocks = blocks[
        (seeds >> np.uint64(65 - len(blocks).bit_length())).view(np.int64)
    ]
    return (seed_blocks & signatures == signatures).nonzero()[0]


def _compute_signatures(seeds: np.ndarray) -> np.ndarray:
    bit_positions = (
        seeds >> np.uint64(shift) & np.uint64(63) for shift in (18, 24, 30)
    )
    return reduce(
        np.bitwise_or, (np.uint64(1) << position for position in bit_positions)
    )
