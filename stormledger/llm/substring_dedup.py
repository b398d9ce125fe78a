"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* is its minimizer: the smallest hash among its
shorter n-grams. Consecutive windows that share an anchor form a *piece*. Equal windows have equal anchors, so
each anchor's pieces form a shard that can be searched independently: equal windows are adjacent in its suffix array.

Three optimizations keep shards small even in a highly repetitive corpus. All are decided from fingerprints,
before any text is shuffled, and none affects the result:

* A piece with a unique anchor is skipped, since it has nothing to match.
* Only the earliest of several identical pieces is searched. The rest are marked as duplicates.
* A hot anchor with too many distinct pieces (boilerplate, for example) is split into one anchor per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stormledger.llm import ragged
from stormledger.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    coalesce_batches,
    to_list_array,
    map_batches,
    slice_batches,
    rebatch_by_key,
)
from stormledger.llm.corpus import KEY, doc_id, document_key, stage_table, text_or_empty
from stormledger.llm.suffix_array import build_suffix_arrays

MIN_BYTES = 100
MAX_SHARD_PIECES = 32

_BLOCK_WINDOWS = 1 << 16
_SIFTED_PIECES = 1 << 18
_SORTED_BYTES = 1 << 18

_PLACE = (*KEY, "start")
_SPAN = "doc_rank long, text_hash long, start int, size int"
_PIECE = f"{_SPAN}, anchor long, digest long, variants int"
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Sentinel values for ``variants``, which otherwise holds the number of distinct pieces per anchor.
_UNDECIDED, _COPY, _CROWDED = 0, -1, -2


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_shard_pieces: int = MAX_SHARD_PIECES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (zero-based,
    end-exclusive) and the ``kept`` bytes. ``kept`` is binary because a removal may split a UTF-8 character.

    Occurrences are ordered by document id, then byte offset. Matches may overlap but never span documents.
    Nothing is removed from null, empty or short texts, and long texts are not truncated. Null ids sort last,
    different texts with the same id are ordered by hash, and duplicate rows count as one document and get
    the same result. Other columns are ignored. ``max_shard_pieces`` affects performance only.
    """
    if min_bytes < 1 or max_shard_pieces < 1:
        raise ValueError("min_bytes and max_shard_pieces must be positive")
    texts = docs.select(
        doc_id(), *document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    spans = _find_repeated_spans(texts.drop("doc_id"), min_bytes, max_shard_pieces)
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "size")).alias("repeats")
    )
    texts_with_spans = texts.join(spans_by_doc, list(KEY), "left").drop(*KEY)
    return map_batches(
        texts_with_spans,
        lambda batches: map(_remove_spans, slice_batches(batches, "bytes")),
        _RESULT,
    )


def _find_repeated_spans(texts: DataFrame, window: int, max_pieces: int) -> DataFrame:
    """Return possibly overlapping byte ranges whose union covers exactly the repeated windows."""
    variants = F.col("variants")
    full_texts = texts.withColumn("start", F.lit(0))
    candidates = stage_table(
        _find_candidate_pieces(
            full_texts, window, max(1, window * 8 // 25), max_pieces
        ),
        "piece-verdicts",
    )
    pieces = stage_table(
        _with_piece_bytes(candidates.filter(variants != _COPY), texts), "pieces"
    )

    shards = (
        pieces.filter(variants > 1)
        .repartition("anchor")
        .sortWithinPartitions("variants", "anchor", *_PLACE)
    )
    shard_spans = map_batches(shards, partial(_search_shards, window=window), _SPAN)
    split_pieces = _find_candidate_pieces(
        pieces.filter(variants == _CROWDED).select(*_PLACE, "bytes"),
        window,
        window,
        None,
    )
    return shard_spans.unionByName(
        candidates.unionByName(split_pieces)
        .filter(variants == _COPY)
        .select(*shard_spans.columns)
    )


def _find_candidate_pieces(
    texts: DataFrame, window: int, anchor_bytes: int, max_pieces: int | None
) -> DataFrame:
    """Return the pieces that share an anchor. They are also classified before the shuffle to avoid hot keys."""

    def classify_before_shuffle(batches: Batches) -> Batches:
        piece_batches = (
            pieces
            for batch in batches
            for pieces in _fingerprint_pieces(batch, window, anchor_bytes)
        )
        for pieces in coalesce_batches(piece_batches, _SIFTED_PIECES):
            pending, resolved = _split_pending_and_resolved(pieces, max_pieces)
            yield pending
            yield _replace_columns(
                resolved,
                anchor=sum(
                    resolved[name].to_numpy().astype(np.int64) for name in _PLACE
                ),
            )

    def classify_after_shuffle(batches: Batches) -> Batches:
        carryover = []
        for pieces in coalesce_batches(batches, _SIFTED_PIECES // 4):
            pending, resolved = _split_pending_and_resolved(
                pa.concat_batches([*carryover, pieces]), max_pieces
            )
            anchors = pending["anchor"].to_numpy()
            is_last_anchor = anchors == pieces["anchor"][-1].as_py()
            carryover = [pending.filter(is_last_anchor)]
            yield from (
                resolved,
                _count_variants(pending.filter(~is_last_anchor), max_pieces),
            )
        yield from (_count_variants(pieces, max_pieces) for pieces in carryover)

    by_anchor = (
        map_batches(texts, classify_before_shuffle, _PIECE)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        by_anchor, classify_after_shuffle, f"{_SPAN}, anchor long, variants int"
    )


def _fingerprint_pieces(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint pieces block by block. A piece ends when its anchor leaves the window or a smaller hash enters."""
    data, offsets = flatten_bytes(texts["bytes"])
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1]
        hashes = ragged.hash_ngrams(block, anchor_bytes)
        anchors = ragged.sliding_minimum(hashes, window - anchor_bytes + 1)
        is_piece_start = ragged.detect_row_changes(anchors)
        is_piece_start[1:] |= anchors[:-1] == hashes[: len(anchors) - 1]
        is_piece_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(anchors)]
                    )
                )
            ]
            - block_start
        ] = True

        starts, counts = ragged.runs(is_piece_start)
        rows = ragged.find_segment_ids(offsets, block_start + starts)
        in_bounds = block_start + starts + window <= offsets[rows + 1]
        starts, sizes, rows = (
            starts[in_bounds],
            counts[in_bounds] + window - 1,
            rows[in_bounds],
        )
        content = block.tobytes()
        digests = [
            xxh3_64_intdigest(content[start:end])
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
        yield pa.record_batch(
            {
                **{name: texts[name].to_numpy()[rows] for name in KEY},
                "start": (
                    texts["start"].to_numpy()[rows]
                    + block_start
                    + starts
                    - offsets[rows]
                ).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "variants": np.full(len(starts), _UNDECIDED, np.int32),
            }
        )


def _split_pending_and_resolved(
    pieces: pa.RecordBatch, max_pieces: int | None
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split pieces into pending ones, sorted by anchor, and resolved ones that later input cannot affect.

    A hot anchor keeps ``max_pieces + 1`` pieces pending, so later passes also detect it as hot.
    Duplicate input rows produce the same piece at the same position; only one is kept.
    """
    is_resolved = pieces["variants"].to_numpy() != _UNDECIDED
    sort_keys = ("anchor", "digest", *_PLACE)
    pending = pieces.filter(~is_resolved).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    pending = pending.filter(
        ragged.detect_row_changes(*(pending[name].to_numpy() for name in sort_keys))
    )

    anchors = pending["anchor"].to_numpy()
    is_first = ragged.detect_row_changes(anchors, pending["digest"].to_numpy())
    statuses = np.where(is_first, _UNDECIDED, _COPY)
    if max_pieces:
        dense_rank = np.cumsum(is_first)
        starts, counts = ragged.runs(ragged.detect_row_changes(anchors))
        statuses[
            is_first & (dense_rank - dense_rank[starts].repeat(counts) > max_pieces)
        ] = _CROWDED
    newly_resolved = _replace_columns(pending, variants=statuses).filter(
        statuses != _UNDECIDED
    )
    return pending.filter(statuses == _UNDECIDED), pa.concat_batches(
        [pieces.filter(is_resolved), newly_resolved]
    )


def _count_variants(pieces: pa.RecordBatch, max_pieces: int | None) -> pa.RecordBatch:
    """Set ``variants`` from each anchor's distinct piece count and drop singletons. Requires complete anchor groups."""
    _, counts = ragged.runs(ragged.detect_row_changes(pieces["anchor"].to_numpy()))
    variants = counts.repeat(counts)
    if max_pieces:
        variants[variants > max_pieces] = _CROWDED
    return _replace_columns(pieces, variants=variants).filter(variants != 1)


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's bytes. Texts are deduplicated first so that duplicate rows don't inflate a shard."""
    piece_list = F.collect_list(F.struct("start", "size", "anchor", "variants")).alias(
        "pieces"
    )
    joined = texts.dropDuplicates(list(KEY)).join(
        pieces.groupBy(*KEY).agg(piece_list), list(KEY)
    )
    content = F.substring("bytes", F.col("start") + 1, F.col("size"))
    return (
        joined.select(*KEY, "bytes", F.inline("pieces"))
        .withColumn("bytes", content)
        .drop("size")
    )


def _search_shards(batches: Batches, window: int) -> Iterator[dict]:
    """Find the repeated windows in each shard. A shard's pieces must be contiguous and in corpus order."""
    for pieces in rebatch_by_key(
        slice_batches(batches, "bytes", _SORTED_BYTES), "anchor"
    ):
        data, offsets = flatten_bytes(pieces["bytes"])
        shard_starts, counts = ragged.runs(
            ragged.detect_row_changes(pieces["anchor"].to_numpy())
        )
        suffixes = build_suffix_arrays(
            data, offsets[shard_starts + counts] - offsets[shard_starts]
        )

        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            ragged.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        ] = True
        suffixes = suffixes[is_duplicate[suffixes]]
        prefixes = (
            np.lib.stride_tricks.sliding_window_view(data, window)[suffixes]
            .view(f"S{window}")
            .ravel()
        )
        group_starts, _ = ragged.runs(ragged.detect_row_changes(prefixes))
        is_duplicate[np.minimum.reduceat(suffixes, group_starts)] = False

        positions = is_duplicate.nonzero()[0]
        rows = ragged.find_segment_ids(offsets, positions)
        run_starts, counts = ragged.runs(
            ragged.detect_row_changes(positions - np.arange(len(positions)), rows)
        )
        rows = rows[run_starts]
        yield {
            **{name: pieces[name].to_numpy()[rows] for name in KEY},
            "start": pieces["start"].to_numpy()[rows]
            + positions[run_starts]
            - offsets[rows],
            "size": counts + window - 1,
        }


def _remove_spans(texts: pa.RecordBatch) -> dict:
    """Merge each text's repeated spans into maximal ranges and remove those bytes."""
    data, offsets = flatten_bytes(texts["bytes"])
    spans = texts["repeats"].flatten()
    rows = np.repeat(
        np.arange(len(texts)), texts["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    starts = offsets[rows] + spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(
        (starts + spans.field("size").to_numpy())[order]
    )

    is_range_start = ragged.detect_row_changes(rows)
    is_range_start[1:] |= starts[1:] > max_ends[:-1]
    run_starts, counts = ragged.runs(is_range_start)
    rows = rows[run_starts]
    starts = starts[run_starts]
    ends = max_ends[run_starts + counts - 1]

    range_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    kept_bytes = np.delete(data, ragged.concat_ranges(starts, ends - starts))
    return {
        "doc_id": texts["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": to_list_array(
            range_offsets, start=starts - offsets[rows], end=ends - offsets[rows]
        ),
        "kept": to_binary_array(
            kept_bytes,
            offsets - ragged.lengths_to_offsets(ends - starts)[range_offsets],
        ),
    }


def _replace_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.schema.names}
    ).cast(batch.schema)
