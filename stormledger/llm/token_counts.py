"""Byte-pair encoding (BPE) token counts, with merges vectorized across pre-tokens using ragged arrays."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm import chunks, ragged
from stormledger.llm.batches import Batches, map_batches, slice_batches
from stormledger.llm.corpus import doc_id, text_or_empty
from stormledger.llm.pretokens import CHAR_TO_BYTE, PreTokenizer

TOKEN_LIMIT = 2048

# Tokenizer model options that affect tokenization but are not supported here.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Count tokens per document, matching the ``tokenizers`` library without truncating or adding tokens.

    ``tokenizer_file`` must define a byte-level BPE tokenizer that splits on whitespace. A special token in the
    text counts as one token. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag.

    Rows are counted independently, without a shuffle, so duplicate rows and null ids are preserved.
    Null and empty texts have zero bytes and zero tokens. Other columns are ignored.
    """
    encoder = BytePairEncoder(Path(tokenizer_file).read_text("utf-8"))

    def add_token_counts(batches: Batches) -> Batches:
        cache = chunks.ChunkCache(encoder.encode)
        for batch in slice_batches(batches, "text", chunks.SLICE_BYTES):
            yield batch.append_column("n_tokens", cache.counts(batch["text"]))

    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "n_bytes", F.octet_length("text")
    )
    token_counts = map_batches(
        texts, add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


class BytePairEncoder:
    """A BPE encoder that stores a tokenizer file's vocabulary and merges as arrays."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or any(map(model.get, _MODEL_OPTIONS)):
            raise ValueError("only a plain byte-pair encoding is supported")
        self._pretokenizer = PreTokenizer(tokenizer_json)

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner, self._final = np.zeros((2, 256), np.int64)
        for char, byte in CHAR_TO_BYTE.items():
            self._inner[byte], self._final[byte] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        pretokens, offsets, special_tokens = self._pretokenizer.split(texts)
        byte_values = np.frombuffer(b"".join(pretokens), np.uint8)
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        last_indices = np.cumsum(lengths) - 1
        symbols = self._inner[byte_values]
        symbols[last_indices] = self._final[byte_values[last_indices]]
        symbols[last_indices[list(special_tokens)]] = list(special_tokens.values())
        ids, counts = self.merge(symbols, lengths)
        return ids, ragged.sum_segments(counts, np.array(offsets))

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty sequences, returning the merged symbols and their count per sequence.

        Each iteration merges every occurrence of each sequence's lowest-ranked pair, resolving overlaps from
        left to right. Sequences with no mergeable pair are dropped from the working arrays, and ranks are
        recomputed only for pairs adjacent to a merge.
        """
        no_merge_rank = len(self._pairs)
        offsets = ragged.lengths_to_offsets(lengths)
        result = symbols.copy()
        keep_mask = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))

        while len(lengths):
            active_offsets = ragged.lengths_to_offsets(lengths)
            ranks[active_offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            is_active = (min_ranks < no_merge_rank).repeat(lengths)
            merge_starts = (is_active & (ranks == min_ranks.repeat(lengths))).nonzero()[
                0
            ]
            _, run_lengths = ragged.runs(
                ragged.detect_row_changes(merge_starts - np.arange(len(merge_starts)))
            )
            merge_starts = merge_starts[ragged.concat_ranges(0, run_lengths) % 2 == 0]

            result[positions[merge_starts]] = self._merged[ranks[merge_starts]]
            keep_mask[positions[merge_starts + 1]] = is_active[merge_starts + 1] = False
            ranks[merge_starts] = ranks[merge_starts - 1] = -1
            lengths = (
                lengths - np.diff(np.searchsorted(merge_starts, active_offsets))
            )[min_ranks < no_merge_rank]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = (ranks[:-1] < 0).nonzero()[0]
            ranks[stale] = self._ranks(
                result[positions[stale]], result[positions[stale + 1]]
            )
        return result[keep_mask], ragged.sum_segments(keep_mask, offsets)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, len(self._pairs), ranks)
