"""Tokenize texts into arrays of word hashes, ignoring case, punctuation and whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.llm import ragged
from stormledger.llm.batches import flatten_bytes

# Kana and Han characters. These scripts use no spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))

_CODE_POINT_BITS = 21


class TokenizedWords(NamedTuple):
    """Flattened words of a batch of texts. Hashes are nonzero. Starts and ends are code point offsets within each text."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def around(self, word_indices: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return the hashes for a matrix of ``word_indices``, with zero where an index is outside its row's text."""
        in_bounds = (word_indices >= self.offsets[text_indices, None]) & (
            word_indices < self.offsets[text_indices + 1, None]
        )
        return self.hashes.take(word_indices, mode="clip") * in_bounds


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts into runs of alphanumeric characters."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(
        str(data, "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    text_offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    lowercase_table, is_unspaced = _build_character_tables(code_points)
    chars = lowercase_table[code_points]

    in_word = chars != 0
    joinable = in_word & ~is_unspaced[code_points] if is_unspaced.any() else in_word
    continues_word = np.zeros(len(code_points) + 1, bool)
    continues_word[1:-1] = joinable[:-1] & joinable[1:]
    continues_word[text_offsets] = False
    starts = (in_word & ~continues_word[:-1]).nonzero()[0]
    ends = (in_word & ~continues_word[1:]).nonzero()[0] + 1

    lengths = ends - starts
    chars_with_position = (
        chars[in_word] + (ragged.concat_ranges(0, lengths) << _CODE_POINT_BITS)
    ).view(np.uint64)
    hashes = np.add.reduceat(
        ragged.mix64(ragged.mix64(chars_with_position)),
        ragged.lengths_to_offsets(lengths)[:-1],
    )
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[:-1].repeat(np.diff(word_offsets))
    return TokenizedWords(
        hashes | np.uint64(1), word_offsets, starts - text_starts, ends - text_starts
    )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the given code points: lowercase form (zero if not alphanumeric) and unspaced-script flag."""
    counts = np.bincount(code_points)
    lowercase_table = np.zeros(len(counts), np.int32)
    is_unspaced = np.zeros(len(counts), bool)
    for code_point in counts.nonzero()[0].tolist():
        if chr(code_point).isalnum():
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    for first, last in _UNSPACED_SCRIPT_RANGES:
        is_unspaced[first : last + 1] = True
    return lowercase_table, is_unspaced
