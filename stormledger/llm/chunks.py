"""Cached tokenization that encodes each distinct chunk of text once.

A chunk is a word plus its leading whitespace. Tokenizers that split on whitespace never cross a chunk
boundary, so a text's token ids are the concatenation of its chunks' token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from stormledger.llm import ragged
from stormledger.llm.batches import to_binary_array, flatten_bytes

# Slices of this size contain enough repeated words to justify the cost of a cache lookup.
SLICE_BYTES = 1 << 22

_CACHE_BYTES = 1 << 24
_ENCODED_AT_ONCE = 1 << 14

# Lookup table of the byte pairs that can end a UTF-8 whitespace character.
_ENDS_SPACE = np.zeros((256, 256), bool)
for _space in (
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
):
    _ENDS_SPACE[(..., *_space[-2:])] = True

# Maps chunks to their concatenated token ids and the token count of each chunk.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class ChunkCache:
    """Per-task cache of encoded chunks, cleared when full to bound memory usage."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._clear()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, text_offsets = self._look_up(texts)
        return ragged.sum_segments(self._lengths[cache_indices], text_offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        cache_indices, text_offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        return self._ids[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(self._lengths)[cache_indices], lengths
            )
        ], ragged.sum_segments(lengths, text_offsets)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._chunks.nbytes > _CACHE_BYTES:
            self._clear()
        chunks, text_offsets = _split_chunks(texts)
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary

        ids, lengths = [self._ids], [self._lengths]
        for start in range(num_cached, len(self._chunks), _ENCODED_AT_ONCE):
            new_chunks = self._chunks.slice(start, _ENCODED_AT_ONCE).cast(
                pa.large_string()
            )
            new_ids, new_lengths = self._encode(
                new_chunks.to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(new_ids.astype(np.uint32))
            lengths.append(new_lengths)
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return dict_encoded.indices.to_numpy()[num_cached:], text_offsets

    def _clear(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks and return it with each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    space_indices = ((data == 0x20) | (data == 0x0A)).nonzero()[0]
    follows_space = _ENDS_SPACE[
        data.take(space_indices - 2, mode="clip"),
        data.take(space_indices - 1, mode="clip"),
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~follows_space]] = is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
