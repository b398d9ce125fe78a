"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, so decoding maps it to a
12-bit index. A word and its one-bit neighbours decode to at most six distinct indices.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, at least one segment
is identical. In each of the other two, some word is at most one bit away from both fingerprints. Each key therefore
combines one exact segment with the indices of the other two, at most one of which is a neighbour's index. This
produces up to 33 keys of about 45 bits, and such a pair is guaranteed to share at least one.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's high bits into its own index, then its neighbours'."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips
        ^ errors_by_syndrome[
            np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)
        ]
    ) >> _CHECK_BITS
    return np.array(
        [np.resize(list(dict.fromkeys(row)), 6) for row in corrections.tolist()],
        np.int16,
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word: its own, then its neighbours', padded by repetition."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTION_TABLE[
        _compute_syndromes(words)
    ]


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each signed 64-bit fingerprint, and the fingerprint index for each key."""
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    nearby_indices = [find_nearby_codeword_indices(segment) for segment in segments]
    segment_keys = []
    for segment_id, exact_segment in enumerate(segments):
        first = nearby_indices[segment_id - 1] << _INDEX_BITS
        second = nearby_indices[segment_id - 2]
        indices = np.hstack([first | second[:, :1], first[:, :1] | second[:, 1:]])
        segment_keys.append(
            ((exact_segment * len(segments) + segment_id) << 2 * _INDEX_BITS)[:, None]
            | indices
        )
    keys = np.sort(np.hstack(segment_keys), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], is_distinct.nonzero()[0]
