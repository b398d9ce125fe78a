"""Detect license texts and notices, using winnowing to generate candidates and banded alignment to score them.

Each template's word n-gram hashes are winnowed to their sliding-window minima and stored in an inverted index.
Document n-grams found in the index vote for a template and a start position. Where enough votes agree, the template
is aligned with the text in a band around that position, allowing word substitutions, insertions and deletions.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stormledger.llm import ragged
from stormledger.llm.batches import Batches, to_list_array, map_batches, slice_batches
from stormledger.llm.corpus import doc_id, text_or_empty
from stormledger.llm.license_templates import Template, iter_standard_templates
from stormledger.llm.words import TokenizedWords, split_words

MIN_COVERAGE = 0.8
ALIGNMENT_BAND = 12

# Every task holds the templates in memory, so their size is capped. The full SPDX list is well below these limits.
MAX_TEMPLATE_WORDS = 60_000
MAX_TOTAL_WORDS = 5_000_000

_NGRAM_WORDS = 3
_MAX_WINDOW = 4
_MIN_VOTE_SHARE = 0.2
_ALIGNMENT_BATCH_SIZE = 1 << 13

# Pack each alignment into one integer so that taking the maximum also carries its metadata, with no traceback.
# Fields from high to low bits: score, required words matched, total words matched, start position in the band.
_SCORE = 1 << 44
_REQUIRED = 1 << 32
_MATCHED = 1 << 16
_MATCH = 2 * _SCORE + _MATCHED
_MISMATCH = -_SCORE
_GAP = -_SCORE

_RESULT_SCHEMA = "doc_id long, matches array<struct<license: string, coverage: double, start: long, end: long>>"


class _Matches(NamedTuple):
    """Parallel arrays of each alignment's row, template, score, coverage, and first and last word positions."""

    rows: np.ndarray
    templates: np.ndarray
    scores: np.ndarray
    coverages: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Matches":
        return _Matches(*(column[indexer] for column in self))


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
    band: int = ALIGNMENT_BAND,
) -> DataFrame:
    """Return each row's ``doc_id`` and the license ``matches`` in its full text, in order of appearance.

    Each match has the ``license``, its ``coverage`` (fraction of template words matched), and ``start`` and ``end``
    code point offsets (zero-based, end exclusive). Case, punctuation and layout are ignored. An alignment may drift
    by up to ``band`` words. Overlapping matches are resolved by highest score, then highest coverage, then template
    order. A full license therefore takes precedence over the grant or header it contains, while a standalone grant
    or header matches its own template.

    Null and empty texts have no matches. Rows are scanned independently without a shuffle, so duplicate rows and
    null ids are preserved. Other columns are ignored.
    """
    index = TemplateIndex(
        list(iter_standard_templates() if templates is None else templates)
    )

    def scan_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            hits = index.match(words, band)
            hits = _drop_overlapping_matches(
                hits.take(hits.coverages >= max(min_coverage, 1e-9)), len(words.hashes)
            )
            matches = to_list_array(
                np.searchsorted(hits.rows, np.arange(len(batch) + 1)),
                license=index.licenses.take(hits.templates),
                coverage=hits.coverages,
                start=words.starts[hits.firsts],
                end=words.ends[hits.lasts],
            )
            yield {"doc_id": batch["doc_id"], "matches": matches}

    return map_batches(
        docs.select(doc_id(), text_or_empty()), scan_batches, _RESULT_SCHEMA
    )


class TemplateIndex:
    """Tokenized templates with an inverted index from winnowed fingerprints to template positions."""

    def __init__(self, templates: list[Template]):
        self.licenses = pa.array(
            [license_id for license_id, _ in templates], pa.string()
        )
        self._words = words = split_words(
            pa.array([text for _, text in templates], pa.large_string())
        )
        self._sizes = sizes = np.diff(words.offsets)
        if (
            not len(sizes)
            or sizes.min() < _NGRAM_WORDS
            or sizes.max() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"there must be templates, each of {_NGRAM_WORDS} to {MAX_TEMPLATE_WORDS} words"
            )
        if sizes.sum() > MAX_TOTAL_WORDS:
            raise ValueError(f"the templates may have {MAX_TOTAL_WORDS} words in all")

        self._is_required = np.zeros(len(words.hashes), bool)
        ngram_hashes = ragged.hash_ngrams(words.hashes, _NGRAM_WORDS)
        positions_by_template = []
        for (_, text), start, end in zip(templates, words.offsets, words.offsets[1:]):
            for brace_match in re.finditer(r"\{[^{}]*\}", text):
                self._is_required[
                    slice(
                        *start
                        + np.searchsorted(words.starts[start:end], brace_match.span())
                    )
                ] = True
            positions_by_template.append(
                start + _winnow(ngram_hashes[start : end - _NGRAM_WORDS + 1])
            )
        self._required_counts = ragged.sum_segments(self._is_required, words.offsets)
        self._votes_needed = np.array(
            [_MIN_VOTE_SHARE * len(positions) for positions in positions_by_template]
        )

        positions = np.concatenate(positions_by_template)
        self._postings = positions[np.argsort(ngram_hashes[positions], kind="stable")]
        self._list_starts, self._list_sizes = ragged.runs(
            ragged.detect_row_changes(ngram_hashes[self._postings])
        )
        self._fingerprints = pd.Index(ngram_hashes[self._postings[self._list_starts]])

    def match(self, words: TokenizedWords, band: int) -> _Matches:
        """Return the best alignment for each candidate. Coverage is 0 if a required word is missing."""
        candidates = np.stack(self._candidates(words, band))
        chunks = np.array_split(
            candidates, candidates.shape[1] // _ALIGNMENT_BATCH_SIZE + 1, axis=1
        )
        return _Matches(
            *map(
                np.concatenate,
                zip(*(self._align(words, *chunk, band) for chunk in chunks)),
            )
        )

    def _drifts(self, templates: np.ndarray, band: int) -> np.ndarray:
        """Return each template's maximum drift, capped so a short template can't align with its next occurrence."""
        return np.minimum(band, self._sizes[templates] // 2)

    def _candidates(
        self, words: TokenizedWords, band: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate rows, templates and estimated start positions, ordered by descending template length."""
        list_ids = self._fingerprints.get_indexer(
            ragged.hash_ngrams(words.hashes, _NGRAM_WORDS)
        )
        positions = (list_ids >= 0).nonzero()[0]
        positions = positions[
            ragged.find_segment_ids(words.offsets, positions)
            == ragged.find_segment_ids(words.offsets, positions + _NGRAM_WORDS - 1)
        ]
        sizes = self._list_sizes[list_ids[positions]]
        postings = self._postings[
            ragged.concat_ranges(self._list_starts[list_ids[positions]], sizes)
        ]
        positions = positions.repeat(sizes)

        rows = ragged.find_segment_ids(words.offsets, positions)
        templates = ragged.find_segment_ids(self._words.offsets, postings)
        starts = positions - (postings - self._words.offsets[templates])
        order = np.lexsort((starts, rows, templates, -self._sizes[templates]))
        rows = rows[order]
        templates = templates[order]
        starts = starts[order]

        # Drop low-support votes: repeated phrases in a long license would otherwise merge adjacent occurrences.
        keys = (
            np.cumsum(ragged.detect_row_changes(templates, rows))
            * (len(words.hashes) + 2 * MAX_TEMPLATE_WORDS)
            + starts
        )
        radius = 2 * self._drifts(templates, band)
        nearby_votes = np.searchsorted(
            keys, keys + radius, side="right"
        ) - np.searchsorted(keys, keys - radius)
        has_support = nearby_votes >= self._votes_needed[templates]
        rows = rows[has_support]
        templates = templates[has_support]
        starts = starts[has_support]

        is_new_cluster = ragged.detect_row_changes(templates, rows)
        is_new_cluster[1:] |= np.diff(starts) > self._drifts(templates[1:], band)
        cluster_starts, votes = ragged.runs(is_new_cluster)
        median_indices = (cluster_starts + votes // 2)[
            votes >= self._votes_needed[templates[cluster_starts]]
        ]
        return rows[median_indices], templates[median_indices], starts[median_indices]

    def _align(
        self,
        words: TokenizedWords,
        rows: np.ndarray,
        templates: np.ndarray,
        starts: np.ndarray,
        band: int,
    ) -> _Matches:
        """Run banded Smith-Waterman one template word at a time, vectorized over candidates with words remaining."""
        sizes = self._sizes[templates]
        columns = np.arange(2 * band + 1)
        in_band = np.abs(columns - band) <= self._drifts(templates, band)[:, None]
        cells = np.zeros(in_band.shape, np.int64)
        best, best_end = np.zeros((2, len(rows)), np.int64)
        for step in range(sizes.max(initial=0)):
            n_active = (sizes > step).sum()
            template_positions = self._words.offsets[templates[:n_active], None] + step
            doc_hashes = words.around(
                starts[:n_active, None] - band + step + columns, rows[:n_active]
            )
            is_match = (doc_hashes == self._words.hashes[template_positions]) & in_band[
                :n_active
            ]
            match_scores = np.where(
                is_match,
                _MATCH + _REQUIRED * self._is_required[template_positions],
                _MISMATCH,
            )

            prev_cells = cells[:n_active]
            cells = (
                np.where(prev_cells >= _SCORE, prev_cells, step + columns)
                + match_scores
            )
            cells[:, :-1] = np.maximum(cells[:, :-1], prev_cells[:, 1:] + _GAP)
            cells = (
                np.maximum.accumulate(cells - _GAP * columns, axis=1) + _GAP * columns
            )

            improved = (cells.max(axis=1) > best[:n_active]).nonzero()[0]
            best[improved], best_end[improved] = cells[improved].max(
                axis=1
            ), step + cells[improved].argmax(axis=1)

        has_required_words = (
            best % _SCORE // _REQUIRED == self._required_counts[templates]
        )
        coverages = has_required_words * (best % _REQUIRED // _MATCHED) / sizes
        band_starts = starts - band
        return _Matches(
            rows,
            templates,
            best // _SCORE,
            coverages,
            band_starts + best % _MATCHED,
            band_starts + best_end,
        )


def _winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return the positions of sliding-window minima. Short templates use narrower windows to retain enough votes."""
    windows = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, min(_MAX_WINDOW, len(ngram_hashes) // 8 + 1)
    )
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _drop_overlapping_matches(matches: _Matches, word_count: int) -> _Matches:
    is_covered = np.zeros(word_count, bool)
    selected = []
    for match_index in np.lexsort(
        (matches.templates, -matches.coverages, -matches.scores)
    ).tolist():
        span = is_covered[matches.firsts[match_index] : matches.lasts[match_index] + 1]
        if not span.any():
            span[:] = True
            selected.append(match_index)
    selected = np.array(selected, np.int64)
    return matches.take(selected[np.argsort(matches.firsts[selected])])
