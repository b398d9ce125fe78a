"""Batched suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending order. By the time
a group is processed, its members' shared prefix is their longest Lyndon prefix. That prefix is appended to the
prefix of each member's previous smaller suffix, which then moves to a new group directly above its old one.
Phase two visits the groups in ascending order and induces each group's order from the suffixes already sorted.
There is no lexicographic renaming or recursion, and each suffix is processed once per phase.

Groups within a string depend on each other, but groups of different strings are independent. Each step therefore
processes the next group of every string, so the work can be vectorized with NumPy.
"""

from typing import NamedTuple

import numpy as np

from stormledger.llm.ragged import (
    detect_row_changes,
    lengths_to_offsets,
    concat_ranges,
    runs,
)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix positions of each concatenated byte string, in lexicographic order of the suffixes."""
    suffix_groups = _SuffixGroups(data, lengths)
    steps = []
    lower_bounds = suffix_groups.bounds[:-1] + 1
    upper_bounds = suffix_groups.bounds[1:]
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = suffix_groups.below[upper_bounds[is_active]]
        steps.append(suffix_groups.finish(upper_bounds))

    total = suffix_groups.bounds[-1]
    rank = suffix_groups.group
    for members, copies, next_smaller in reversed(steps):
        groups = rank[members]
        starts, sizes = runs(detect_row_changes(groups))
        order = np.argsort(
            (groups + copies) * total + rank[next_smaller], kind="stable"
        )
        rank[members[order]] = concat_ranges(groups[starts], sizes)

    sentinel_counts = np.repeat(np.arange(1, len(lengths) + 1), lengths)
    suffixes = np.empty(len(data), np.int64)
    suffixes[rank[suffix_groups.is_byte] - sentinel_counts] = np.arange(len(data))
    return suffixes


class _FinishedSuffixes(NamedTuple):
    """Processed suffixes. Each consists of its Lyndon prefix ``copies + 1`` times, then the suffix at ``followers``."""

    members: np.ndarray
    copies: np.ndarray
    followers: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. Every string ends in a sentinel that is smaller than any byte.

    A group occupies a contiguous range of the suffix array and is identified by its start index. ``below`` maps
    an end index to its group. ``pool`` lists each group's members in text order. A suffix that changes group
    leaves a stale entry, which is skipped. ``previous`` and ``following`` form a doubly linked list of unprocessed
    suffixes in text order, so for the highest group they lead to the previous and next smaller suffix.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        self.bounds = lengths_to_offsets(lengths + 1)
        total = self.bounds[-1]
        self.is_byte = np.ones(total, bool)
        self.is_byte[self.bounds[1:] - 1] = False
        symbols = np.repeat(np.arange(len(lengths)) * 257, lengths + 1)
        symbols[self.is_byte] += data.astype(np.int64) + 1

        self.previous = np.arange(-1, total - 1)
        self.following = np.arange(1, total + 1)
        self.group, self.size, self.list_start, self.list_size = np.zeros(
            (4, total), np.int64
        )
        self.below = np.zeros(total + 1, np.int64)
        self.pool = np.zeros(2 * total, np.int64)
        self.pooled = 0

        order = np.argsort(symbols, kind="stable")
        starts, sizes = runs(detect_row_changes(symbols[order]))
        self._create(starts, order, starts, sizes)

    def finish(self, groups: np.ndarray) -> _FinishedSuffixes:
        """Process each string's highest remaining group, propagating its prefix to the previous smaller suffixes."""
        list_sizes = self.list_size[groups]
        members = self.pool[concat_ranges(self.list_start[groups], list_sizes)]
        members = members[self.group[members] == groups.repeat(list_sizes)]

        previous = self.previous[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = previous[1:] != members[:-1]
        heads, run_lengths = runs(is_run_start)
        tails = heads + run_lengths - 1
        parents = previous[heads]
        next_smaller = self.following[members[tails]]
        self.following[parents], self.previous[next_smaller] = next_smaller, parents

        in_bounds = self.is_byte[parents]
        self._promote(parents[in_bounds], run_lengths[in_bounds])
        return _FinishedSuffixes(
            members,
            tails.repeat(run_lengths) - np.arange(len(members)),
            next_smaller.repeat(run_lengths),
        )

    def _promote(self, parents: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, ordered by number of appended prefix copies."""
        old_groups = self.group[parents]
        order = np.argsort(old_groups * len(self.group) + repeat_counts, kind="stable")
        parents = parents[order]
        old_groups = old_groups[order]

        run_starts, n_moved = runs(detect_row_changes(old_groups))
        source_groups = old_groups[run_starts]
        n_remaining = self.size[source_groups] - n_moved
        self.size[source_groups] = n_remaining
        self.below[(source_groups + n_remaining)[n_remaining > 0]] = source_groups[
            n_remaining > 0
        ]

        starts, sizes = runs(detect_row_changes(old_groups, repeat_counts[order]))
        self._create(
            concat_ranges(source_groups + n_remaining, n_moved)[starts],
            parents,
            starts,
            sizes,
        )

    def _create(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group[members] = groups.repeat(sizes)
        self.size[groups] = self.list_size[groups] = sizes
        self.below[groups + sizes] = groups
        self.list_start[groups] = self.pooled + starts
        self.pool[self.pooled : self.pooled + len(members)] = members
        self.pooled += len(members)
