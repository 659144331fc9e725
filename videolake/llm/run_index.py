"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of text.

The more repetitive the texts are, the fewer runs of equal bytes their BWT has. The index stores a few integers
per run and samples the suffix array only at run boundaries (Gagie, Navarro and Prezza, "Fully functional suffix
trees and optimal text searching in BWT-runs bounded space", 2020).
"""

from collections.abc import Sequence

import numpy as np

from videolake.llm.anchors import sliding_uint64_view


class RunIndex:
    """An index over concatenated texts, each followed by a unique terminator symbol."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.lengths = np.array([len(text) for text in texts])
        self.terminators = np.cumsum(self.lengths + 1) - 1
        concatenated = b"\0".join(texts) + b"\0"
        symbols = np.frombuffer(concatenated, np.uint8).astype(np.int32) + len(texts)
        symbols[self.terminators] = np.arange(len(texts))

        bwt_positions = (_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[bwt_positions]
        self.borders = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True])
        first_samples = bwt_positions[self.borders[:-1]]
        last_samples = bwt_positions[self.borders[1:] - 1]

        # LF-mapping (one step backwards in the text) moves each run as a contiguous block to its sorted position.
        order = np.argsort(bwt[self.borders[:-1]], kind="stable")
        run_lengths = np.diff(self.borders)[order]
        self.shifts, self.match_above, self.match_below = np.zeros(
            (3, len(order)), np.int64
        )
        self.shifts[order] = np.cumsum(run_lengths) - run_lengths - self.borders[order]
        boundary_lcps = self._common_prefixes(
            concatenated, last_samples[order[:-1]], first_samples[order[1:]]
        )
        self.match_below[order[:-1]] = self.match_above[order[1:]] = boundary_lcps

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        All texts are traversed backwards in lockstep. The longest match is always with an adjacent suffix. Within
        a run, adjacent suffixes stay adjacent, so their longest common prefix (LCP) grows by one. At a run boundary
        the neighbour becomes a sampled suffix, whose LCP is precomputed.
        """
        rows = np.argsort(-self.lengths, kind="stable")
        ends = self.terminators[rows]
        active_counts = np.searchsorted(
            -self.lengths[rows], -np.arange(self.lengths.max())
        )
        match_lengths = np.zeros(self.terminators[-1] + 1, np.int64)
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        for step, count in enumerate(active_counts.tolist(), 1):
            rows = rows[:count]
            next_runs = self.borders.searchsorted(rows, "right")
            runs = next_runs - 1
            lcp_above = np.where(
                rows == self.borders[runs],
                self.match_above[runs],
                lcp_above[:count] + 1,
            )
            lcp_below = np.where(
                rows + 1 == self.borders[next_runs],
                self.match_below[runs],
                lcp_below[:count] + 1,
            )
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.shifts[runs]
        return match_lengths

    def _common_prefixes(
        self, concatenated: bytes, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        words = sliding_uint64_view(concatenated + bytes(7))
        remaining = np.repeat(self.terminators, self.lengths + 1) - np.arange(
            len(concatenated)
        )
        limits = np.minimum(remaining[left], remaining[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        while active.size:
            diff_bits = (
                words[left[active] + lengths[active]]
                ^ words[right[active] + lengths[active]]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
        return np.minimum(lengths, limits)


def long_matches(
    texts: Sequence[bytes], copy_counts: Sequence[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Return the maximal ranges (text index, start, end) covered by repeated substrings of `min_length` bytes.

    A text whose entry in `copy_counts` exceeds one is indexed once and treated as a full-length match of itself.
    """
    index = RunIndex(texts)
    offsets = index.terminators - index.lengths
    match_lengths = index.matching_statistics()
    match_lengths[offsets] = np.where(
        np.array(copy_counts) > 1, index.lengths, match_lengths[offsets]
    )
    positions = np.arange(len(match_lengths))
    covered = (
        np.maximum.accumulate(
            np.where(match_lengths >= min_length, positions + match_lengths, 0)
        )
        > positions
    )
    starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    text_ids = np.searchsorted(index.terminators, starts)
    return list(
        zip(
            text_ids.tolist(),
            (starts - offsets[text_ids]).tolist(),
            (ends - offsets[text_ids]).tolist(),
        )
    )


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes whose ranks are still tied."""
    ranks = symbols.astype(np.int64)
    tied = slots = np.arange(len(symbols))
    prefix_length = 1
    while tied.size:
        keys = (ranks[tied] << 32) | ranks.take(tied + prefix_length, mode="clip")
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        slots = slots[still_tied]
        prefix_length = 2 * prefix_length
    suffixes = np.empty_like(ranks)
    suffixes[ranks] = np.arange(len(ranks))
    return suffixes
