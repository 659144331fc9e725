"""Content-defined anchors (winnowing fingerprints) for matching identical text windows.

A window's anchor is its fixed-length substring with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows share an anchor, as do most adjacent windows.
"""

from collections.abc import Callable, Iterator

import numpy as np

_WINDOWS_PER_STEP = 1 << 16
_POSITION_BITS = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    text: bytes, window_size: int, num_candidates: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Group consecutive window offsets into runs that share an anchor.

    Each window has `num_candidates` candidate substrings, which is also the maximum run length. Yields the anchor
    hash, the run's start and exclusive end offsets, and whether the anchor repeats within the run's windows.
    """
    for base in range(0, len(text) - window_size + 1, _WINDOWS_PER_STEP):
        hashes = _hash_substrings(
            text[base : base + _WINDOWS_PER_STEP + window_size - 1],
            window_size - num_candidates + 1,
        )
        ranks = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = (
            _combine_by_doubling(ranks, 1, num_candidates, np.minimum) & _POSITION_BITS
        ).view(np.int64)
        anchors = hashes[anchor_positions]
        boundaries = np.concatenate(
            ([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)])
        )
        repeat_flags = (
            anchor_positions[boundaries[:-1]] != anchor_positions[boundaries[1:] - 1]
        ).tolist()
        offsets = (boundaries + base).tolist()
        for anchor, start, end, is_repeated in zip(
            anchors[boundaries[:-1]].view(np.int64).tolist(),
            offsets,
            offsets[1:],
            repeat_flags,
        ):
            for run_start in range(start, end, num_candidates):
                yield anchor, run_start, min(
                    end, run_start + num_candidates
                ), is_repeated


def sliding_uint64_view(text: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    words = sliding_uint64_view(text) if width == 8 else np.frombuffer(text, np.uint8)
    return _mix_bits(
        _combine_by_doubling(
            words.astype(np.uint64),
            width,
            length,
            lambda left, right: _mix_bits(left) + right,
        )
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ (values >> 29)


def _combine_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
