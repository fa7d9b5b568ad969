"""Split texts into overlapping segments so that identical windows get the same key.

A window's anchor is its minimiser (Roberts et al., 2004): the fixed-length substring with the
smallest hash. It depends only on the window's content, and adjacent windows usually share it. A
segment covers consecutive windows with the same anchor, so each window is in exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import mix, concat_ranges, run_offsets
from daybook.llm.words import GOLDEN_RATIO

MOST_WINDOWS = 512
CHUNK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """Byte spans with their anchor hashes, and whether each anchor recurs within its run."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Segments:
    """Return segments covering all ``window``-byte windows, keyed by ``anchor``-byte minimisers."""
    n_windows = max(len(data) - window + 1, 0)
    change_points = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, CHUNK_WINDOWS):
        positions, chunk_hashes = _find_minimisers(
            data[start : start + CHUNK_WINDOWS + window], window, anchor
        )
        # Chunks overlap by one window to detect a minimiser change at the chunk boundary.
        change_points.append(start + positions[bool(start) :])
        hashes.append(chunk_hashes[bool(start) :])
    change_points = np.concatenate(change_points)
    hashes = np.concatenate(hashes)

    text_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, text_stops]))
    starts, stops = boundaries[:-1], boundaries[1:]
    text_ids = np.searchsorted(offsets[:-1], starts, side="right") - 1
    is_valid = (starts < stops) & (starts < text_stops[text_ids])
    starts = starts[is_valid]
    stops = stops[is_valid]
    text_ids = text_ids[is_valid]
    anchors = hashes[np.searchsorted(change_points, starts, side="right") - 1]

    # Periodic text repeats the same anchor at successive positions, which forms one long run.
    runs = run_offsets(text_ids, anchors)
    starts = starts[runs[:-1]]
    stops = stops[runs[1:] - 1]
    segments_per_run = -((starts - stops) // MOST_WINDOWS)
    run_ids = np.repeat(np.arange(len(starts)), segments_per_run)
    segment_starts = starts[run_ids] + MOST_WINDOWS * concat_ranges(0, segments_per_run)
    lengths = np.minimum(stops[run_ids] - segment_starts, MOST_WINDOWS) + window - 1
    return Segments(
        segment_starts, lengths, mix(anchors[runs[run_ids]]), np.diff(runs)[run_ids] > 1
    )


def _find_minimisers(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the leftmost minimiser moves, and each minimiser's hash."""
    hashes = _rolling_reduce(
        mix(np.arange(1, 257, dtype=np.uint64))[data], anchor, _combine_hashes
    )
    index_bits = len(hashes).bit_length()
    packed = hashes >> 32 << index_bits | np.arange(len(hashes), dtype=np.uint64)
    minima = _rolling_reduce(packed.view(np.int64), window - anchor + 1, np.minimum)
    change_points = run_offsets(minima)[:-1]
    return change_points, hashes[minima[change_points] & (1 << index_bits) - 1]


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling spans, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * GOLDEN_RATIO + right
