"""Find repeats of a minimum length in a bucket of strings with the Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013). Suffixes that start with a given string form an interval
of the suffix array. Extending all intervals backward by one symbol, breadth first, finds the
boundaries between adjacent suffixes in order of longest common prefix (LCP) length. The search
stops at the minimum length: adjacent suffixes not yet separated have an LCP at least that long.
"""

import numpy as np

from daybook.llm.arrays import concat_ranges, run_offsets, stable_argsort

END, SEPARATOR, FIRST_BYTE = range(3)


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated ``length``-byte substring starts.

    Substrings do not cross string boundaries.
    """
    symbols = np.append(
        np.insert(data + np.uint16(FIRST_BYTE), offsets[1:], SEPARATOR), END
    )
    suffixes = build_suffix_array(symbols, length)
    has_full_lcp = build_lcp_array(symbols[suffixes - 1], length) == length
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = has_full_lcp[:-1] | has_full_lcp[1:]
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    return is_repeated[symbols >= FIRST_BYTE] & (remaining_bytes >= length)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, using prefix doubling.

    Backward search for strings up to that length does not depend on how deeper ties are broken.
    """
    ranks = _pack_rank_pairs(symbols.astype(np.int64), 1)
    prefix_length = 2
    while True:
        keys = _pack_rank_pairs(ranks, prefix_length)
        suffixes = stable_argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return suffixes
        keys = keys[suffixes]
        ranks[suffixes] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from a BWT, capping values at ``max_lcp``.

    Entry ``i`` is the LCP length of sorted suffixes ``i - 1`` and ``i``. There is one more entry
    than there are suffixes; the first and last entries are 0.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0])
    stops = np.array([len(bwt)])
    for prefix_length in range(max_lcp):
        starts, stops = index.extend(starts, stops)
        # Prune intervals that end at a visited boundary, as they only lead to visited boundaries.
        is_new = lcp[stops] == max_lcp
        starts, stops = starts[is_new], stops[is_new]
        if not len(stops):
            break
        lcp[stops] = prefix_length
    return lcp


class _RunLengthIndex:
    """A run-length encoded BWT with the LF mapping of each run."""

    def __init__(self, bwt: np.ndarray):
        self._borders = run_offsets(bwt)
        lengths = np.diff(self._borders)
        symbols = bwt[self._borders[:-1]]
        self._run_of = np.repeat(np.arange(len(symbols)), lengths)

        by_symbol = stable_argsort(symbols)
        self._shift = np.empty(len(symbols), np.int64)
        self._shift[by_symbol] = (
            np.cumsum(lengths[by_symbol]) - self._borders[1:][by_symbol]
        )

        is_same_symbol = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
        previous_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        self._previous_alike = np.full(len(symbols), -1)
        self._next_alike = np.full(len(symbols), len(symbols))
        self._previous_alike[next_runs], self._next_alike[previous_runs] = (
            previous_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array intervals of all backward extensions by one symbol.

        Each is mapped from a symbol's first and last occurrence in an input interval. The results
        are disjoint, so sorting starts and stops separately pairs them correctly.
        """
        first_run = self._run_of[starts]
        last_run = self._run_of[stops - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval = np.repeat(np.arange(len(starts)), counts)
        shift = self._shift[runs]
        new_starts = np.maximum(starts[interval], self._borders[runs]) + shift
        new_stops = np.minimum(stops[interval], self._borders[runs + 1]) + shift
        is_first = self._previous_alike[runs] < first_run[interval]
        is_last = self._next_alike[runs] > last_run[interval]
        return np.sort(new_starts[is_first]), np.sort(new_stops[is_last])


def _pack_rank_pairs(ranks: np.ndarray, distance: int) -> np.ndarray:
    """Pack each rank and the rank ``distance`` positions ahead into one integer sort key."""
    keys = ranks << int(ranks.max()).bit_length()
    keys[:-distance] |= ranks[distance:]
    return keys
