"""Vectorised word splitting, word hashing and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word spans in ``data`` for a batch of texts. ``offsets`` indexes each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix(chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])

        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_lengths = np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        chunk_hashes = mix(
            chunks[self.starts[word_indices] + byte_offsets]
            & LOW_BYTE_MASKS[chunk_lengths]
        )
        np.add.at(
            hashes, word_indices, mix(chunk_hashes + byte_offsets.astype(np.uint64))
        )
        return hashes + self.lengths.astype(np.uint64)

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        column = to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        return column.view(pa.string())


def split_on_space(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, keeping punctuation."""
    data, offsets = flatten_bytes(texts)
    return _find_word_spans(
        data, offsets, (data != ord(" ")) & ~between(data, "\t", "\r"), offsets
    )


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split texts into alphanumeric words. ``1,250.5`` is one word and ``5kg`` is two."""
    data, offsets = flatten_bytes(texts)
    is_digit = between(data, "0", "9")
    word_mask = is_digit | between(data | 0x20, "a", "z") | (data >= 0x80)

    # Non-ASCII punctuation and currency symbols are in U+0080..00BF and U+2000..20BF.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data[:-1] == 0xE2)
    three_byte = three_byte[data[three_byte + 1] <= 0x82]
    for char_starts, width in ((two_byte, 2), (three_byte, 3)):
        word_mask.put(char_starts[:, None] + np.arange(width), False, mode="clip")

    digit_ends = np.flatnonzero(is_digit[:-1] & ~is_digit[1:]) + 1
    in_number = np.isin(data[digit_ends], list(b".,:/")) & is_digit.take(
        digit_ends + 1, mode="clip"
    )
    in_number &= ~np.isin(digit_ends, offsets) & ~np.isin(digit_ends + 1, offsets)
    word_mask[digit_ends[in_number]] = True
    return _find_word_spans(
        data, offsets, word_mask, np.concatenate([offsets, digit_ends[~in_number]])
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, including windows that cross text boundaries."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix(combined)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and the per-text offsets.

    A text shorter than ``width`` yields one shingle of all its words. An empty text yields none.
    """
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    text_starts = words.offsets[:-1]
    hashes_by_start = np.zeros_like(hashes)
    full_width_hashes = window_hashes(hashes, width)
    hashes_by_start[: len(full_width_hashes)] = full_width_hashes
    for count in range(1, width):
        short_starts = text_starts[word_counts == count]
        sequences = hashes[(short_starts[:, None] + np.arange(count)).ravel()]
        hashes_by_start[short_starts] = window_hashes(sequences, count)[::count]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return hashes_by_start[
        concat_ranges(text_starts, shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, breaks: np.ndarray
) -> Words:
    """Find the contiguous spans in ``word_mask``, also splitting before each index in ``breaks``."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(word_mask[1:] & word_mask[:-1])
    is_boundary[breaks] = True
    starts = np.flatnonzero(word_mask & is_boundary[:-1])
    ends = np.flatnonzero(word_mask & is_boundary[1:])
    return Words(data, starts, ends - starts + 1, np.searchsorted(starts, offsets))
