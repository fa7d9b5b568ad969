"""Normalise texts into templates with typed placeholders for numbers, units and names.

``Mia walks 5 km`` and ``Omar walks twelve miles`` both become ``<name> walks <number> <unit>``.
Case and punctuation are otherwise ignored. Names are detected only by title case, so an
all-lowercase or all-uppercase copy has none. To match such copies, every window is also hashed with
its names treated as plain words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import to_list_array
from daybook.llm.words import (
    between,
    split_on_punctuation,
    split_on_space,
    window_hashes,
)

WORD, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()

# Units of length, weight, volume, time, money and rate. Only matched directly after a number.
UNIT_NAMES = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile "
    "milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint "
    "quart gallon second minute hour day week month year cent dollar euro rupee degree"
).split()
UNIT_FORMS = (
    "mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l ms s sec min h hr hrs "
    "usd eur gbp yen percent mph kph"
).split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]

# Words that often start an English sentence and are not treated as names when capitalised.
SENTENCE_STARTERS = (
    "a after an and at before but by each every find for he her his how i if in it of on she that "
    "the their then there they this to we what when where which who why with you"
).split()


@dataclass(frozen=True)
class Templates:
    """A batch of tokenized texts: lowercase token hashes, token kinds and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Tokenize ``texts`` and classify the tokens, inspecting each distinct token only once."""
        words = split_on_punctuation(texts)
        codes, unique_hashes = pd.factorize(words.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        unique_tokens = words.strings(unique_indices)
        lowercase_tokens = pc.replace_substring(pc.utf8_lower(unique_tokens), "ß", "ss")

        def is_in(word_list: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(lowercase_tokens, pa.array(word_list)))

        is_number = between(words.data[words.starts[unique_indices]], "0", "9") | is_in(
            NUMBER_WORDS
        )
        is_name = np.asarray(pc.utf8_is_title(unique_tokens)) & ~is_in(
            SENTENCE_STARTERS
        )
        kinds = np.select([is_number, is_name], [NUMBER, NAME], WORD).astype(np.uint8)[
            codes
        ]
        unit_indices = (
            np.flatnonzero((kinds[:-1] == NUMBER) & is_in(UNITS)[codes[1:]]) + 1
        )
        kinds[np.setdiff1d(unit_indices, words.offsets)] = UNIT
        return cls(
            split_on_space(lowercase_tokens).hashes()[codes], kinds, words.offsets
        )

    def window_hashes(self, window_size: int) -> Iterator[np.ndarray]:
        """Yield sliding-window hashes, first with names as placeholders, then as plain words."""
        is_placeholder = self.kinds != WORD
        for mask in (is_placeholder, is_placeholder & (self.kinds != NAME)):
            yield window_hashes(np.where(mask, self.kinds, self.values), window_size)

    def windows(
        self, starts: np.ndarray, hashes: np.ndarray, window_size: int
    ) -> pa.RecordBatch:
        """Return one row per window at ``starts``, skipping windows that cross a text boundary."""
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        in_bounds = starts + window_size <= self.offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        token_indices = (starts[:, None] + np.arange(window_size)).ravel()
        offsets = window_size * np.arange(len(starts) + 1)
        return pa.record_batch(
            {
                "text": text_indices,
                "template": hashes[starts].view(np.int64),
                "start": starts - self.offsets[text_indices],
                "n_tokens": np.diff(self.offsets)[text_indices],
                "values": to_list_array(
                    self.values[token_indices].view(np.int64), offsets
                ),
                "kinds": to_list_array(
                    self.kinds[token_indices].view(np.int8), offsets
                ),
            }
        )
