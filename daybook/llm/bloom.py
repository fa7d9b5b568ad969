"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_CELL_BITS = 21

# Each hash sets three bits in one 64-bit cell. Its low bits select the cell, and the 6-bit fields
# at these offsets select the bits.
BIT_FIELDS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter capped at 16 MB. Extra hashes only raise the false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a column of well-mixed 64-bit hashes."""
        cells = np.zeros(1 << min(df.count().bit_length(), MAX_CELL_BITS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in BIT_FIELDS
        )
        by_cell = df.groupBy(col(column).bitwiseAND(len(cells) - 1).alias("cell"))
        cell_masks = by_cell.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self.cells[hashes.view(np.int64) & (len(self.cells) - 1)]
        indices = np.arange(len(hashes))
        for shift in BIT_FIELDS:
            matches = np.flatnonzero(cells >> (hashes >> shift & 63) & 1)
            indices = indices[matches]
            cells = cells[matches]
            hashes = hashes[matches]
        return indices
