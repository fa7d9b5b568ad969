"""Count hashes across the corpus by shuffling packed arrays between tasks.

Most shingles and passages occur once and can be discarded, but identifying them requires counting
all of them. One row per hash would be many times larger than the corpus. Instead, each sender
pre-aggregates its keys and packs each key range into a single row (a packet), at five to seven bytes
per key. The task that owns the range responds with the keys that occur more than once.

The numbers of senders and ranges both grow with the corpus. In an all-to-all shuffle, packets would
shrink to one key, and a hot key would route a packet from every sender to one task. Each sender
therefore writes to a bounded number of wide ranges, where relays aggregate the counts and forward
them to ranges 256 times narrower. Responses return along the same hops.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from daybook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    stable_argsort,
)
from daybook.llm.frames import materialize

PACKET_SCHEMA = "sender long, range long, keys binary, counts binary"
MOST_PACKETS = 8192
MIN_KEY_BYTES = 4


def to_range_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with their range id, keeping the low 32 bits."""
    return (hashes >> 32) * n_ranges >> 32 << 32 | hashes & 0xFFFFFFFF


@dataclass(frozen=True)
class Hop:
    """One stage of the exchange, where ``relays`` is the number of relay stages remaining.

    A packet stores the low bytes of its keys, with their shared high bytes as its ``range``.
    """

    relays: int
    count_type: str = "u1"

    @classmethod
    def first(cls, n_ranges: int) -> "Hop":
        """Return the first hop, with the fewest relays needed to reach ``n_ranges`` ranges."""
        relays = 0
        while n_ranges > MOST_PACKETS * 256**relays:
            relays += 1
        return cls(relays)

    def ask(self, sender: int, keys: np.ndarray) -> pa.RecordBatch:
        """Build packets that report the local counts of ``keys`` and request their global counts."""
        keys = np.sort(keys)
        runs = run_offsets(keys)
        return self._questions(sender, keys[runs[:-1]], np.diff(runs))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return packets with each ``sender``'s duplicate keys and the bit lengths of their counts."""
        if not self.relays:
            by_range = requests.groupBy("range")
            return by_range.applyInArrow(
                lambda packets: self._count(packets), PACKET_SCHEMA
            )
        next_hop = Hop(self.relays - 1, "<u4")
        relays_per_range = 256**self.relays

        def forward_requests(packets: pa.Table) -> pa.Table:
            keys, counts, _ = self._unpack(packets, self.count_type)
            order, runs, totals = _sum_by_key(keys, counts)
            relay_id = packets["relay"][0].as_py()
            return pa.table(
                next_hop._questions(relay_id, keys[order[runs[:-1]]], totals)
            )

        def route_responses(packets: pa.Table, responses: pa.Table) -> pa.Table:
            keys, _, offsets = self._unpack(packets, self.count_type)
            return self._reply(packets, keys, offsets, next_hop.levels(responses)(keys))

        relay_id = col("range") * relays_per_range + pmod(
            xxhash64("sender"), lit(relays_per_range)
        )
        by_relay = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")
        responses = next_hop.answer(
            by_relay.applyInArrow(forward_requests, PACKET_SCHEMA)
        )
        return by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
            route_responses, PACKET_SCHEMA
        )

    def levels(self, responses: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a lookup from key to count bit length (0 if unique) from one sender's responses."""
        keys, bit_lengths, _ = self._unpack(responses, "u1")
        # A sender may request a key more than once. Missing keys get index -1, the appended 0.
        index = pd.Index(keys)
        is_first = ~index.duplicated()
        index, levels = index[is_first], np.append(bit_lengths[is_first], 0)
        return lambda lookup_keys: levels[index.get_indexer(lookup_keys)]

    @property
    def _key_bytes(self) -> int:
        return MIN_KEY_BYTES + self.relays

    def _low_bytes(self, keys: np.ndarray) -> np.ndarray:
        """Return a view of the low bytes of each key, which are serialized into packets."""
        return keys.view(f"V{self._key_bytes}, V{8 - self._key_bytes}")["f0"]

    def _questions(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Pack sorted, distinct keys into requests, clipping counts to the ``count_type`` maximum."""
        ranges = (keys >> 8 * self._key_bytes).view(np.int64)
        offsets = run_offsets(ranges)
        counts = np.minimum(counts, np.iinfo(self.count_type).max).astype(
            self.count_type
        )
        return pa.record_batch(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "range": ranges[offsets[:-1]],
                "keys": to_binary_array(self._low_bytes(keys), offsets),
                "counts": to_binary_array(counts, offsets),
            }
        )

    def _unpack(self, packets: pa.Table, count_type: str) -> tuple[np.ndarray, ...]:
        """Decode packets into full keys, counts and packet offsets."""
        low, byte_offsets = flatten_bytes(packets["keys"])
        offsets = byte_offsets // self._key_bytes
        high = packets["range"].to_numpy().astype("<u8") << 8 * self._key_bytes
        keys = np.repeat(high, np.diff(offsets))
        self._low_bytes(keys)[:] = low.view(f"V{self._key_bytes}")
        return keys, flatten_bytes(packets["counts"])[0].view(count_type), offsets

    def _count(self, packets: pa.Table) -> pa.Table:
        keys, counts, offsets = self._unpack(packets, self.count_type)
        order, runs, totals = _sum_by_key(keys, counts)
        _, bit_lengths = np.frexp(totals)
        levels = np.empty(len(keys), np.uint8)
        levels[order] = np.repeat(bit_lengths * (totals > 1), np.diff(runs))
        return self._reply(packets, keys, offsets, levels)

    def _reply(
        self,
        packets: pa.Table,
        keys: np.ndarray,
        offsets: np.ndarray,
        levels: np.ndarray,
    ) -> pa.Table:
        is_duplicate = levels > 0
        offsets = lengths_to_offsets(is_duplicate)[offsets]
        responses = {
            "sender": packets["sender"],
            "range": packets["range"],
            "keys": to_binary_array(self._low_bytes(keys[is_duplicate]), offsets),
            "counts": to_binary_array(levels[is_duplicate].astype(np.uint8), offsets),
        }
        return pa.table(responses).filter(np.diff(offsets) > 0)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sort indices, the offsets of runs of equal keys, and the total count per key."""
    order = stable_argsort(keys - keys.min())
    runs = run_offsets(keys[order])
    return order, runs, row_sums(counts[order], runs)
