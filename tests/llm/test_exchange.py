from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from daybook.llm import exchange, texts
from daybook.llm.exchange import MOST_PACKETS, Hop, to_range_keys
from daybook.llm.repeats import remove_repeats
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_prose


def random_hashes(count):
    return np.random.default_rng(1).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("relays", [0, 1, 2])
def test_every_sender_receives_global_count_levels(spark, relays):
    key_pool = to_range_keys(random_hashes(300), 3 * 256**relays)
    rng = np.random.default_rng(2)
    hot_key_copies = np.repeat(key_pool[:1], 200)
    keys_by_sender = {
        sender: np.append(hot_key_copies, rng.choice(key_pool, 30))
        for sender in range(12)
    }
    keys_by_sender[12] = key_pool[:0]
    global_counts = Counter(np.concatenate(list(keys_by_sender.values())).tolist())

    hop = Hop(relays)
    requests = pa.Table.from_batches(
        [hop.ask(sender, keys) for sender, keys in keys_by_sender.items()]
    )
    responses = hop.answer(spark.createDataFrame(requests)).toArrow()
    for sender, keys in keys_by_sender.items():
        levels = hop.levels(responses.filter(pc.field("sender") == sender))(keys)
        counts = [global_counts[key] for key in keys.tolist()]
        assert levels.tolist() == [count.bit_length() * (count > 1) for count in counts]


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14, 10**15])
def test_packet_count_and_bytes_are_bounded_for_any_corpus_size(corpus_bytes):
    n_ranges = corpus_bytes // texts.CORPUS_BYTES_PER_RANGE
    packets = Hop.first(n_ranges).ask(
        0, to_range_keys(random_hashes(300_000), n_ranges)
    )
    assert len(packets) <= MOST_PACKETS and packets.nbytes < 8 * 300_000


def test_relayed_exchange_matches_direct_exchange(spark, monkeypatch):
    passage = generate_prose("passage", 60)
    rows_with_passage = [
        (n, f"{generate_prose(n, 50)} {passage} {generate_prose(-n, 50)}")
        for n in range(20, 24)
    ]
    docs = documents(spark, [*make_edge_case_rows()[:-1], *rows_with_passage])
    direct_result = remove_repeats(docs).collect()
    monkeypatch.setattr(texts, "CORPUS_BYTES_PER_RANGE", 20)
    monkeypatch.setattr(texts, "SLICE_ROWS", 2)
    monkeypatch.setattr(exchange, "MOST_PACKETS", 4)
    assert all(
        row.n_removed >= len(passage)
        for row in direct_result
        if row.doc_id in range(20, 24)
    )
    assert sort_rows(remove_repeats(docs).collect()) == sort_rows(direct_result)
