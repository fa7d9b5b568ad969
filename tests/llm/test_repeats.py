import hashlib
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import anchors
from daybook.llm.arrays import flatten_bytes
from daybook.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeat_starts,
    build_suffix_array,
)
from daybook.llm.queries import run_suffix_array_dedup
from daybook.llm.repeats import remove_repeats
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes), max_size=6
)


def windows(raw, length):
    return [raw[start : start + length] for start in range(len(raw) - length + 1)]


def brute_force(rows, length):
    """Yield (doc ID, byte count, removed byte count, removed span count, retained bytes)."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for raw in encoded_texts for window in windows(raw, length))
    for (doc_id, _), raw in zip(rows, encoded_texts):
        removed_mask = np.zeros(len(raw), bool)
        for start, window in enumerate(windows(raw, length)):
            if counts[window] > 1:
                removed_mask[start : start + length] = True
        n_spans = sum(
            is_removed for is_removed, _ in itertools.groupby(removed_mask.tolist())
        )
        retained_bytes = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(raw), int(removed_mask.sum()), n_spans, retained_bytes


def summary(rows):
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_bytes) for r in rows
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_matches_brute_force(symbols, limit):
    symbols = [*symbols, 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(suffixes)
    ]
    bwt = np.array(symbols)[build_suffix_array(np.array(symbols), limit) - 1]
    assert build_lcp_array(bwt, limit).tolist() == [
        0,
        *np.minimum(lcp_lengths, limit),
        0,
    ]


@settings(deadline=None)
@given(STRINGS, st.integers(1, 12))
def test_repeats_do_not_cross_string_boundaries(strings, length):
    counts = Counter(window for raw in strings for window in windows(raw, length))
    expected = [
        counts[raw[start : start + length]] > 1
        for raw in strings
        for start in range(len(raw))
    ]
    assert (
        find_repeat_starts(
            *flatten_bytes(pa.array(strings, pa.binary())), length
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(STRINGS, st.integers(1, 6), st.integers(0, 6))
def test_duplicate_windows_share_a_repeated_anchor_key(
    strings, anchor_bytes, extra_bytes
):
    length = anchor_bytes + extra_bytes
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "CHUNK_WINDOWS", 7)
        patch.setattr(anchors, "MOST_WINDOWS", 9)
        segments = anchors.segments(data, offsets, length, anchor_bytes)
    keys_by_window = defaultdict(list)
    key_counts = Counter()
    for start, size, key, is_repeated in zip(*segments):
        key_counts[key] += 1 + is_repeated
        for window in windows(data[start : start + size].tobytes(), length):
            keys_by_window[window].append(key)
    expected_counts = Counter(
        window for raw in strings for window in windows(raw, length)
    )
    assert {
        window: len(keys) for window, keys in keys_by_window.items()
    } == expected_counts
    assert all(
        len(set(keys)) == 1 and key_counts[keys[0]] >= min(len(keys), 2)
        for keys in keys_by_window.values()
    )


def test_handles_edge_cases_and_repeats_at_exact_length_threshold(spark):
    ascii_text = generate_prose("exact", 80).encode("ascii", "ignore").decode()
    hex_digits = "0123456789abcdef"
    below_threshold = "".join(
        hashlib.sha256(digit.encode()).hexdigest() for digit in hex_digits
    )[:199]
    rows = [
        *make_edge_case_rows(),
        (20, f"<{ascii_text[:200]}>"),
        (21, f"[{ascii_text[:200]}]"),
        (22, f"<{below_threshold}>"),
        (23, f"[{below_threshold}]"),
        (24, f"x{ascii_text[210:420]}é"),
        (25, f"y{ascii_text[210:420]}è"),
        (26, f"{generate_prose('own', 40)} between {generate_prose('own', 40)}"),
        (27, "z" * 201),
        (28, "q" * 200),
    ]
    deduplicated = remove_repeats(documents(spark, rows, clashing=True)).collect()
    assert summary(deduplicated) == sort_rows(brute_force(rows, 200))
    texts = {row.doc_id: row.text for row in deduplicated}
    assert [texts[doc_id] for doc_id in (1, 6, 20, 22, 24)] == [
        None,
        "",
        "<>",
        f"<{below_threshold}>",
        "x",
    ]
    assert {(row.digest, row["a.b"]) for row in deduplicated} == {("extra", "extra")}


def test_splitting_skewed_anchors_preserves_results(spark):
    boilerplate = generate_prose("boilerplate", 6)
    base_text = generate_prose("base", 60)
    rows = [
        (n, f"{generate_prose(n, 12)} {boilerplate} {generate_prose(-n - 1, 12)}")
        for n in range(60)
    ]
    rows += [
        (100 + n, replace_random_words(base_text, n, 2)) for n in range(40)
    ] + rows[:3]
    deduplicated = remove_repeats(
        documents(spark, rows), length=50, anchor_bytes=150
    ).collect()
    assert summary(deduplicated) == sort_rows(brute_force(rows, 50))


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    rows = brute_force(load_sample_rows("documents", "doc_id", "text"), 200)
    expected = [(*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in rows]
    assert sort_rows(run_suffix_array_dedup(spark, samples).collect()) == sort_rows(
        expected
    )
