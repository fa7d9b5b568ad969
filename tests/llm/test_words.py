import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.words import shingle_hashes, split_on_punctuation, split_on_space
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \t\n\x1c", max_size=40), max_size=6)


def split_by_offsets(values, offsets):
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = split_on_space(pa.array(["skipped", *texts], pa.string())[1:])
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert split_by_offsets(strings, words.offsets) == [
        split_on_whitespace(text) for text in texts
    ]
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_short_text_yields_one_shingle_independent_of_next_text():
    texts = pa.array(["a b", "c", "", "a b c d", "b c d", "a b", "b a"])
    ab, c, empty, abcd, bcd, ab_duplicate, ba = split_by_offsets(
        *shingle_hashes(split_on_space(texts), 3)
    )
    assert (len(c), empty, abcd[1:], ab_duplicate) == (1, [], bcd, ab)
    assert len({*ab, *c, *abcd, *ba}) == 5


def test_punctuation_splits_words_but_not_numbers():
    words = split_on_punctuation(
        pa.array(["“Zoë’s” 1,250.5€—5kg, 3.", "7 a\xa0b", None])
    )
    expected = [["Zoë", "s", "1,250.5", "5", "kg", "3"], ["7", "a", "b"], []]
    assert split_by_offsets(words.strings().to_pylist(), words.offsets) == expected
