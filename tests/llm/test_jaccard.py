import itertools
import sys

import pytest

from daybook.llm.jaccard import JaccardJoin, SimilarityConfig
from daybook.llm.queries import run_jaccard_join
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
    split_on_whitespace,
)


def shingles(text, width):
    words = split_on_whitespace((text or "").encode().lower().decode())
    count = max(len(words) - width + 1, bool(words))
    return {
        sys.intern(" ".join(words[start : start + width])) for start in range(count)
    }


def links(shingle_sets, percent):
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                yield i, j, overlap / (len(left) + len(right) - overlap)


def brute_force(rows, width, percent):
    """Yield (doc ID, shingle count, component ID, component size, min ID with the same text)."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j, _ in links(shingle_sets, percent):
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for (doc_id, text), doc_shingles, component in zip(rows, shingle_sets, components):
        member_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        duplicate_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = min(
            (other_id for other_id in duplicate_ids if other_id is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), min(member_ids, default=None), len(
            component
        ), canonical_id


def make_near_duplicate_corpus():
    """Build near-duplicates of varying similarity, a chain of edits, and shared boilerplate."""
    texts = [
        replace_random_words(generate_prose(size, size), n, n % 7)
        for size in (12, 60, 200)
        for n in range(30)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, n: replace_random_words(text, n, 1),
        initial=generate_prose("a", 90),
    )
    texts += [
        f"{generate_prose('footer', 50)} {generate_prose(n, n)}" for n in range(25)
    ]
    return list(enumerate(dict.fromkeys(texts)))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_pairs_and_components_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(documents(spark, rows), SimilarityConfig(width, percent / 100))
    expected = links([shingles(text, width) for _, text in rows], percent)
    assert sort_rows(join.pairs().collect()) == sort_rows(expected)
    assert sort_rows(join.components().collect()) == sort_rows(
        brute_force(rows, width, percent)
    )


def test_handles_edge_cases_and_pair_at_exact_threshold(spark):
    letters = "a b c d e f g h i j k l"
    rows = [*make_edge_case_rows(), (20, letters), (21, letters[:-2])]
    rows += [(22, "x y"), (23, "X\nY"), (None, "x y")]
    docs = documents(spark, rows, clashing=True)
    join = JaccardJoin(docs, SimilarityConfig(3, 0.9))
    assert sort_rows(join.components().collect()) == sort_rows(brute_force(rows, 3, 90))
    deduplicated_df = join.representatives()
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, 3, 4, 6, 7, 7, None, None, 8, 9, 10, -11, 20, 22]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected)
    )


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    base_text = generate_prose("base", 150)
    rows = [(n, replace_random_words(base_text, n, 1 + n % 4)) for n in range(1500)]
    components = JaccardJoin(documents(spark, rows)).components().collect()
    assert sort_rows(components) == sort_rows(brute_force(rows, 5, 80))
    assert max(row.component_size for row in components) > 1000 and sum(
        candidate_counts
    ) < 10 * len(rows)


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_query_matches_brute_force(spark, samples):
    expected = brute_force(load_sample_rows("documents", "doc_id", "text"), 3, 90)
    assert sort_rows(run_jaccard_join(spark, samples).collect()) == sort_rows(expected)
