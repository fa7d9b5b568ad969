import random
import re

from daybook.llm.decontamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
    find_matching_windows,
)
from daybook.llm.queries import run_decontamination
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)

# The benchmark items in this module are synthetic.
QUESTION_TEMPLATE = (
    "{} walks {} {} to school and {} walks {} {} more than that. "
    "How much further does {} walk than {} on the way there and back?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mia", 5, "km", "Omar", 2, "km", "Omar", "Mia"
)
SHORT_BENCHMARK_ITEM = "why is the sky so blue"
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BOILERPLATE_PREFIX = "which of the following is the most likely cause of"
BOILERPLATE_SUFFIX = "choose the best answer from the options given below"


def benchmark(spark, *items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def test_flags_reparameterised_questions_but_not_near_misses(spark):
    verbatim = (True, 1, False)
    reparameterised = (True, 1, True)
    clean = (False, None, False)
    expected_by_passage = {
        BENCHMARK_ITEM: verbatim,
        BENCHMARK_ITEM.upper(): verbatim,
        re.sub(r"\W+", "\n", BENCHMARK_ITEM.lower()): verbatim,
        " ".join(BENCHMARK_ITEM.split()[:14]): verbatim,
        QUESTION_TEMPLATE.format(
            "Zoë", "twelve", "miles", "Li", "1,250.5", "miles", "Li", "Zoë"
        ): reparameterised,
        QUESTION_TEMPLATE.format("Ann", 7, "m", "Bob", 3, "m", "Cy", "Dee"): clean,
        QUESTION_TEMPLATE.format("Ann", 7, "m", "Ann", 3, "m", "Ann", "Ann"): clean,
        " ".join(BENCHMARK_ITEM.split()[:9]): clean,
        SHORT_BENCHMARK_ITEM: (True, 3, False),
        NUMERIC_TEXT: clean,
    }
    rows = [
        (n, f"{generate_prose(n, 30)} {text} {generate_prose(-n - 1, 30)}")
        for n, text in enumerate(expected_by_passage)
    ]
    items = benchmark(
        spark,
        (2, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (3, SHORT_BENCHMARK_ITEM),
        (4, NUMERIC_TEXT),
        (5, "of the"),
    )
    flagged = flag_leaks(documents(spark, rows), items).orderBy("doc_id")
    actual = flagged.select("contaminated", "item_id", "reparameterised").collect()
    assert actual == list(expected_by_passage.values())


def test_edge_case_rows_are_flagged_independently(spark):
    leaks = [
        (None, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (30, f"{generate_prose(1, 30_000)} {BENCHMARK_ITEM}"),
    ]
    fragments = [(31, BENCHMARK_ITEM[:43]), (32, BENCHMARK_ITEM[43:100])]
    docs = documents(spark, [*make_edge_case_rows(), *fragments, *leaks], clashing=True)
    items = benchmark(
        spark, (None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")
    )
    flagged = flag_leaks(docs, items).where("contaminated")
    assert sort_rows(flagged.select("doc_id", "text").collect()) == sort_rows(leaks)
    clean_docs = drop_leaks(docs, items)
    assert clean_docs.columns == docs.columns
    assert sort_rows(clean_docs.select("doc_id", "text").collect()) == sort_rows(
        [*make_edge_case_rows(), *fragments]
    )


def test_boilerplate_does_not_cause_join_explosion(spark):
    items = [
        (
            n,
            f"{BOILERPLATE_PREFIX} x{n} {generate_prose(n, 20)} y{n} {BOILERPLATE_SUFFIX}",
        )
        for n in range(300)
    ]
    phrases = [BOILERPLATE_PREFIX, BOILERPLATE_SUFFIX] * 150
    rows = [
        (n, f"{generate_prose(500 + n, 20)} {phrase} nothing")
        for n, phrase in enumerate(phrases)
    ]
    docs = documents(
        spark, [*rows, (1000, items[7][1].removesuffix(BOILERPLATE_SUFFIX))]
    )
    matches = find_matching_windows(docs, benchmark(spark, *items), MatchConfig())
    assert set(matches.select("document.doc_id", "item.item_id").collect()) == {
        (1000, 7)
    }


def test_leaks_with_shared_boilerplate_match_brute_force(spark):
    rng = random.Random(5)
    boilerplate = [
        [f"s{phrase_id}w{n}x" for n in range(8 + phrase_id)] for phrase_id in range(6)
    ]

    def generate_text():
        parts = [
            rng.choice(boilerplate)[rng.randrange(2) :]
            for _ in range(rng.randint(1, 3))
        ]
        words = [word for part in parts for word in part + rng.choices("abc", k=2)]
        return " ".join(words).translate(str.maketrans("0123456789", "bcdfjkpqrt"))

    def count_matched_tokens(item, document):
        words = item.split()
        starts = [
            n
            for n in range(len(words) - 7)
            if f" {' '.join(words[n : n + 8])} " in document
        ]
        return len({start + offset for start in starts for offset in range(8)})

    items, rows = ([(n, generate_text()) for n in range(60)] for _ in range(2))
    expected = [
        (doc_id, item_id, count)
        for doc_id, document in rows
        for item_id, item in items
        if (count := count_matched_tokens(item, f" {document} ")) >= 13
        or 5 * count >= 3 * len(item.split())
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, *items))
    actual = leaks.select("document.doc_id", "item_id", "matched_tokens").collect()
    assert 0 < len(expected) < 60 * 60 and sort_rows(actual) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        flag_leaks(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        drop_leaks(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark)).count()
        == 1
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, samples):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(text) for (text,) in load_sample_rows("benchmark", "text")]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in load_sample_rows("documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    actual = (
        run_decontamination(spark, samples).select("doc_id", "contaminated").collect()
    )
    assert any(is_contaminated for _, is_contaminated in expected) and sort_rows(
        actual
    ) == sort_rows(expected)
