from collections import Counter

import pytest

from daybook.llm.quality_rules import BASE_COUNTS, Rule, apply_rules
from daybook.llm.queries import run_quality_rules
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
    split_on_whitespace,
)

COMPARED_COLUMNS = ("doc_id", *BASE_COUNTS, "base_failed")


def brute_force(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_cases_match_brute_force(spark):
    half_repeated = " ".join([*map(str, range(30)), *(f"w{n % 15}" for n in range(30))])
    rows = [
        *make_edge_case_rows(),
        (20, "a a a a"),
        (21, "x\n \n \nx\nx \r\n#&"),
        (22, half_repeated),
        (23, half_repeated[2:]),
    ]
    actual = (
        apply_rules(documents(spark, rows, clashing=True))
        .select(*COMPARED_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force(*row) for row in rows)
    assert [row.base_failed for row in actual[-2:]] == [False, True]


def test_failed_rules_lists_only_the_violated_rule(spark):
    words = generate_prose(1, 120).split()
    lines = [generate_prose(n, 12) for n in range(12)]
    cases = {
        (): " ".join(words),
        ("n_words",): " ".join(words[:49]),
        ("symbol_ratio",): " ### ".join(words),
        ("capital_ratio",): " ".join(words).upper(),
        ("stop_word_ratio",): " ".join(f"{word}o" for word in words),
        ("mean_word_length",): " ".join([*words, "x" * 2000]),
        ("dup_line_ratio",): "\n".join(f"{line}\nok" for line in lines) + "\nok" * 3,
        ("bullet_line_ratio",): "\n".join(f"- {line}" for line in lines),
        ("ellipsis_line_ratio",): "...\n".join(lines),
    }
    actual = apply_rules(documents(spark, list(enumerate(cases.values())))).collect()
    assert [(tuple(row.failed_rules), row.kept) for row in actual] == [
        (failures, not failures) for failures in cases
    ]


def test_custom_rule_sets(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c")])
    assert [
        row.kept for row in apply_rules(docs, [Rule("n_words", most=2)]).collect()
    ] == [1, 0]
    assert [row.kept for row in apply_rules(docs, []).collect()] == [True, True]
    assert apply_rules(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty")


def test_query_matches_labels_without_shuffles_or_python_udfs(spark, samples):
    result_df = run_quality_rules(spark, samples)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    expected = [
        brute_force(*row) for row in load_sample_rows("documents", "doc_id", "text")
    ]
    assert sort_rows(
        [row[name] for name in COMPARED_COLUMNS] for row in rows_by_id.values()
    ) == sort_rows(expected)
    labels = load_sample_rows("labels", "doc_id", "quality")
    matches = [
        rows_by_id[doc_id].kept == label
        for doc_id, label in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
