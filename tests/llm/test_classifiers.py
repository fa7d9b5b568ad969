import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daybook.llm.quality_classifier import (
    FEATURES,
    fit_quality,
    estimate_prior_strength,
    score_quality,
    parse_host_and_path,
)
from daybook.llm.queries import fit_and_score_quality, read_table, run_toxicity
from daybook.llm.toxicity import fit_toxicity, score_toxicity
from daybook.llm.training import Logistic, sample_labelled_docs
from tests.conftest import sample_folder
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    load_sample_rows,
)

# Made-up words that stand in for insults.
INSULTS = ["grxl", "snorkwit", "blatherzog"]


def labels(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)
    return df.withColumn("quality", col("toxic"))


def test_sample_is_bounded_and_handles_conflicting_and_null_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "a"), (3, None), (4, "c"), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    )
    sample = sample_labelled_docs(docs, labels_df, "toxic", 10).select("text", "label")
    assert sort_rows(sample.collect()) == [("", 0), ("a", 1), ("b", 0)]
    assert (
        sample_labelled_docs(docs, labels_df.where("doc_id = 1"), "toxic", 1).count()
        == 1
    )


def test_detects_single_insult_anywhere_in_unseen_text(spark):
    def make_toxic_text(n):
        return f"{generate_prose(n, n % 50)} {INSULTS[n % 3]} {generate_prose(-n, 40)}"

    rows = [
        (n, generate_prose(n, 60) if n % 5 else make_toxic_text(n))
        for n in range(1, 400)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    model = fit_toxicity(documents(spark, rows), labels_df)
    unseen_texts = [
        *map(make_toxic_text, range(1000, 1100)),
        f"{generate_prose(0, 30_000)} GRXL!",
        "Snorkwit",
    ]
    assert min(model.scores(pa.array(unseen_texts)).to_pylist()) > 0.5

    scored = score_toxicity(
        documents(spark, make_edge_case_rows(), clashing=True), model
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in scored) == sort_rows(
        make_edge_case_rows()
    )
    assert all(0 < row.score < 0.3 and row.predicted == 0 for row in scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(4, 0), (6, 0)]], ids=["none", "one class"])
def test_too_few_labels_give_a_constant_score(spark, marks):
    model = fit_toxicity(
        documents(spark, make_edge_case_rows(), clashing=True), labels(spark, marks)
    )
    (score,) = set(
        model.scores(pa.array(["", "grxl", generate_prose(1, 99)])).to_pylist()
    )
    assert score < 0.3


def test_toxicity_query_on_held_out_documents(spark):
    rows = {
        row.doc_id: row
        for row in run_toxicity(spark, str(sample_folder("sf0.1"))).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, row in rows.items()
    )
    label_rows = load_sample_rows("labels", "doc_id", "toxic", size="sf0.1")
    held_out = [
        (toxic, rows[i].predicted) for i, toxic in label_rows if rows[i].held_out
    ]
    y_true, y_pred = np.transpose(held_out)
    assert y_true @ y_pred >= 0.93 * max(y_true.sum(), y_pred.sum())


def test_quality_on_held_out_documents(spark, samples):
    train_labels = read_table(spark, samples, "labels").where("doc_id % 2 = 0")
    scored = fit_and_score_quality(
        read_table(spark, samples, "documents"), train_labels
    )
    predictions = dict(scored.select("doc_id", "kept").collect())
    is_correct = [
        predictions[i] == label
        for i, label in load_sample_rows("labels", "doc_id", "quality")
        if i % 2
    ]
    assert np.mean(is_correct) >= 0.98


def test_borderline_score_follows_site_prior_weighted_by_sample_size(spark):
    model = Logistic(
        -8.0 * (np.array(FEATURES) == "capitals"), intercept=4.0, base_rate=0.5
    )
    sites = {"good/a": (60, 0), "bad/a": (0, 60), "new/a": (0, 1)}
    sites |= {"mix/a": (30, 0), "mix/b": (0, 30)}
    rows = [
        (f"https://www.{site}/page", text)
        for site, (n_good, n_bad) in sites.items()
        for text in ["fine"] * n_good + ["LOUD"] * n_bad + ["soSO"]
    ]
    pages = spark.createDataFrame(rows, "url string, text string").coalesce(2)
    scored = (
        score_quality(pages, model, *parse_host_and_path(col("url")))
        .where("text = 'soSO'")
        .collect()
    )
    scores = {site: row.score for row in scored for site in sites if site in row.url}
    assert {row.text_score for row in scored} == {0.5}
    assert sorted(scores, key=scores.get) == [
        "bad/a",
        "mix/b",
        "new/a",
        "mix/a",
        "good/a",
    ]
    assert scores["mix/b"] < 0.1 < 0.2 < scores["new/a"] < 0.5 < 0.9 < scores["mix/a"]


def test_recovers_beta_prior_strength(spark):
    rng, groups = random.Random(1), []
    for _ in range(2000):
        n = rng.randint(1, 60)
        n_good = float(rng.binomialvariate(n, rng.betavariate(16, 4)))
        groups.append((n, n_good, n_good))
    group_stats = spark.createDataFrame(groups, "n long, good double, squares double")
    assert estimate_prior_strength(group_stats, []) == pytest.approx(20, rel=0.2)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_all_non_blank_texts_when_trained_without_labels(spark, rows):
    docs = documents(spark, rows, clashing=True)
    model = fit_quality(docs, labels(spark, []))
    scored = score_quality(docs, model, *parse_host_and_path(col("text"))).select(
        "doc_id", "text", "kept"
    )
    expected = [(doc_id, text, bool(text and text.strip())) for doc_id, text in rows]
    assert sort_rows(scored.collect()) == sort_rows(expected)
