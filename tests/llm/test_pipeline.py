import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from daybook.llm.frames import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def write_tables(spark, data_dir, rows, labels=(), benchmark_items=()):
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    tables = {
        "documents": documents(spark, rows, clashing=True).withColumns(
            metadata_columns
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_prose("item", 25)
    passage = generate_prose("passage", 60)
    clean = [(n, generate_prose(n, 40 + 3 * n)) for n in range(100, 140)]
    # Synthetic, deliberately corrupted text.
    corrupted = [
        (n, "### ".join(generate_prose(n, 3 * n).upper().split()))
        for n in range(200, 210)
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, replace_random_words(clean[1][1], 1, 2)),
        clean[2],
    ]
    overlapping = [
        (400, f"{generate_prose(400, 90)}<{passage}>"),
        (401, f"[{passage}]{generate_prose(401, 90)}"),
    ]
    rows = [
        *clean,
        *corrupted,
        (250, None),
        *duplicates,
        *overlapping,
        (500, f"{generate_prose(500, 90)} {benchmark_text}"),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in (clean + corrupted)[::2]]
    docs = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    expected_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    dropped_ids_by_stage = [{*range(200, 210), 250}, {300, 301}, set(), {500}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    expected = [
        *clean,
        (400, f"{generate_prose(400, 90)}<>"),
        (401, f"[]{generate_prose(401, 90)}"),
    ]
    actual = docs.select("doc_id", "text", "n_chars").orderBy("doc_id").collect()
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


@pytest.mark.parametrize(
    ("stage", "n_rows"), list(zip(corpus_pipeline.STAGES, [11, 13, 11, 15]))
)
def test_each_filtering_stage_handles_edge_cases(spark, tmp_path, stage, n_rows):
    docs = write_tables(spark, tmp_path, make_edge_case_rows())
    filtered_df = stage[1](spark, docs, str(tmp_path))
    assert filtered_df.dtypes == docs.dtypes and len(filtered_df.collect()) == n_rows


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
