"""End-to-end tests for the five-stage corpus pipeline, with one injected case per stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ridelake.relational import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    random_text,
)

CLEAN_DOCS = {i: random_text(i, 150) for i in range(60)}
# Synthetic spam.
JUNK_DOCS = {100 + i: f"WIN $$$ {i} NOW!!! " * (20 + i) for i in range(20)}
QUESTION = random_text(1000, 20)
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: replace_words(CLEAN_DOCS[2], 0, 2),
    202: f"{random_text(202, 100)} {QUESTION}",
    203: f"{random_text(203, 3000)} {QUESTION}",
}


def write_dataset(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_local_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_packs_clean_documents(spark, tmp_path, plain_ids):
    texts = CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS
    labels = [(i, int(i in CLEAN_DOCS)) for i in [*CLEAN_DOCS, *JUNK_DOCS] if i % 2]
    pieces_df = corpus_pipeline.run(
        spark, write_dataset(spark, tmp_path, texts.items(), labels)
    )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        i: len(plain_ids(texts[i])) + 1 for i in {*CLEAN_DOCS, 200, 203} - {1}
    }


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    return write_dataset(
        spark, tmp_path_factory.mktemp("corpus"), [], [(None, 1), (4, None)]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", []),
        ("exact_dedup", [1]),
        ("jaccard_join", [8]),
        ("decontamination", [9]),
    ],
)
def test_filter_stage_returns_retained_edge_case_rows_unchanged(
    spark, unlabelled, name, dropped
):
    rows = [*EDGE_CASE_ROWS, (8, LONG_TEXT + " more"), (9, QUESTION)]
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "a.b": lit(1)}
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, unlabelled)
    expected = {row for row in rows if row[0] not in (None, *dropped)} - {
        (5, "lesser text")
    }
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(expected)


def test_empty_corpus_returns_no_pieces(spark, unlabelled):
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
