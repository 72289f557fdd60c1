"""Tests for the attention-based quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.quality import (
    PASSAGE_BYTES,
    QualityModel,
    assess_quality,
    build_passage_bags,
    train_quality_model,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

PASSAGE_COUNT = 12
# Synthetic spam. Any document containing it counts as low quality.
JUNK_PASSAGE = ("BUY NOW $$$ 100% FREE!!! " * 20)[:PASSAGE_BYTES]


def make_document(seed: int, junk_index: int | None) -> str:
    passages = [
        random_text(seed * PASSAGE_COUNT + i, 80)[:PASSAGE_BYTES]
        for i in range(PASSAGE_COUNT)
    ]
    return "".join(
        JUNK_PASSAGE if i == junk_index else passage
        for i, passage in enumerate(passages)
    )


def collect_quality_scores(spark, model, rows):
    scored_df = documents(spark, rows).select(
        "doc_id", assess_quality(model, "text").alias("quality")
    )
    return scored_df.select("doc_id", "quality.*").collect()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, make_document(i, None if i % 3 else rng.randrange(12)), i % 3 > 0)
        for i in range(240)
    ]
    rows += [(None, None, None), (1, JUNK_PASSAGE, None), rows[0]]
    return train_quality_model(documents(spark, rows, "quality boolean"), steps=300)


def test_attention_locates_junk_passage_in_unseen_documents(spark, model):
    junk_index_by_doc = {
        i: i % PASSAGE_COUNT if i % 5 == 0 else None for i in range(1000, 1100)
    }
    for row in collect_quality_scores(
        spark,
        model,
        [(i, make_document(i, index)) for i, index in junk_index_by_doc.items()],
    ):
        assert row.n_passages == PASSAGE_COUNT
        assert (row.score >= 0.3) == (junk_index_by_doc[row.doc_id] is None)
        assert junk_index_by_doc[row.doc_id] in (None, row.key_passage)


def test_junk_at_end_of_long_text_lowers_score(spark, model):
    clean_row, junk_row = sorted(
        collect_quality_scores(
            spark, model, enumerate([LONG_TEXT, LONG_TEXT + JUNK_PASSAGE * 500])
        )
    )
    assert clean_row.score > 0.7 and junk_row.score < 0.3


def test_scores_all_edge_case_rows(spark, model):
    rows = collect_quality_scores(spark, model, EDGE_CASE_ROWS)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    null_row, empty_row = (row for row in rows if row.doc_id in (1, 2))
    assert null_row.score == pytest.approx(empty_row.score) and null_row[
        2:
    ] == empty_row[2:] == (1, 0)
    assert collect_quality_scores(spark, model, []) == []


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None)]])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    model = train_quality_model(documents(spark, rows, "quality int"))
    assert [
        row.score for row in collect_quality_scores(spark, model, [(1, "any text")])
    ] == [0.5]


def test_passage_bags_are_independent_of_adjacent_texts():
    texts = ["one two one two", "", "two one " * 70, "one"]
    batched_bags = build_passage_bags(pa.array(texts))
    unbatched_features = np.vstack(
        [build_passage_bags(pa.array([text])).features for text in texts]
    )
    assert batched_bags.offsets.tolist() == [0, 1, 2, 5, 6]
    assert np.array_equal(batched_bags.features, unbatched_features)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weight.shape
        for name, weight in QualityModel.untrained(rng).weights.items()
    }
    weights = {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    bags = build_passage_bags(
        pa.array([make_document(1, 3), "short", JUNK_PASSAGE * 2])
    )
    labels = np.array([0, 1, 0])

    def compute_loss(name: str, step: np.ndarray) -> float:
        scores = (
            QualityModel({**weights, name: weights[name] + step}).forward(bags).scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in QualityModel(weights).gradients(bags, labels).items():
        step = rng.normal(0, 1e-6, shapes[name])
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name
