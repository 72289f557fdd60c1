"""Tests for sparse suffix array deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridelake.llm.suffix_array import (
    PassageConfig,
    minimisers,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    make_documents_df,
    random_text,
)


def brute_force_deduplicate(texts, window_size):
    """Yield each text's retained words and its total, repeated and removed word counts."""
    tokenised_texts = [text.split() for text in texts]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in tokenised_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for words, doc_windows in zip(tokenised_texts, windows):
        repeated, removed = set(), set()
        for start, window in enumerate(doc_windows):
            repeated.update(
                range(start, start + window_size) if counts[window] > 1 else ()
            )
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield retained_words, len(words), len(repeated), len(removed)


def make_corpus(window_size: int) -> list[str]:
    """Build passages near the minimum length, near-duplicates, and periodic and two-word-vocabulary texts."""
    rng = random.Random(window_size)
    passage = random_text(0, 3 * window_size).split()
    texts = [
        replace_words(random_text(1, 4 * window_size), seed, seed % 3)
        for seed in range(30)
    ]
    for seed in range(100, 160):
        start = rng.randrange(2 * window_size)
        excerpt = "\n".join(passage[start : start + window_size + rng.randrange(-1, 3)])
        texts.append(
            f"{random_text(seed, seed % 7)} {excerpt}  é {random_text(-seed, seed % 5)}"
        )
    texts += [random_text(seed, 40, vocabulary=2) for seed in range(40)]
    return [*texts, "a " * 3 * window_size, "b c d " * window_size]


@pytest.mark.parametrize(
    ("passages", "bucket_rows"),
    [
        (PassageConfig(), 1024),
        (PassageConfig(), 3),
        (PassageConfig(10, 2), 16),
        (PassageConfig(9, 9), 1024),
    ],
    ids=["whole buckets", "split buckets", "short seeds", "every suffix"],
)
def test_deduplication_matches_brute_force(spark, passages, bucket_rows):
    texts = make_corpus(passages.min_words)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), passages, bucket_rows=bucket_rows
    )
    rows = [
        (row.text.split(), *row[2:5]) for row in collect_by_id(deduplicated_df).values()
    ]
    assert rows == list(brute_force_deduplicate(texts, passages.min_words))


def test_preserves_edge_case_rows_and_detects_duplicate_at_end_of_long_text(spark):
    suffix = " ".join(LONG_TEXT.split()[-50:])
    rows = collect_by_id(
        remove_repeated_passages(
            documents(spark, [*EDGE_CASE_ROWS, (9, f"é🙂 {suffix} ü")])
        )
    )
    assert {i: row.text for i, row in rows.items()} == EDGE_CASE_TEXTS | {9: "é🙂  ü"}
    assert rows[9].removed == [(3, 3 + len(suffix))]
    assert rows[6][2:5] == (220_000, 50, 0)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_minimiser_is_leftmost_minimum_hash(values, window_size):
    windows = [
        values[start : start + window_size]
        for start in range(len(values) - window_size + 1)
    ]
    expected = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert (
        minimisers(np.array(values, np.uint64) << 32, window_size).tolist() == expected
    )
