"""Tests for the Jaccard join, checked against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from ridelake.llm import jaccard_join
from ridelake.llm.jaccard_join import FilterConfig, jaccard_components
from ridelake.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    make_documents_df,
    random_text,
)

SMALL_TILES = FilterConfig(frequency_cells=4096, tile_rows=4)


def shingle_sets(texts, width):
    word_lists = [
        re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        for t in texts
    ]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)}
        for w in word_lists
    ]
    return [shingles - {()} for shingles in sets]


def brute_force_similar_pairs(sets, threshold):
    return [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]


def brute_force_components(texts, width, threshold):
    """Return the distinct shingle count and connected component id of each text."""
    sets, components = shingle_sets(texts, width), list(range(len(texts)))
    for i, j, *_ in brute_force_similar_pairs(sets, threshold):
        min_id, max_id = sorted((components[i], components[j]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return list(zip(map(len, sets), components))


def make_near_duplicate_texts() -> list[str]:
    """Generate chains and loose clusters of near-duplicates, shared boilerplate, and tiny texts."""
    rng, texts = random.Random(3), []
    for cluster_id in range(12):
        members = [random_text(cluster_id, rng.randrange(40, 200))]
        for _ in range(14):
            members.append(
                replace_words(rng.choice(members), rng.random(), rng.randrange(4))
            )
        texts += members
    texts += [
        random_text(50, 60) + " " + random_text(100 + i, i % 12) for i in range(40)
    ]
    texts += [random_text(200 + i, i % 14, vocabulary=2) for i in range(60)]
    texts += ["One\tTWO\n", "one two", "É b c", "é b c", "one\xa0two"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts()
    components_df = jaccard_components(
        make_documents_df(spark, texts), SimilarityConfig(width, threshold), SMALL_TILES
    )
    assert [
        row[1:] for row in collect_by_id(components_df).values()
    ] == brute_force_components(texts, width, threshold)


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [*make_near_duplicate_texts(), "", ""]
    sets = shingle_sets(texts, 2)
    representative_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    result = jaccard_join.jaccard_join(
        make_documents_df(spark, texts), SimilarityConfig(2, 0.85), SMALL_TILES
    )
    assert [
        row.representative_id for row in collect_by_id(result.members).values()
    ] == representative_ids
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, 0.85)
        if set(pair[:2]) <= set(representative_ids)
    ]
    assert sorted(result.links.collect()) == expected


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_text(1, 12).split()
    rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:11])),
        (12, " ".join(words[2:])),
    ]
    rows += [
        (13, replace_words(LONG_TEXT, 1, 50)),
        (14, LONG_TEXT[:900_000]),
        *EDGE_CASE_ROWS,
    ]
    rows_by_id = collect_by_id(
        jaccard_components(documents(spark, rows), SimilarityConfig(3, 0.9))
    )
    assert list(rows_by_id) == [-7, 1, 2, 3, 4, 5, 6, 10, 11, 12, 13, 14]
    assert {i: row.component_id for i, row in rows_by_id.items() if row[2] != i} == {
        11: 10,
        13: 6,
    }
    assert [rows_by_id[i].n_shingles for i in (1, 2, 3, 4, 6, 10, 11)] == [
        0,
        0,
        0,
        1,
        219_998,
        10,
        9,
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each exact verification call."""
    pair_counts = []
    original_verify = jaccard_join._exactly_similar

    def count_and_verify(pairs, similarity):
        pair_counts.append(pairs.count())
        return original_verify(pairs, similarity)

    monkeypatch.setattr(jaccard_join, "_exactly_similar", count_and_verify)
    return pair_counts


def test_cluster_just_below_threshold_avoids_pairwise_verification(spark, compared):
    texts = [replace_words(random_text(0, 200), seed, 3) for seed in range(200)]
    rows_by_id = collect_by_id(jaccard_components(make_documents_df(spark, texts)))
    assert [row[1:] for row in rows_by_id.values()] == brute_force_components(
        texts, 5, 0.8
    )
    assert sum(compared) < 5 * 200


def test_large_cluster_needs_few_comparisons(spark, compared):
    texts = [replace_words(random_text(0, 300), seed, 1) for seed in range(600)] + [
        random_text(1, 50)
    ] * 600
    rows_by_id = collect_by_id(jaccard_components(make_documents_df(spark, texts)))
    assert [row.component_id for row in rows_by_id.values()] == [0] * 600 + [600] * 600
    assert sum(compared) < 5 * 600


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_join.jaccard_join(documents(spark, []))] == [
        [],
        [],
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
