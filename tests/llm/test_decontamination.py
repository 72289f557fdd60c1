"""Tests for phrase and proximity search in the positional index, and the contamination rule."""

from pyspark.sql.functions import input_file_name

from ridelake import relational
from ridelake.llm.decontamination import find_contamination
from ridelake.relational import create_local_df
from ridelake.session import session_with_settings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_df,
    random_text,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, window_size):
    words = text.split()
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        terms = item_text.split()
        size = min(window_size, len(terms))
        ngrams = [terms[i : i + size] for i in range(len(terms) - size + 1) if terms]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids)


def test_hits_match_brute_force_when_all_words_are_frequent(spark):
    texts = [random_text(seed, seed, vocabulary=4) for seed in range(80)]
    items = [
        (i, random_text(1000 + i, i, vocabulary=4)) for i in (0, 3, 4, 5, 6, 9, 10, 21)
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window=5,
        slop=1,
    )
    rows = [
        (row.n_words, row.n_hit, row.item_ids)
        for row in collect_by_id(result.documents).values()
    ]
    assert rows == [brute_force_contamination(text, items, 5) for text in texts]


def test_proximity_matches_are_reported_but_not_flagged_as_contamination(spark):
    texts = [
        "So: the QUICK, brown_fox jumps!",
        "the quick and brown fox jumps",
        "the brown quick fox jumps",
        "the quick and very very very brown fox jumps",
        "the quick brown fox, quick brown jumps",
    ]
    texts += ["quick brown fox jumps"] * 3
    benchmark_df = make_benchmark_df(spark, [(1, "The quick brown fox jumps")])
    result = find_contamination(make_documents_df(spark, texts), benchmark_df, slop=1)
    assert sorted(result.matches.collect()) == [
        (0, 1, 1, 5, 0),
        (1, 1, 0, 5, 1),
        (2, 1, 0, 5, 1),
    ]
    flags = [
        (row.contaminated, row.n_near_matches)
        for row in collect_by_id(result.documents).values()
    ]
    assert flags == [(True, 0), (False, 1), (False, 1), *[(False, 0)] * 5]


def test_handles_edge_case_rows_and_hit_ratio_at_threshold(spark):
    passage = random_text(1, 13)
    suffix = " ".join(LONG_TEXT.split()[-14:])
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{random_text(2, 247)} {passage}"),
        (11, f"{random_text(2, 248)} {passage}"),
    ]
    items = [
        (1, passage),
        (1, passage),
        (2, suffix),
        (3, "ТЕКСТ"),
        (4, "текст"),
        (5, None),
    ]
    items += [(6, "?!"), (None, "twice")]
    rows_by_id = collect_by_id(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).documents
    )
    assert list(rows_by_id) == [*EDGE_CASE_TEXTS, 10, 11]
    hits = {
        i: (row.n_hit, row.item_ids)
        for i, row in rows_by_id.items()
        if row.n_hit or row.item_ids
    }
    assert hits == {-7: (1, ["4"]), 6: (14, ["2"]), 10: (13, ["1"]), 11: (13, ["1"])}
    assert [i for i, row in rows_by_id.items() if row.contaminated] == [-7, 10]
    assert [rows_by_id[i].n_words for i in (1, 2, 3, 6)] == [0, 0, 0, 220_000]


def test_frequent_passage_is_distributed_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    session = session_with_settings(spark, settings)
    passage = random_text(1, 13)
    texts = [f"{'so ' * (i % 5)}{passage}" for i in range(3000)]
    matches_df, _ = find_contamination(
        make_documents_df(session, texts), make_benchmark_df(session, [(7, passage)])
    )
    assert sorted(matches_df.collect()) == [(i, 7, i % 5, 13, 0) for i in range(3000)]
    assert matches_df.select(input_file_name()).distinct().count() == 3


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark_result = find_contamination(
        make_documents_df(spark, ["two words"]), make_benchmark_df(spark, [])
    )
    assert empty_benchmark_result.documents.collect() == [(0, 2, 0, [], 0, False)]
    empty_corpus_result = find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "two words")])
    )
    assert (
        empty_corpus_result.documents.collect()
        == empty_corpus_result.matches.collect()
        == []
    )
