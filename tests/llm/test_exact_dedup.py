"""Tests for streaming exact deduplication."""

import hashlib
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from ridelake.llm import exact_dedup
from ridelake.llm.exact_dedup import StreamingDeduplicator, exact_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents_df,
)


def test_keeps_largest_id_and_ignores_only_ascii_case(spark):
    texts = ["Copy", "cOPY", "copy ", "É", "é", None, "", *["hot"] * 600]
    rows = collect_by_id(exact_duplicates(make_documents_df(spark, texts)))
    expected = [
        (1, 2),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (6, 2),
        (6, 2),
        *[(606, 600)] * 600,
    ]
    assert [(row.keep_id, row.group_size) for row in rows.values()] == expected
    assert all(row.kept == (row.doc_id == row.keep_id) for row in rows.values())
    assert rows[0].digest == hashlib.sha256(b"copy").hexdigest()


def test_classifies_all_edge_case_rows_and_keeps_one_per_group(spark):
    rows = exact_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT + ".")])
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        [(None, None, 1, True), (None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]
        + [(4, 4, 2, True), (4, 4, 2, False)]
        + [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, 6, -7, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_recovers_state_after_crash_and_resolves_digest_collisions(
    spark, tmp_path, monkeypatch
):
    source_path = str(tmp_path / "a source")
    original_settings = spark.conf.getAll

    def make_deduplicator():
        # Use the text length as the digest so that most texts collide.
        return StreamingDeduplicator(
            spark, source_path, str(tmp_path / "job"), digest=length
        )

    documents(spark, [(5, "abc"), (6, "xyz"), (7, "long")]).coalesce(1).write.parquet(
        source_path
    )
    make_deduplicator().catch_up()
    incremental_df = documents(spark, [(1, "ABC"), (2, "xyz"), (3, "new"), (9, "long")])
    incremental_df.coalesce(2).write.parquet(source_path, mode="append")
    original_method = StreamingDeduplicator._judge

    def crash_before_commit(*args):
        original_method(*args)
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamingDeduplicator, "_judge", crash_before_commit)
        make_deduplicator().catch_up(files_per_batch=1)
    monkeypatch.setattr(exact_dedup, "_MOST_NAMED_FILES", 0)
    make_deduplicator().catch_up(files_per_batch=1)

    rows_by_id = collect_by_id(make_deduplicator().verdicts())
    assert {i: row.first_id for i, row in rows_by_id.items() if row.is_copy} == {
        1: 5,
        9: 7,
    }
    keep_ids = {
        i: row.keep_id for i, row in collect_by_id(make_deduplicator().groups()).items()
    }
    assert keep_ids == {1: 5, 2: 6, 3: 3, 5: 5, 6: 6, 7: 9, 9: 9}
    assert list((tmp_path / "job").rglob("*.changelog")), "the state is not in RocksDB"
    assert spark.conf.getAll == original_settings
