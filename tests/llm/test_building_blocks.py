"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, spark_partition_id

from ridelake.llm import blocks
from ridelake.llm.components import connected_components
from ridelake.llm.corpus import select_unique_texts, lower_ascii
from ridelake.llm.counters import count_cells
from ridelake.llm.sampling import SampleBound, sample_labelled_texts
from ridelake.llm.skew import salted_join, with_group_totals
from ridelake.llm.tables import Workspace
from ridelake.relational import create_local_df
from ridelake.session import session_with_settings
from ridelake.sources import storage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
)


@pytest.fixture
def skewed(spark):
    """Build 6000 rows, half with key 0, in a session fixed at 16 shuffle partitions."""
    session = session_with_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )
    return session.range(6000).withColumn("key", expr("IF(id % 2 = 0, 0, id % 500)"))


def largest_partition_share(rows) -> float:
    return max(Counter(row.task for row in rows).values()) / len(rows)


def test_group_totals_are_exact_and_distribute_hot_key(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], ["id"], n=(F.sum, lit(1)), top=(F.max, "id")
    )
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    count_by_key = Counter(row.key for row in rows)
    max_id_by_key = {row.key: row.id for row in sorted(rows)}
    assert len(rows) == 6000
    assert all(
        (row.n, row.top) == (count_by_key[row.key], max_id_by_key[row.key])
        for row in rows
    )
    assert largest_partition_share(rows) < 0.25


def test_salted_join_is_exact_and_distributes_hot_key(skewed):
    lookup_df = skewed.sparkSession.range(400).select(
        col("id").alias("key"), expr("id AS value")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], "left")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(6000))
    assert all(row.value == (row.key if row.key < 400 else None) for row in rows)
    assert largest_partition_share(rows) < 0.25


def test_connected_components_handles_long_chains_and_star_graphs(spark, work):
    chain = random.Random(0).sample(range(60), 60)
    star_edges = [(500, leaf) for leaf in range(100, 400)]
    edges = [*zip(chain, chain[1:]), *star_edges, (700, 700), (801, 800), (800, 801)]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), work
    ).collect()
    expected = [(node, 0) for node in range(1, 60)]
    expected += [(node, 100) for node in [*range(101, 400), 500]]
    assert sorted(actual) == [*expected, (801, 800)]


def test_count_cells_sums_across_multiple_aggregation_levels(spark):
    texts_df = spark.range(500, numPartitions=7).select(
        col("id").cast("string").alias("text")
    )
    counts = count_cells(
        texts_df, lambda block: block.cast("int64").to_numpy() % 99, 99, fan_in=2
    )
    assert counts.tolist() == np.bincount(np.arange(500) % 99).tolist()


def test_sampling_respects_bounds_and_includes_rare_label(spark):
    df = spark.range(3000).select(
        format_string("text %05d", "id").alias("text"),
        expr("CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'usual' END").alias(
            "label"
        ),
    )
    balanced_sample = sample_labelled_texts(
        df, SampleBound(documents=100), balanced=True
    )
    label_counts = Counter(balanced_sample["label"].to_pylist())
    assert (
        set(label_counts) == {"rare", "usual"}
        and label_counts["rare"] == 5
        and 25 < label_counts["usual"] < 95
    )
    assert (
        sample_labelled_texts(df, SampleBound(documents=100, text_bytes=205)).num_rows
        == 20
    )
    assert (
        sample_labelled_texts(df.repartition(5), SampleBound(100), balanced=True)
        == balanced_sample
    )


def test_select_unique_texts_returns_one_text_per_id(spark):
    assert sorted(
        select_unique_texts(documents(spark, EDGE_CASE_ROWS)).collect()
    ) == list(EDGE_CASE_TEXTS.items())


def test_lower_ascii_lowercases_only_ascii_letters(spark):
    lowercased_df = make_documents_df(spark, ["ABC xyz", "ÄBÇ İI K"]).select(
        lower_ascii(col("text"))
    )
    assert sorted(row[0] for row in lowercased_df.collect()) == ["abc xyz", "ÄbÇ İi K"]


def test_workspace_deletes_only_its_own_directory_on_error(spark, work):
    other_table = work.table(spark.range(3), "other")
    with pytest.raises(ZeroDivisionError), Workspace(
        spark, "test"
    ) as failing_workspace:
        spark.range(1).write.parquet(path := failing_workspace.path("rows"))
        raise ZeroDivisionError
    assert not storage.exists(spark, path)
    assert other_table.rows.count() == other_table.count == 3


@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\rabé\xa0\x00", max_size=12), min_size=1)
)
def test_word_splitting_matches_bytes_split(texts):
    words = blocks.Words(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary()[words.ids()].tolist()
    actual = [tokens[start:end] for start, end in zip(words.firsts, words.firsts[1:])]
    assert actual == [(text or "").encode().split() for text in texts]


def test_block_slices_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(
        ["a", "b" * 2 * blocks.BLOCK_BYTES, None, *["c"] * blocks.BLOCK_ROWS]
    )
    assert [len(texts[row_slice]) for row_slice in blocks.block_slices(texts)] == [
        1,
        1,
        blocks.BLOCK_ROWS,
        1,
    ]


def test_apply_edits_merges_overlapping_spans():
    assert (
        blocks.apply_edits("0123456789", [(4, 8, "B"), (2, 5, "A"), (2, 3, "C")])
        == "01A89"
    )
