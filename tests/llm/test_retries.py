"""Tests that task retries and falling back from broadcast to shuffle joins do not change results."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext

from ridelake import relational
from ridelake.llm import plans
from ridelake.llm.decontamination import find_contamination
from ridelake.llm.exact_dedup import exact_duplicates
from ridelake.llm.jaccard_join import jaccard_components
from ridelake.llm.line_chunks import remove_repeated_chunks
from ridelake.llm.sanitisation import sanitise
from ridelake.llm.suffix_array import remove_repeated_passages
from ridelake.session import session_with_settings, map_concurrently
from tests.llm.corpora import replace_words, random_text

# Near-duplicates of five texts, each with a synthetic email address.
TEXTS = [
    replace_words(random_text(seed % 5, 120), seed, seed % 3).replace("a ", "a\n")
    + f" w{seed % 7}@example.com"
    for seed in range(40)
]
OPERATORS = (
    jaccard_components,
    exact_duplicates,
    lambda docs_df: find_contamination(
        docs_df, docs_df.filter("doc_id = 3").toDF("item_id", "text")
    ).matches,
    remove_repeated_passages,
    remove_repeated_chunks,
    sanitise,
    plans.packed_pieces,
)


def run_operators(docs_df):
    return map_concurrently(
        docs_df.sparkSession,
        lambda operator: sorted(operator(docs_df).collect()),
        OPERATORS,
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("retries") / "documents")
    relational.create_local_df(
        spark, enumerate(TEXTS), "doc_id long, text string"
    ).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def expected(spark, source):
    return run_operators(spark.read.parquet(source))


def test_task_retries_do_not_change_results(spark, source, expected):
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs_df = spark.read.parquet(source)
    assert (
        run_operators(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
        == expected
    )


def test_disabling_broadcast_joins_does_not_change_results(
    spark, source, expected, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", -1)
    session = session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    assert run_operators(session.read.parquet(source)) == expected
