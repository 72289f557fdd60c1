"""Check that counts and output stay exact when each task fails after processing and is retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ridelake.jobs import cleaning, publishing
from ridelake.operators.audit import publish_audit
from ridelake.operators.events import event_encode
from ridelake.schema import MESSAGE_ID, PROCESS_DAY
from ridelake.sources.lake import batch_append_sink
from tests.building import generate_city_rides, ride, make_silver_df
from tests.comparing import column_values


@pytest.fixture
def flaky_rides(spark) -> DataFrame:
    """Return 100 valid rides, 10 duplicates and one ride with a null key."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rides_df = make_silver_df(
        spark, [*generate_city_rides(100), *generate_city_rides(10), ride(None)]
    )
    return rides_df.mapInArrow(fail_first_attempt, rides_df.schema)


def test_file_topic_publish_is_exactly_once_with_task_retries(
    spark, stage, flaky_rides
):
    receipt = publishing.event_publish(event_encode(flaky_rides), stage.topic)
    assert receipt.to_send == sum(receipt.delivered.values()) == 111
    assert stage.topic.read(spark).select(*MESSAGE_ID).distinct().count() == 111
    assert set(
        column_values(publish_audit(stage.topic.read(spark)), "missing_offsets")
    ) == {0}


def test_batch_append_is_exactly_once_with_task_retries(spark, stage, flaky_rides):
    batch_append_sink(flaky_rides, stage.table, PROCESS_DAY, batch_id=0)
    assert spark.read.parquet(stage.table).count() == 111


def test_cleaning_counts_are_exact_with_task_retries(stage, flaky_rides):
    counts = cleaning.clean_silver(flaky_rides, stage.table, stage.path("rejected"))
    assert counts == cleaning.CleaningCounts(clean=100, rejected=1, dropped_repeats=10)
