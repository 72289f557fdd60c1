import random
from statistics import median_low

import pytest

from ridelake import relational
from ridelake.session import with_settings
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed ``(key, position, value)`` rows, about half of which share one hot key."""
    rng = random.Random(0)
    keys = ["hot"] * 30 + [None] * 3 + [f"k{i}" for i in range(27)]
    return [(rng.choice(keys), position, rng.randrange(20)) for position in range(600)]


@pytest.fixture
def frame(spark, rows):
    return relational.create_local_df(
        spark, rows, "key string, position int, value int"
    )


def group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    return {key: [row for row in rows if row[0] == key] for key, _, _ in rows}


def test_with_previous_row_across_partition_boundaries(spark, frame, rows):
    lagged_df = relational.with_previous_row(frame, ["key"], ["position"], ["value"])
    expected = [
        (row[1], previous_row[2])
        for group in group_by_key(rows).values()
        for previous_row, row in zip([(None, None, None), *group], group)
    ]
    multi_partition_settings = {
        "spark.sql.shuffle.partitions": 11,
        "spark.sql.adaptive.enabled": False,
    }
    assert_rows(
        with_settings(lagged_df, multi_partition_settings).select(
            "position", "previous.value"
        ),
        expected,
    )


def test_max_row_per_key(frame, rows):
    expected = [
        (key, *max(row[:0:-1] for row in group))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows(
        relational.max_row_per_key(frame, "key", ["value", "position"]), expected
    )


def test_lower_median(frame, rows):
    ranks_df = relational.value_ranks(frame, ["key"], "value")
    expected = [
        (key, median_low(row[2] for row in group))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows(ranks_df.groupBy("key").agg(relational.lower_median("value")), expected)
