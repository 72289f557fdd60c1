"""Builders for test rides, messages and datasets. All data is synthetic."""

import json
import math
import random
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake import schema
from ridelake.sources.dataset import TABLES
from ridelake.sources.topic import FileTopic
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.sinks import read_appended

DAY = date(2025, 2, 3)
NOON = datetime(2025, 3, 10, 12)
HEADER = ",".join(schema.RIDE_FIELDS)


def minutes_after_noon(minutes: float) -> datetime:
    """Return the UTC time ``minutes`` minutes after ``NOON``."""
    return NOON + timedelta(minutes=minutes)


def ride(
    key: str | None = "a", when: datetime | str | None = NOON, **changes: object
) -> dict:
    """Build a ride that defaults to a valid city-centre trip; ``changes`` overrides its fields."""
    return {
        "key": key,
        "fare_amount": 10.0,
        "pickup_datetime": (
            f"{when:%Y-%m-%d %H:%M:%S} UTC" if isinstance(when, datetime) else when
        ),
        "pickup_longitude": -73.985,
        "pickup_latitude": 40.755,
        "dropoff_longitude": -73.965,
        "dropoff_latitude": 40.775,
        "passenger_count": 1.0,
        **changes,
    }


def landed(row: dict, day: date = DAY) -> dict:
    """Convert a ride to a silver row, using ``day`` as the processing day if it has none."""
    return {**dict(zip(schema.PROCESS_DAY, (day.year, day.month, day.day))), **row}


def message(
    offset: int, content: dict | bytes | None, arrived_at: datetime = NOON
) -> dict:
    """Build a ride topic message whose payload is a JSON-encoded ride or raw bytes."""
    if isinstance(content, dict):
        content = json.dumps(content, separators=(",", ":")).encode()
    return {
        "topic": schema.RIDE_TOPIC,
        "partition_no": 0,
        "msg_offset": offset,
        "arrived_at": arrived_at.replace(tzinfo=UTC),
        "payload": content,
    }


def make_event(content: dict | str, received_at: datetime = NOON) -> dict:
    """Build a labelled feed event whose payload is a JSON-encoded ride or raw text."""
    if isinstance(content, dict):
        content = json.dumps({name: str(value) for name, value in content.items()})
    received_at = received_at.replace(tzinfo=UTC)
    return {
        "received_at": received_at,
        "event_type": schema.RIDE_EVENT,
        "payload": content,
    }


def make_area(
    area_id: int, west: float, east: float, south: float, north: float
) -> dict:
    """Build an area row for a district with the given bounding box."""
    values = (area_id, f"area {area_id}", "district", west, east, south, north)
    return dict(zip(schema.AREA_SCHEMA.names, values))


def generate_city_rides(
    num_rides: int, seed: int = 0, days: float = 420, spread: float = 0.02
) -> list[dict]:
    """Generate rides between a few hubs from 2024 on, with a night surcharge and a rate increase."""
    rng = random.Random(seed)
    hubs = [(-73.985, 40.755)] * 3 + [
        (-74.005, 40.715),
        (-73.87, 40.77),
        (-73.78, 40.645),
    ]

    def random_point() -> list[float]:
        return [round(rng.gauss(degrees, spread), 6) for degrees in rng.choice(hubs)]

    def random_ride(index: int) -> dict:
        pickup_time = datetime(2024, 1, 1) + timedelta(days=rng.uniform(0, days))
        pickup, dropoff = random_point(), random_point()
        km = 84.3 * abs(pickup[0] - dropoff[0]) + 111.2 * abs(pickup[1] - dropoff[1])
        fare = (
            2.5
            + km * (1.5 if pickup_time < datetime(2024, 4, 1) else 1.9)
            + 3 * (pickup_time.hour < 6)
        )
        return ride(
            f"{seed}-{index}",
            pickup_time,
            fare_amount=round(math.fabs(rng.gauss(fare, 0.3)), 2),
            passenger_count=float(rng.randint(1, 6)),
            **dict(zip(schema.COORDINATES, pickup + dropoff)),
        )

    return [
        landed(random_ride(index), DAY + timedelta(index % 3))
        for index in range(num_rides)
    ]


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], spark_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def make_silver_df(spark: SparkSession, rides: Iterable[dict]) -> DataFrame:
    return make_df(spark, map(landed, rides), schema.SILVER_SCHEMA)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | bytes | None]
) -> DataFrame:
    return make_df(spark, map(message, count(), payloads), schema.MESSAGE_SCHEMA)


def write_dataset(
    output_dir: Path, base_dir: Path | None = None, **rows_by_table: list[dict]
) -> str:
    """Write every dataset table as Parquet, appending the given rows to any from ``base_dir``."""
    for name, spark_schema in TABLES.items():
        table = make_arrow_table(rows_by_table.get(name, []), spark_schema)
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{name}.parquet", columns=spark_schema.names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class JobHarness:
    """Manages one job's test inputs (topic, feed, bronze files), output table and checkpoint."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.topic = FileTopic(self.path("topic"))
        self.feed, self.bronze = self.path("feed"), self.path("bronze")
        self.table, self.checkpoint = self.path("table"), self.path("checkpoint")
        self._numbers, self._files = count(), count()

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def send(self, arrived_at: datetime, *payloads: dict | bytes | None) -> None:
        """Append messages to the topic. Offsets start at 0."""
        rows = [
            message(next(self._numbers), payload, arrived_at) for payload in payloads
        ]
        self._append("topic", make_arrow_table(rows, schema.MESSAGE_SCHEMA))

    def emit(self, received_at: datetime, *payloads: dict | str) -> None:
        """Append events to the labelled feed."""
        rows = [make_event(payload, received_at) for payload in payloads]
        self._append("feed", make_arrow_table(rows, schema.EVENT_SCHEMA))

    def write_csv(self, name: str, *records: str | dict, header: str = HEADER) -> None:
        """Write a bronze CSV file with one line per ride or raw string."""
        lines = [
            record if isinstance(record, str) else ",".join(map(str, record.values()))
            for record in records
        ]
        Path(self.bronze).mkdir(exist_ok=True)
        Path(self.bronze, name).write_text(
            "\n".join([header, *lines]) + "\n", encoding="utf-8"
        )

    def run(self, job: Callable, *args: object, **kwargs: object):
        """Run a job that reads the topic and writes one table."""
        return job(self.spark, self.topic, self.table, self.checkpoint, *args, **kwargs)

    def lose_last_commit(self, stream: str = "") -> None:
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = Path(self.checkpoint, stream, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def appended(self, name: str = "table") -> DataFrame:
        return read_appended(self.spark, self.path(name))

    def current(self) -> DataFrame:
        return VersionedTable(self.spark, self.table).read()

    def _append(self, name: str, table: pa.Table) -> None:
        """Add a Parquet file atomically so that a running stream never reads a partial write."""
        (self.folder / name).mkdir(exist_ok=True)
        staging_path = self.folder / f"{next(self._files):04d}.parquet"
        pq.write_table(table, staging_path)
        staging_path.rename(self.folder / name / staging_path.name)
