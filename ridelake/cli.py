"""Command-line interface with one subcommand per job, for use by a scheduler.

Options are generated from each job's function signature, so the two stay in sync. DataFrame
parameters are passed as Parquet table paths.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.geo import Box
from ridelake.jobs import (
    cleaning,
    flows,
    incremental,
    ingestion,
    keyed,
    layout,
    learning,
    live,
    net_revenue,
    publishing,
    reporting,
    warehouse,
)
from ridelake.operators.filters import parse_date
from ridelake.plans.catalogue import all_plans
from ridelake.schema import RIDE_TOPIC
from ridelake.session import build_session, object_store_settings
from ridelake.sources.lake import write_and_read_back
from ridelake.sources.silver import read_silver
from ridelake.sources.topic import Topic, open_topic


def report_day(
    spark: SparkSession,
    silver: str,
    gold: str,
    year: int,
    month: int,
    day: int,
    allow_missing: bool = False,
) -> DataFrame:
    """Overwrite one processing day in gold with that day's ranked weekly revenue."""
    return reporting.revenue_report(
        spark, silver, gold, date(year, month, day), allow_missing
    )


def run_plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named plan on a dataset directory, writing the result to ``output`` if given."""
    plans = all_plans()
    if name not in plans:
        raise ValueError(
            f"there is no plan {name!r}; choose from {', '.join(sorted(plans))}"
        )
    result_df = plans[name](spark, data_dir)
    return write_and_read_back(result_df, output) if output else result_df


COMMANDS: dict[str, Callable] = {
    "publish": publishing.publish_rides,
    "publish-labelled": publishing.publish_labelled_events,
    "quarantine": publishing.csv_quarantine,
    "ingest": ingestion.ingest_rides,
    "ingest-by-batch": ingestion.ingest_rides_by_batch,
    "ingest-by-place": ingestion.ingest_by_date_and_place,
    "ingest-with-dead-letters": ingestion.ingest_with_dead_letters,
    "reingest": ingestion.reingest_rides,
    "route": ingestion.route_to_consumers,
    "archive": ingestion.archive_topic,
    "ingest-labelled": ingestion.ingest_labelled_feed,
    "backfill": ingestion.stream_backfill,
    "publish-then-ingest": flows.publish_then_ingest,
    "bronze-to-gold": flows.bronze_to_gold,
    "bronze-to-star": warehouse.bronze_to_star,
    "report": report_day,
    "report-all-days": reporting.revenue_report_all_days,
    "report-stale-days": reporting.report_stale_days,
    "by-time": reporting.consolidate_by_time,
    "by-location": reporting.consolidate_by_location,
    "star-schema": reporting.ride_star_schema,
    "key-sketches": reporting.store_key_sketches,
    "refresh-daily": incremental.refresh_daily_gold,
    "merge-weekly": incremental.merge_weekly_gold,
    "upsert-locations": incremental.upsert_location_dimension,
    "key-silver": keyed.create_keyed_silver,
    "upsert-silver": keyed.upsert_from_topic,
    "compact": layout.compact_silver,
    "by-ride-date": layout.organise_by_ride_date,
    "quality-gate": cleaning.daily_quality_gate,
    "standardise": cleaning.standardise_silver,
    "clean": cleaning.clean_silver,
    "sample": cleaning.exploration_sample,
    "live-revenue": live.live_revenue,
    "live-weekly-revenue": live.live_weekly_revenue,
    "start-net-revenue": net_revenue.start_net_revenue,
    "live-net-revenue": net_revenue.live_net_revenue,
    "live-clean": live.clean_ride_stream,
    "live-cell-demand": live.live_cell_demand,
    "live-top-areas": live.live_top_areas,
    "live-busy-spells": live.live_busy_spells,
    "live-feed-match": live.live_feed_match,
    "live-fare-alerts": live.live_fare_alerts,
    "live-fare-corrections": live.live_fare_corrections,
    "live-arrival-lag": live.live_arrival_lag,
    "live-fare-scoring": learning.live_fare_scoring,
    "train-fares": learning.train_fare_estimator,
    "estimate-fares": learning.estimate_later_fares,
    "tune-fares": learning.tune_fare_model,
    "forecast": learning.forecast_demand,
    "score-anomalies": learning.score_anomalies,
    "run": run_plan,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# add_argument kwargs by parameter type. Parameters of other types are not exposed in the CLI.
_ARGPARSE_KWARGS_BY_TYPE: dict[object, dict] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": parse_date, "metavar": "yyyy-MM-dd"},
    datetime: {"type": _parse_timestamp, "metavar": "yyyy-MM-ddTHH:mm"},
    Box: {"type": float, "nargs": 4, "metavar": ("WEST", "EAST", "SOUTH", "NORTH")},
    Topic: {"metavar": "FOLDER|kafka://HOST:PORT"},
    DataFrame: {"metavar": "TABLE"},
}

# Help text for options shared by several commands.
_OPTION_HELP = {
    "bronze": "folder of CSV files",
    "topic": "where the topic is",
    "feed": "folder of the labelled feed",
    "silver": "table of landed rides",
    "keyed_silver": "table with the current ride of each key",
    "rides": "table of rides",
    "areas": "table of named boxes",
    "gold": "table to write",
    "table": "table to write",
    "model": "folder of the saved model",
    "checkpoint": "folder in which the job keeps its progress; pass the same one to resume",
    "start": "first pickup date to keep, as yyyy-MM-dd",
    "end": "last pickup date to keep, as yyyy-MM-dd",
    "date_mode": "calendar keeps the last day in full; lexical compares text and leaves it out",
    "as_of": "processing day to store the rides under, if not today",
    "side": "which end must lie in the box: pickup, dropoff, either or both",
    "load": "name of this load; one that has been merged before is skipped",
    "max_delay": "seconds after its pickup within which a message is in time",
    "disorder": "seconds by which messages may be read out of their order of arrival",
    "any_copy": "keep the copy of a ride that is read first, even if another had arrived before it",
    "every": 'keep running, with a micro-batch at this interval, such as "1 minute"',
    "mode": "what to do if the output exists, as a Spark save mode",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ridelake", description="Run a job of the ride lake."
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// paths"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> object:
    """Call the selected job with the parsed arguments and return its result."""
    job, arg_values = COMMANDS[args.command], vars(args)
    converters = {
        Box: lambda bounds: Box(*bounds),
        Topic: lambda location: open_topic(location, args.topic_name, args.batch_limit),
        DataFrame: lambda path: read_silver(spark, path, schema=None),
    }
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif name in arg_values:
            kwargs[name] = converters.get(parameter.annotation, lambda value: value)(
                arg_values[name]
            )
    return job(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridelake").setLevel(logging.INFO)
    settings = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    result = run_command(build_session(f"ridelake {args.command}", settings), args)
    if isinstance(result, DataFrame):
        result.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs = (
        {"choices": get_args(arg_type)}
        if get_origin(arg_type) is Literal
        else _ARGPARSE_KWARGS_BY_TYPE.get(arg_type)
    )
    if kwargs is None:
        return
    help_text = _OPTION_HELP.get(parameter.name, "")
    if parameter.default is inspect.Parameter.empty:
        kwargs = {**kwargs, "required": True}
    elif parameter.default is not None:
        kwargs = {**kwargs, "default": parameter.default}
        help_text = f"{help_text} (default: %(default)s)"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", help=help_text, **kwargs
    )
    if arg_type is Topic:
        parser.add_argument(
            "--topic-name", default=RIDE_TOPIC, help="(default: %(default)s)"
        )
        parser.add_argument(
            "--batch-limit", type=int, help="messages or files per micro-batch"
        )
