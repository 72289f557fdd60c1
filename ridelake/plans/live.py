"""Plans that run the streaming jobs on the recorded topic and return their final output tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs import learning, live, net_revenue
from ridelake.plans.inputs import Replay
from ridelake.schema import PROCESS_DAY
from ridelake.sources.dataset import load_silver, load_table
from ridelake.sources.replay import replay_topic_and_feed
from ridelake.sources.scratch import new_scratch_path
from ridelake.streaming.sinks import read_appended

_END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)


def live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each closed hourly window of pickup time."""
    replay = Replay(spark, data_dir, "live-revenue")
    for topic in replay:
        live.live_revenue(spark, topic, replay.table, replay.checkpoint)
    return replay.appended()


def live_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per ISO week, with past weeks updated for late-arriving rides."""
    replay = Replay(spark, data_dir, "live-weeks")
    for topic in replay:
        live.live_weekly_revenue(spark, topic, replay.table, replay.checkpoint)
    return replay.current()


def live_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue across silver and the topic, using only each ride's latest version."""
    replay = Replay(spark, data_dir, "net-revenue", instalments=3)
    keyed_silver_path = f"{replay.folder}/keyed"
    net_revenue.start_net_revenue(
        load_silver(spark, data_dir), keyed_silver_path, replay.table
    )
    for topic in replay:
        net_revenue.live_net_revenue(
            spark, topic, keyed_silver_path, replay.table, replay.checkpoint
        )
    return net_revenue.read_net_revenue(spark, replay.table)


def clean_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, on-time rides as typed rows, deduplicated to the first occurrence."""
    replay = Replay(spark, data_dir, "clean-stream")
    for topic in replay:
        live.clean_ride_stream(
            spark, topic, replay.table, f"{replay.folder}/rejected", replay.checkpoint
        )
    return replay.appended().drop(*PROCESS_DAY)


def live_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per cell over one-hour windows that slide every 15 minutes."""
    replay = Replay(spark, data_dir, "cell-demand")
    for topic in replay:
        live.live_cell_demand(spark, topic, replay.table, replay.checkpoint)
    return replay.current()


def live_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest districts for each hour."""
    replay = Replay(spark, data_dir, "top-areas")
    areas = load_table(spark, data_dir, "ride_areas")
    for topic in replay:
        live.live_top_areas(spark, topic, areas, replay.table, replay.checkpoint)
    return replay.current()


def live_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed sessions of closely spaced pickups for each cell."""
    replay = Replay(spark, data_dir, "busy-spells")
    for topic in replay:
        live.live_busy_spells(spark, topic, replay.table, replay.checkpoint)
    return replay.appended()


def live_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rides from the labelled feed to their topic messages, keeping unmatched rides."""
    base_dir = new_scratch_path(spark, "feed-match")
    feed_path = f"{base_dir}/feed"
    table_path = f"{base_dir}/table"
    checkpoint_path = f"{base_dir}/checkpoint"
    messages = load_table(spark, data_dir, "ride_messages")
    events = load_table(spark, data_dir, "labelled_events")
    replay = replay_topic_and_feed(
        messages, events, f"{base_dir}/topic", feed_path, instalments=2
    )
    for topic, complete_until in zip(replay, (None, _END_OF_TIME)):
        live.live_feed_match(
            spark, topic, feed_path, table_path, checkpoint_path, complete_until
        )
    return read_appended(spark, table_path)


def live_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rides whose fare is an outlier against silver's median for their distance."""
    replay = Replay(spark, data_dir, "fare-alerts")
    for topic in replay:
        live.live_fare_alerts(
            spark, topic, load_silver(spark, data_dir), replay.table, replay.checkpoint
        )
    return replay.appended()


def live_fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change record for each ride that was resent with a different fare."""
    replay = Replay(spark, data_dir, "corrections")
    for topic in replay:
        live.live_fare_corrections(spark, topic, replay.table, replay.checkpoint)
    return replay.appended()


def live_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message volume and lag metrics per arrival hour."""
    replay = Replay(spark, data_dir, "arrival-lag")
    for topic in replay:
        live.live_arrival_lag(spark, topic, replay.table, replay.checkpoint)
    return replay.current()


def live_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on silver and return each incoming ride with its predicted fare."""
    replay = Replay(spark, data_dir, "fare-scoring")
    model_path = f"{replay.folder}/model"
    learning.train_fare_estimator(load_silver(spark, data_dir), model_path)
    for topic in replay:
        learning.live_fare_scoring(
            spark, topic, model_path, replay.table, replay.checkpoint
        )
    return replay.appended()
