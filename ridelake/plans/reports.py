"""Plans that report on revenue, fares and demand over the full silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import (
    areas,
    demand,
    fares,
    flow_rank,
    regions,
    revenue,
    sharing,
)
from ridelake.sources.dataset import load_silver, load_table


def weekly_revenue_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ISO weeks by revenue, without merging a year's first and last days into one week."""
    return revenue.ranked_weekly_revenue(load_silver(spark, data_dir), "iso")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ride counts and revenue by day, month and year, with a grand total."""
    return revenue.revenue_rollup(load_silver(spark, data_dir))


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue with the prior week, the trailing four weeks and a year earlier."""
    return revenue.weekly_revenue_trend(load_silver(spark, data_dir))


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks that changed after the report of 2025-02-16, because rides landed late."""
    return revenue.weekly_restatements(load_silver(spark, data_dir), date(2025, 2, 16))


def top_cells_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup cells by revenue for each week."""
    return revenue.top_cells_by_week(load_silver(spark, data_dir))


def area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue for each named area."""
    ride_areas = load_table(spark, data_dir, "ride_areas")
    return areas.area_revenue(load_silver(spark, data_dir), ride_areas)


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles per month."""
    return fares.fare_percentiles(load_silver(spark, data_dir))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fares by trip distance and year."""
    return fares.fare_by_distance(load_silver(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose fare is more than twice or less than half the route's median."""
    return fares.route_fare_outliers(load_silver(spark, data_dir))


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and revenue for each hour of the week."""
    return demand.hour_of_week_demand(load_silver(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table between grid cells."""
    return demand.route_flows(load_silver(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of taxis per cell by time of day."""
    return demand.cell_net_flow(load_silver(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a cell's pickups exceeded three times its baseline for that weekday."""
    return demand.demand_spikes(load_silver(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rides that are close to another in pickup time, origin and destination."""
    return sharing.shareable_rides(load_silver(spark, data_dir))


def dense_pickup_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid squares with high pickup density into regions."""
    return regions.dense_pickup_regions(load_silver(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by a random walk over the pickup-to-dropoff graph."""
    return flow_rank.cell_flow_rank(load_silver(spark, data_dir))
