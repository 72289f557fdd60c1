"""Cluster adjacent grid squares with high pickup density into regions of arbitrary shape."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    struct,
    when,
)

from ridelake.functions.geo import cell_columns, valid_point
from ridelake.sources.scratch import materialize


def dense_pickup_regions(
    rides: DataFrame,
    square_microdegrees: int = 2_000,
    min_pickups: int = 3,
    one_in: int = 10_000,
) -> DataFrame:
    """Return each dense square with its region ID (the region's minimum square) and region totals.

    A square is dense if it has at least ``min_pickups`` and at least ``1 / one_in`` of all pickups.
    At most ``one_in`` squares can qualify regardless of input size, which bounds every window.
    """
    observation = Observation()
    pickups = col("pickups")
    squares, square_count = materialize(
        rides.filter(valid_point("pickup"))
        .groupBy(*cell_columns("pickup", "square", square_microdegrees))
        .agg(count("*").alias("pickups"))
        .observe(observation, F.sum(pickups).alias("pickups")),
        "squares",
    )
    total_pickups = observation.get["pickups"] if square_count else 0
    dense_squares = _with_strip_id(
        squares.filter((pickups >= min_pickups) & (pickups * one_in >= total_pickups))
    )

    components = connected_components(_link_adjacent_strips(dense_squares))
    region_id = coalesce("parent", "strip")
    region_window = Window.partitionBy("region_x", "region_y")
    return (
        dense_squares.join(components, col("strip") == col("node"), "left")
        .select(
            *squares.columns,
            region_id["x"].alias("region_x"),
            region_id["y"].alias("region_y"),
        )
        .withColumn("region_squares", count("*").over(region_window))
        .withColumn("region_pickups", F.sum(pickups).over(region_window))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(node, parent)`` edges until every node points to its component's minimum node.

    The minimum node has no row of its own. Uses the large-star, small-star algorithm of Kiveris
    et al., "Connected components in MapReduce and beyond" (2014): the edge count never increases,
    and a chain converges in a number of iterations logarithmic in its length.
    """
    node = col("node")
    parent = col("parent")
    min_node = col("least")
    node_window = Window.partitionBy("node")
    while True:
        large_star = (
            edges.select(node, parent)
            .union(edges.select(parent, node))
            .withColumn("least", least(F.min(parent).over(node_window), node))
            .filter(parent > node)
            .select(
                parent.alias("node"),
                min_node.alias("parent"),
                (min_node != node).alias("moved"),
            )
        )
        small_star = large_star.withColumn(
            "least", F.min(parent).over(node_window)
        ).select(
            when(parent == min_node, node).otherwise(parent).alias("node"),
            min_node.alias("parent"),
            (col("moved") | (parent != min_node)).alias("moved"),
        )
        observation = Observation()
        edges, edge_count = materialize(
            small_star.groupBy(node, parent)
            .agg(bool_or("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved"),
            "links",
        )
        if not edge_count or not observation.get["moved"]:
            return edges


def _square_key(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _with_strip_id(squares: DataFrame) -> DataFrame:
    """Add ``strip``, which identifies each contiguous north-south run by its southernmost square."""
    x, y = col("square_x"), col("square_y")
    y_window = Window.partitionBy(x).orderBy(y)
    is_run_start = ~lag(y).over(y_window).eqNullSafe(y - 1)
    return squares.withColumn("start", when(is_run_start, y)).withColumn(
        "strip", _square_key(x, F.max("start").over(y_window))
    )


def _link_adjacent_strips(squares: DataFrame) -> DataFrame:
    """Build edges from each strip to adjacent strips to its east, including diagonal neighbours."""
    x, y = col("square_x"), col("square_y")
    east_neighbours = explode(array(*(_square_key(x + 1, y + dy) for dy in (-1, 0, 1))))
    return (
        squares.select(east_neighbours.alias("square"), col("strip").alias("parent"))
        .join(
            squares.select(
                _square_key(x, y).alias("square"), col("strip").alias("node")
            ),
            "square",
        )
        .drop("square")
    )
