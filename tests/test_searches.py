"""Compare search and graph algorithms with brute force on dense, skewed data and edge cases."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from ridelake import relational
from ridelake.operators import duplicates, neighbours
from ridelake.operators.regions import connected_components, dense_pickup_regions
from ridelake.operators.sharing import shareable_rides
from ridelake.plans import reports
from ridelake.plans.equivalent_sql import load_equivalent_sql
from ridelake.schema import COORDINATES
from ridelake.sources.dataset import load_silver
from ridelake.sources.lake import write_and_read_back
from tests.building import (
    minutes_after_noon,
    generate_city_rides,
    ride,
    make_silver_df,
    write_dataset,
)
from tests.comparing import query_duckdb, assert_matches_sql, assert_rows, column_values
from tests.odd_rows import EDGE_CASE_RIDES


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write a few hours of dense rides, with a third sharing one hot key and many null fares."""
    dense_rides = generate_city_rides(600, seed=1, days=0.02, spread=0.003)
    sparse_rides = generate_city_rides(900, seed=2, days=0.15, spread=0.012)
    hot_key_rides = [
        {**row, "key": "hot"}
        for row in generate_city_rides(800, seed=3, days=0.1, spread=0.003)
    ]
    rides = dense_rides + sparse_rides + hot_key_rides + dense_rides[:1] * 50
    rides[::9] = [{**row, "fare_amount": None} for row in rides[::9]]
    return write_dataset(
        tmp_path_factory.mktemp("crowd"), silver_rides=rides + EDGE_CASE_RIDES
    )


@pytest.mark.parametrize("block_limit", [5, 10_000])
def test_shareable_rides_matches_sql_regardless_of_block_limit(
    spark, crowd, block_limit
):
    shareable_df = shareable_rides(load_silver(spark, crowd), crowd=block_limit)
    assert_matches_sql(shareable_df, load_equivalent_sql("shareable_rides"), crowd)


def test_fare_imputation_scans_once_each_for_known_and_missing_fares(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rides_df = make_silver_df(spark, [ride(fare_amount=None), *[ride()] * 9])
    imputed_df = neighbours.similar_ride_fares(
        rides_df.mapInArrow(count_rows, rides_df.schema)
    )
    assert_rows(imputed_df.select("neighbours", "estimated_fare"), [(9, 10.0)])
    assert rows_read.value == 2 * 10


def test_initial_search_radius_is_chosen_from_file_sample(spark, tmp_path):
    num_points = 120_000
    points_dir = tmp_path / "100% of the points"
    coordinate_cols = [
        pmod(F.hash("id", lit(name)), 100_000).alias(name) for name in COORDINATES
    ]
    points_df = write_and_read_back(
        spark.range(num_points).select(*coordinate_cols).repartition(8, *COORDINATES),
        str(points_dir),
    )
    _, *unsampled_files = sorted(points_dir.glob("*.parquet"))
    for file in unsampled_files:
        # Deliberately corrupt the file so that the job fails if it is read.
        file.write_text("not Parquet")
    radii = neighbours._choose_search_radii(
        points_df, num_points, points_df, num_points, 50_000
    )
    assert (len(unsampled_files), radii) == (7, [8_000, 20_000, 50_000])


def test_missing_fares_are_imputed_regardless_of_key(spark):
    def impute_fares(rides: list[dict]):
        return neighbours.similar_ride_fares(make_silver_df(spark, rides)).drop(
            "pickup_datetime"
        )

    unpriced = [
        ride(None, None, fare_amount=fare) for fare in (None, None, math.nan, math.inf)
    ]
    unpriced.append(ride("remote", fare_amount=None, pickup_latitude=41.5))
    unpriced.append(ride("nowhere", fare_amount=None, pickup_latitude=None))
    priced = [ride(None)] * 4 + [ride(fare_amount=0.0), ride(pickup_latitude=40.757)]
    priced += [
        ride(fare_amount=40.0, pickup_latitude=tied_latitude)
        for tied_latitude in (40.754, 40.756)
    ]
    assert_rows(
        impute_fares(unpriced + priced), [(None, 6, 20.0)] * 4 + [("remote", 0, None)]
    )
    assert_rows(impute_fares(unpriced), [(None, 0, None)] * 4 + [("remote", 0, None)])
    assert_rows(impute_fares(priced), [])


def compute_expected_regions(dataset: str, one_in: int = 10_000) -> list[tuple]:
    counts = query_duckdb(
        dataset,
        """SELECT floor(round(pickup_longitude * 1e6) / 2000)::INT,
            floor(round(pickup_latitude * 1e6) / 2000)::INT, count(*) AS pickups
        FROM {{silver}} WHERE pickup_ok GROUP BY ALL""",
    )
    counts = counts[counts.pickups >= max(3, counts.pickups.sum() / one_in)]
    dense_cells = {(x, y): pickups for x, y, pickups in counts.itertuples(index=False)}
    expected, unvisited = [], set(dense_cells)
    while unvisited:
        region = [min(unvisited)]
        unvisited.remove(region[0])
        for x, y in region:
            adjacent = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= adjacent
            region += adjacent
        totals = (len(region), sum(dense_cells[cell] for cell in region))
        expected += [(*cell, dense_cells[cell], *region[0], *totals) for cell in region]
    return expected


def test_candidate_pairs_for_skewed_trip_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 10)
    rides = [ride(f"{i:03d}", minutes_after_noon(i % 2)) for i in range(200)]
    expected = [
        (f"{a:03d}", f"{b:03d}", (b - a) % 2 * 60)
        for a, b in combinations(range(200), 2)
    ]
    assert (
        sorted(duplicates.double_charged_rides(make_silver_df(spark, rides)).collect())
        == expected
    )

    charges_df = spark.range(200).selectExpr(
        "id DIV 200 AS slot", "id AS key", "0 AS second"
    )
    pairs_df = duplicates.build_candidate_pairs(charges_df, ["slot"])
    pairs_per_task = column_values(
        pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(pairs_per_task) == 200 * 200 and max(pairs_per_task) < 0.6 * sum(
        pairs_per_task
    )


def test_regions_match_flood_fill(spark, crowd):
    expected = compute_expected_regions(crowd)
    assert max(row[5] for row in expected) > 20
    assert_rows(reports.dense_pickup_regions(spark, crowd), expected)


def test_dense_cells_require_minimum_share_of_pickups(spark, crowd):
    expected = compute_expected_regions(crowd, one_in=300)
    assert 0 < len(expected) < len(compute_expected_regions(crowd))
    assert_rows(dense_pickup_regions(load_silver(spark, crowd), one_in=300), expected)


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes, nodes[1:]), (500, 501)]
    components_df = connected_components(
        relational.create_local_df(spark, edges, "node int, parent int")
    )
    assert_rows(components_df, [*((node, 0) for node in range(1, 200)), (501, 500)])


def test_flow_rank_matches_exact_pagerank_solution(spark, crowd):
    trips = query_duckdb(
        crowd, "SELECT from_x, from_y, to_x, to_y FROM {{silver}} WHERE trip_ok"
    )
    cells, endpoint_indices = np.unique(
        trips.to_numpy(int).reshape(-1, 2), axis=0, return_inverse=True
    )
    flows = np.zeros((len(cells), len(cells)), dtype=int)
    np.add.at(flows, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    departures = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, flows / np.maximum(departures, 1), 1 / len(cells)
    )
    teleport_vector = np.full(len(cells), 0.15 / len(cells))
    scores = np.linalg.solve(
        np.eye(len(cells)) - 0.85 * transition_matrix.T, teleport_vector
    )
    columns = [*cells.T, departures.ravel(), flows.sum(axis=0), scores]
    expected = list(zip(*(column.tolist() for column in columns)))
    assert_rows(reports.cell_flow_rank(spark, crowd), expected)
