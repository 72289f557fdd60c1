"""Validate sketches, samples and models against exact results and held-out rides."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from ridelake.models import anomalies, forecast, hotspots, tariff
from ridelake.operators.filters import sample_by_key
from ridelake.plans import exploration, live
from ridelake.schema import AREA_SCHEMA, RIDE_FIELDS
from ridelake.sources.dataset import load_silver, load_table
from tests.building import (
    make_area,
    generate_city_rides,
    make_df,
    message,
    ride,
    make_silver_df,
    write_dataset,
)
from tests.comparing import query_duckdb, assert_rows, sorted_rows, column_values
from tests.odd_rows import EDGE_CASE_RIDES, EDGE_CASE_TABLES

KM_PER_DEGREE = np.array([84.3, 111.2])
PRICED_TRIPS_SQL = (
    "FROM {{silver}} WHERE pickup_time IS NOT NULL AND trip_ok AND fare_ok"
)


@pytest.fixture(scope="module")
def built(tmp_path_factory) -> str:
    rides = generate_city_rides(12_000, spread=0.01)
    rides[::200] = [
        {**row, "fare_amount": row["fare_amount"] * 10} for row in rides[::200]
    ]
    recent_rides = [
        row
        for row in generate_city_rides(2000, 1, spread=0.01)
        if row["pickup_datetime"] > "2025"
    ]
    return write_dataset(
        tmp_path_factory.mktemp("city"),
        silver_rides=rides + rides[:1500] + EDGE_CASE_RIDES,
        ride_messages=[
            *map(message, range(len(recent_rides)), recent_rides),
            *EDGE_CASE_TABLES["ride_messages"],
        ],
        ride_areas=[
            make_area(1, -74, -73.9, 40.7, 40.8),
            *EDGE_CASE_TABLES["ride_areas"],
        ],
    )


@pytest.fixture(params=["built", "sample"])
def dataset(request, built, samples) -> str:
    return built if request.param == "built" else str(samples / "sf0.01")


def linear_baseline_mae(train_pdf, test_pdf) -> float:
    coefficients = np.polyfit(train_pdf.distance_km, train_pdf.fare, 1)
    return np.abs(np.polyval(coefficients, test_pdf.distance_km) - test_pdf.fare).mean()


def fare_estimate_mae(estimates) -> float:
    assert np.isfinite(estimates.estimated_fare).all()
    valid_pdf = estimates[estimates.fare_amount.between(0.01, 1000)]
    return (valid_pdf.estimated_fare - valid_pdf.fare_amount).abs().mean()


def test_approx_distinct_count_is_within_five_percent(spark, dataset):
    exact = query_duckdb(
        dataset,
        """SELECT iso_week, count(*) AS row_count, count(DISTINCT key) AS keys
        FROM {{silver}} WHERE has_key GROUP BY ALL""",
    )
    estimated = exploration.approx_weekly_distinct(spark, dataset).toPandas()
    joined = exact.merge(estimated, "outer", ["iso_week", "row_count"])
    assert (
        (joined.distinct_keys - joined["keys"]).abs()
        <= np.maximum(0.05 * joined["keys"], 2)
    ).all()


def test_approx_quantiles_are_observed_fares_within_one_percent_rank_error(
    spark, dataset
):
    rides = query_duckdb(
        dataset, "SELECT from_x, from_y, fare FROM {{silver}} WHERE pickup_ok"
    ).dropna()
    fares_by_cell = {
        cell: fares.to_numpy()
        for cell, fares in rides.groupby(["from_x", "from_y"]).fare
    }
    for row in exploration.approx_fare_quantiles(spark, dataset).collect():
        fares = fares_by_cell.pop((row.cell_x, row.cell_y))
        assert row.rides == len(fares)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in fares
            assert (
                (fares < value).mean() - 0.01
                <= quantile
                <= (fares <= value).mean() + 0.01
            )
    assert not fares_by_cell


def test_finds_heavy_hitters_when_routes_outnumber_counters(spark, tmp_path):
    rides = (
        generate_city_rides(30_000, spread=0.1)
        + generate_city_rides(6000, 1, spread=0.005)
        + EDGE_CASE_RIDES
    )
    dataset = write_dataset(tmp_path, silver_rides=rides)
    trips = query_duckdb(
        dataset, "SELECT from_x, from_y, to_x, to_y FROM {{silver}} WHERE trip_ok"
    )
    exact = trips.value_counts()
    error_bound = len(trips) / 1000
    estimates = {
        row[:4]: row[4]
        for row in exploration.approx_heavy_routes(spark, dataset).collect()
    }
    assert set() < set(exact[exact >= 2 * error_bound].index) <= set(estimates)
    for route, estimate in estimates.items():
        assert exact[route] >= error_bound >= abs(estimate - exact[route])


def test_sample_keeps_all_rows_for_approximate_fraction_of_keys(spark, dataset):
    keys = query_duckdb(dataset, "SELECT key FROM {{silver}} WHERE has_key").key
    sample_df = exploration.exploration_sample(spark, dataset)
    sampled_keys = set(column_values(sample_df, "key"))
    expected_count = 0.05 * keys.nunique()
    assert abs(len(sampled_keys) - expected_count) <= 4 * expected_count**0.5
    silver_df = load_silver(spark, dataset)
    assert_rows(
        sample_df, [row for row in sorted_rows(silver_df) if row[0] in sampled_keys]
    )


def test_key_sampling_is_deterministic_for_a_given_seed(spark):
    def sample_keys(rides: list[dict], seed: int) -> set[str]:
        return set(
            column_values(sample_by_key(make_silver_df(spark, rides), 0.5, seed), "key")
        )

    rides = generate_city_rides(200)
    assert (
        sample_keys(rides[:80], 1) | sample_keys(rides[:79:-1], 1)
        == sample_keys(rides, 1)
        != sample_keys(rides, 2)
    )


def test_hotspot_count_does_not_exceed_occupied_cells(spark):
    rides_df = make_silver_df(spark, [ride(), ride(), ride(pickup_latitude=41.0)])
    hotspots_df = hotspots.pickup_hotspots(rides_df)
    assert_rows(
        hotspots_df.select("centre_latitude", "pickups"), [(40.755, 2), (41.0, 1)]
    )


def test_model_fits_raise_when_not_converged(spark, built, monkeypatch):
    monkeypatch.setattr(hotspots, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="still moving"):
        hotspots.pickup_hotspots(load_silver(spark, built))
    monkeypatch.setattr(tariff, "_BIN_WIDTHS", (2.0,))
    with pytest.raises(ArithmeticError, match="not provably"):
        tariff.robust_tariff_fit(load_silver(spark, built))


def test_live_fare_scoring_beats_distance_only_baseline(spark, dataset):
    sql = f"SELECT distance_km, fare {PRICED_TRIPS_SQL}"
    train_pdf = query_duckdb(dataset, sql)
    test_pdf = query_duckdb(dataset, sql.replace("silver", "topic"))
    estimates = live.live_fare_scoring(spark, dataset).toPandas()
    assert estimates.fare_amount.between(0.01, 1000).sum() == len(test_pdf)
    assert fare_estimate_mae(estimates) <= 0.9 * linear_baseline_mae(
        train_pdf, test_pdf
    )


def test_forecast_beats_last_week_baseline_despite_outlier_timestamps(spark):
    forecast_start = date(2025, 2, 17)
    rng = np.random.default_rng(0)
    days = [forecast_start + timedelta(offset) for offset in range(-5 * 365, 14)]
    dates = np.repeat(days, [rng.poisson(4 + 2 * day.weekday()) for day in days])
    rides = [
        ride(when=str(day)) for day in [*dates, *["1970-01-01"] * 500, "0001-01-01"]
    ]
    areas_df = make_df(spark, [make_area(1, -74, -73.9, 40.7, 40.8)], AREA_SCHEMA)
    predictions = forecast.demand_forecast(
        make_silver_df(spark, rides), areas_df, forecast_start
    ).toPandas()
    model_mse, baseline_mse = (
        ((predictions[column] - predictions.actual_pickups) ** 2).mean()
        for column in ("forecast_pickups", "last_week_pickups")
    )
    assert model_mse < baseline_mse


def test_forecast_does_not_leak_future_data(spark, built):
    def run_forecast(rides_df):
        forecast_df = forecast.demand_forecast(rides_df, areas_df, date(2025, 2, 3))
        return forecast_df.drop("actual_pickups")

    silver_df = load_silver(spark, built)
    areas_df = load_table(spark, built, "ride_areas")
    history_df = silver_df.where("ltrim(pickup_datetime) < '2025-02-03'")
    assert_rows(run_forecast(silver_df), sorted_rows(run_forecast(history_df)))


def test_anomaly_model_flags_injected_outliers(spark):
    normal_rides = generate_city_rides(6000, spread=0.004)
    outliers = {
        "fare": {**normal_rides[0], "fare_amount": 900.0},
        "period": {**normal_rides[1], "pickup_datetime": "2001-01-01 12:00:00 UTC"},
        "passengers": {**normal_rides[2], "passenger_count": 40.0},
    }
    rides_df = make_silver_df(
        spark, normal_rides + [{**row, "key": name} for name, row in outliers.items()]
    )
    scored = anomalies.score_rides(
        rides_df, anomalies.fit_anomaly_model(rides_df)
    ).toPandas()
    scored_outliers = scored[scored.key.isin(outliers)]
    assert (
        list(scored_outliers.main_reason) == list(scored_outliers.key)
        and scored_outliers.needs_review.all()
    )
    assert scored.needs_review.mean() < 0.02
