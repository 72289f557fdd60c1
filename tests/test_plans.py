"""Test each plan against its equivalent SQL on sample data with added edge-case rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ridelake.plans.catalogue import all_plans
from ridelake.plans.equivalent_sql import load_equivalent_sql, list_plans_with_sql
from tests.comparing import assert_matches_sql

PLANS = all_plans()

# These plans cannot be expressed in SQL. Other modules cover them with brute-force comparisons,
# round-trip tests or accuracy checks on held-out data.
PLANS_WITHOUT_SQL = (
    "approx_fare_quantiles",
    "approx_heavy_routes",
    "approx_weekly_distinct",
    "cell_flow_rank",
    "dense_pickup_regions",
    "event_encode",
    "event_encode_labelled",
    "exploration_sample",
    "live_fare_scoring",
)
# Plans with equivalent SQL that compute grand totals or have data-dependent control flow.
SENSITIVE_TO_EMPTY_TABLES = (
    "bronze_to_gold",
    "daily_gold_refresh",
    "delay_tradeoff",
    "hour_of_week_demand",
    "profile_rides",
    "revenue_rollup",
    "ride_correlations",
    "star_revenue_cube",
)

# Spark's default state store provider. The other tests and the CLI use RocksDB for streaming state.
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture(scope="module")
def runs(
    request, spark, awkward_dataset, empty_dataset
) -> Iterator[dict[pytest.Item, Future]]:
    """Run the plans for all selected tests concurrently, since they are mostly idle on tiny tables."""

    def run_plan(item: pytest.Item) -> pa.Table:
        session = spark.newSession()
        session.conf.set(
            "spark.sql.streaming.stateStore.providerClass", HDFS_STATE_STORE_PROVIDER
        )
        dataset = (
            awkward_dataset
            if item.function is test_plan_matches_its_sql
            else empty_dataset
        )
        return PLANS[item.callspec.params["name"]](session, dataset).toArrow()

    selected_items = [
        item for item in request.session.items if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {item: pool.submit(run_plan, item) for item in selected_items}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, runs) -> pa.Table:
    return runs[request.node].result()


@pytest.mark.parametrize("name", list_plans_with_sql())
def test_plan_matches_its_sql(result, awkward_dataset, name):
    assert_matches_sql(result, load_equivalent_sql(name), awkward_dataset)
