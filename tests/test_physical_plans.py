"""Check physical plans for the optimizations that keep jobs efficient at scale."""

import re

import pytest

from ridelake import relational
from ridelake.functions.times import process_date, processed_before, processed_on
from ridelake.jobs import layout, live, net_revenue
from ridelake.plans.catalogue import all_plans
from ridelake.schema import RIDE_FIELDS
from ridelake.session import with_settings
from ridelake.sources import versioned
from ridelake.sources.dataset import load_silver
from ridelake.streaming.runner import await_streams
from tests.building import DAY, NOON, ride, make_silver_df


@pytest.fixture
def explain(spark, samples, capsys):
    def get_physical_plan(df_or_name) -> str:
        if isinstance(df_or_name, str):
            df_or_name = all_plans()[df_or_name](spark, str(samples / "sf0.001"))
        df_or_name.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def plan_nodes_after_caches(plan) -> list[str]:
    """List the nodes of a physical plan, excluding those that populate its cached inputs."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return plan_nodes_after_caches(plan.executedPlan())
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [
        plan.simpleString(100),
        *(node for child in children for node in plan_nodes_after_caches(child)),
    ]


@pytest.mark.parametrize(
    "name",
    ["event_encode", "event_decode", "decode_both_feeds", "validate_rides", "week_key"],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(explain, name):
    assert not re.search("Exchange|Python|Pandas", explain(name))


@pytest.mark.parametrize(
    "name", ["area_revenue", "double_charged_rides", "shareable_rides", "demand_spikes"]
)
def test_plans_use_equi_joins(explain, name):
    assert not re.search("CartesianProduct|NestedLoop", explain(name))


def test_weekly_report_uses_column_pruning_and_partial_aggregation(explain):
    plan = explain("weekly_revenue_iso")
    assert (
        "struct<fare_amount:double,pickup_datetime:string,passenger_count:double>"
        in plan
    )
    assert "partial_sum" in plan


def test_filters_are_pushed_down(explain):
    assert re.search(
        r"PushedFilters: .*\(pickup_longitude,-74.02\)", explain("location_filter")
    )
    assert re.search(r"PushedFilters: .*\(topic,taxi-fares\)", explain("event_decode"))


def test_whole_day_range_filter_is_pushed_down(explain):
    pushdown_pattern = (
        r"PushedFilters: .*OrEqual\(pickup_datetime,\d.*LessThan\(pickup_datetime,\d"
    )
    assert re.search(pushdown_pattern, explain("date_range_filter"))


def test_process_date_filters_are_pushed_down(spark, samples, explain):
    silver_df = load_silver(spark, str(samples / "sf0.001"))
    for pushdown_filter, reference_filter in (
        (processed_on(DAY), process_date() == DAY),
        (processed_before(DAY), process_date() < DAY),
        (~processed_before(DAY), process_date() >= DAY),
    ):
        assert re.search(
            r"PushedFilters: .*\(process_year,2025\)",
            explain(silver_df.where(pushdown_filter)),
        )
        assert silver_df.where(pushdown_filter != reference_filter).isEmpty()


def test_filter_on_decoded_fields_does_not_reparse_json(explain):
    filtered_plan = explain("delay_tradeoff")
    unfiltered_plan = explain("event_decode")
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")


@pytest.mark.parametrize(
    ("job", "fields"),
    [
        (live.live_revenue, {"fare_amount", "pickup_datetime", "passenger_count"}),
        (live.live_fare_corrections, {"key", "fare_amount"}),
    ],
)
def test_live_jobs_decode_only_required_fields(stage, capsys, monkeypatch, job, fields):
    def await_and_explain(query):
        reports = await_streams(query)
        query.explain()
        return reports

    monkeypatch.setattr(live, "await_streams", await_and_explain)
    stage.send(NOON, ride(when=None))
    stage.run(job)
    parsed_fields = re.findall(r"StructField\((\w+)", capsys.readouterr().out)
    assert set(parsed_fields) & set(RIDE_FIELDS) == fields


def test_net_revenue_shuffles_batch_once_for_both_tables(spark, stage, monkeypatch):
    plans, write_table = [], versioned.write_table

    def capture_plan_and_write(df, path):
        no_broadcast_df = with_settings(
            df, {"spark.sql.autoBroadcastJoinThreshold": -1}
        )
        plans.append(
            plan_nodes_after_caches(
                no_broadcast_df._jdf.queryExecution().executedPlan()
            )
        )
        write_table(df, path)

    paths = (stage.path("keyed"), stage.table)
    net_revenue.start_net_revenue(make_silver_df(spark, [ride("0")]), *paths)
    stage.send(NOON, *(ride(f"{i % 300}") for i in range(400)))
    monkeypatch.setattr(versioned, "write_table", capture_plan_and_write)
    (report,) = net_revenue.live_net_revenue(
        spark, stage.topic, *paths, stage.checkpoint
    )

    gold_shuffles, keyed_shuffles = (
        [node for node in plan if re.match("Exchange .*key#", node)] for plan in plans
    )
    # The only remaining shuffle by key co-partitions the stored rides with their messages.
    assert (report.rows, len(gold_shuffles), len(keyed_shuffles)) == (400, 1, 0)
    assert len(versioned.VersionedTable(spark, paths[0]).read(["1"]).inputFiles()) == 1


def test_ride_date_range_prunes_month_partitions(spark, stage, explain):
    layout.organise_by_ride_date(make_silver_df(spark, [ride()]), stage.table)
    plan = explain(
        layout.read_ride_dates(spark, stage.table, "2024-12-23", "2025-01-05")
    )
    assert re.search(r"PartitionFilters: .*>= 2024-12.*<= 2025-01", plan)


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (10**9, "SortMergeJoin")]
)
def test_only_small_tables_are_broadcast(spark, explain, rows, join):
    right_df = relational.broadcast_if_small(spark.range(10), rows)
    assert join in explain(spark.range(100).join(right_df, "id"))
