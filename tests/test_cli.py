import inspect
import shlex

import pytest
from pyspark.sql import SparkSession

from ridelake import cli
from tests.building import NOON, ride
from tests.comparing import assert_rows, column_values


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(command_line: str):
        argv = shlex.split(command_line.replace("@", f"{tmp_path}/"))
        return cli.run_command(spark, cli.build_parser().parse_args(argv))

    return run_cli


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_required_parameter_has_an_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(cli.COMMANDS[name]).parameters.values():
        if (
            parameter.default is parameter.empty
            and parameter.annotation is not SparkSession
        ):
            assert f"--{parameter.name.replace('_', '-')} " in usage


def test_ingest_requires_start_and_end_dates(run):
    with pytest.raises(SystemExit):
        run(
            "ingest --topic @topic --silver @silver --checkpoint @checkpoint --start 2025-01-01"
        )


def test_publish_ingest_and_report(stage, run):
    stage.write_csv("rides.csv", ride("a"), ride("b", fare_amount=20.0))
    run("publish --bronze @bronze --topic @topic")
    run(
        "ingest --topic @topic --silver @silver --checkpoint @checkpoint"
        " --start 2025-03-01 --end 2025-03-10 --date-mode calendar --as-of 2025-04-05"
    )
    for date_args in ("--month 4 --day 5", "--month 04 --day 05"):
        gold_df = run(f"report --silver @silver --gold @gold --year 2025 {date_args}")
        assert_rows(gold_df, [("2025-11", 2, 30.0, 15.0, 1.0, 1)])
    assert run("clean --silver @silver --clean @clean --rejected @rejected") == (
        2,
        0,
        0,
    )


def test_bounding_box_option_accepts_four_coordinates(stage, run):
    stage.send(NOON, ride("inside"), ride("outside", dropoff_latitude=41.0))
    run(
        "ingest-by-place --topic @topic --table @table --checkpoint @checkpoint"
        " --start 2025-03-10 --end 2025-03-10 --box -74 -73.9 40.7 40.8 --side both"
    )
    assert column_values(stage.appended(), "key") == ["inside"]


def test_runs_plan_by_name(spark, samples, stage, run):
    run(f"run --name hour_of_week_demand --data-dir {samples}/sf0.001 --output @table")
    assert spark.read.parquet(stage.table).count() == 7 * 24
    with pytest.raises(ValueError, match="there is no plan"):
        run("run --name nothing --data-dir @data")
