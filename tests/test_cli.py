"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql
from topicweave import cli
from topicweave.operators.ranges import OffsetRange
from topicweave.plans.definitions import definition_sql
from topicweave.plans.orders.lookups import owner_vehicle_lookup
from topicweave.sinks.lines import print_line


def parse_command(command):
    return cli.build_parser().parse_args([*command.split(), "--data-dir", "tables"])


@pytest.fixture
def requested_settings(spark, monkeypatch):
    """Patch the CLI to use the test SparkSession and capture the settings it requests."""
    captured_settings = {}

    def fake_build_session(app_name, settings):
        captured_settings.update(settings)
        return spark

    monkeypatch.setattr(cli, "build_session", fake_build_session)
    return captured_settings


def test_parses_job_arguments_into_typed_options():
    options = parse_command("stream_join_with_timeouts --bound 90s --no-input-ends")
    assert (options.bound, options.lateness) == (
        timedelta(seconds=90),
        timedelta(days=3),
    )
    assert options.input_ends is False
    assert parse_command("declared_range_read --ranges a.b:1:5:9").ranges == [
        OffsetRange("a.b", 1, 5, 9)
    ]
    assert parse_command("two_topic_tail --topics a b --follow-seconds inf").topics == [
        "a",
        "b",
    ]
    assert parse_command("topic_tail --output print").output is print_line
    assert parse_command("persons_avro_export --sources id=name").sources == {
        "id": "name"
    }


@pytest.mark.parametrize(
    "command",
    [
        "no_such_job",
        "archive_repair",
        "time_bounded_stream_join --bound 60",
        "declared_range_read --ranges test:1",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        parse_command(command)


def test_writes_result_to_parquet(spark, odd_dir, work_dir, requested_settings):
    cli.main(["owner_vehicle_lookup", "--data-dir", odd_dir, "--write-to", work_dir])
    assert_matches_sql(
        spark.read.parquet(work_dir), definition_sql(owner_vehicle_lookup), odd_dir
    )


def test_prints_result_and_passes_settings_to_session(
    odd_dir, requested_settings, capsys
):
    config_args = ["--conf", "spark.executor.cores=4", "--consumer", "group.id=a=b"]
    cli.main(["offset_range_summary", "--data-dir", odd_dir, *config_args])
    assert "test 5 9 10" in capsys.readouterr().out
    assert requested_settings == {
        "spark.executor.cores": "4",
        "spark.topicweave.consumer": '{"group.id": "a=b"}',
    }
