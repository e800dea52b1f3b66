"""Tests that validate estimates and forecasts against exact counts."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.compare import assert_same_rows, collect_row_counts, query_row_counts
from tests.restarts import delete_last_commit
from tests.tables import NOON, message, write_tables
from topicweave.plans.capacity import estimates
from topicweave.plans.capacity.traffic import topic_traffic_forecast


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def count_names(topic, data_dir):
    query = f"SELECT value_text FROM messages WHERE topic = '{topic}' AND msg_value NOT NULL"
    return Counter(
        {name: count for (name,), count in query_row_counts(query, data_dir).items()}
    )


def test_approx_distinct_names_is_within_five_percent(spark, tables):
    names = defaultdict(set)
    message_counts = Counter()
    query = """SELECT topic, msg_ts::DATE, value_text
                   FROM messages WHERE topic IN ('test', 'example')"""
    for (topic, day, name), count in query_row_counts(query, tables).items():
        names[topic, day] |= {name} - {None}
        message_counts[topic, day] += count

    rows = estimates.approx_distinct_names(spark, tables).collect()
    assert {(row.topic, row.msg_date): row.n_messages for row in rows} == message_counts
    for topic, day, _, daily_estimate, cumulative_estimate in rows:
        name_sets_to_date = [
            names[key] for key in names if key[0] == topic and key[1] <= day
        ]
        assert daily_estimate == pytest.approx(len(names[topic, day]), rel=0.05, abs=3)
        assert cumulative_estimate == pytest.approx(
            len(set().union(*name_sets_to_date)), rel=0.05, abs=3
        )


def test_approx_distinct_names_counts_empty_string_and_ignores_duplicates(
    spark, data_dir
):
    log = [message("test", offset, f"name {offset}") for offset in range(30_000)]
    log += [message("example", 0, ""), message("example", 1, None)]
    write_tables(data_dir, {"topic_log": log})
    before = collect_row_counts(
        estimates.approx_distinct_names(spark, data_dir).drop("n_messages")
    )
    write_tables(data_dir, {"topic_log": [message("test", 30_000, "name 29999")]})
    assert (
        collect_row_counts(
            estimates.approx_distinct_names(spark, data_dir).drop("n_messages")
        )
        == before
    )
    assert ("example", NOON.date(), 1, 1) in before


def assert_hot_names(report_df, data_dir):
    for topic in ("test", "example"):
        counts = count_names(topic, data_dir)
        total = counts.total()
        rows = report_df.filter(report_df.topic == topic).collect()
        assert {name for name in counts if counts[name] >= 0.01 * total} <= {
            r.name for r in rows
        }
        for row in rows:
            assert row.n_total == total and counts[row.name] >= 0.005 * total
            assert abs(row.est_messages - counts[row.name]) <= 0.005 * total


def test_approx_hot_names_finds_heavy_hitters(spark, tables):
    assert_hot_names(estimates.approx_hot_names(spark, tables), tables)


def test_early_heavy_hitter_is_not_evicted_by_rare_names(spark, data_dir, work_dir):
    early_names = ["just hot"] * 400 + ["not hot"] * 199
    log = [
        message("test", *entry)
        for entry in enumerate([*early_names, *map(str, range(39_401))])
    ]
    write_tables(data_dir, {"topic_log": log[:20_000]})
    estimates.approx_hot_names(spark, data_dir, work_dir=work_dir)
    delete_last_commit(work_dir)
    write_tables(data_dir, {"topic_log": log[20_000:]})
    report_df = estimates.approx_hot_names(spark, data_dir, work_dir=work_dir)
    assert_hot_names(report_df, data_dir)
    assert [row.name for row in report_df.collect()] == ["just hot"]


def test_approx_join_size_is_within_tolerance(spark, tables):
    salary_counts = count_names("example", tables)
    person_counts = count_names("test", tables)
    join_size = sum(
        count * person_counts[name] for name, count in salary_counts.items()
    )
    [estimate] = estimates.approx_join_size(spark, tables).collect()
    assert estimate == (
        salary_counts.total(),
        person_counts.total(),
        pytest.approx(join_size, rel=0.001),
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, configure, tables, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    salary_counts = count_names("example", tables)
    person_counts = count_names("test", tables)
    candidate_counts = Counter(
        row.name for row in estimates.approx_match_prefilter(spark, tables).collect()
    )
    assert salary_counts.keys() & person_counts.keys() <= candidate_counts.keys()
    assert all(count == salary_counts[name] for name, count in candidate_counts.items())
    unmatched_names = salary_counts.keys() - person_counts.keys()
    assert len(candidate_counts.keys() & unmatched_names) <= max(
        10, 0.02 * len(unmatched_names)
    )


def test_payload_size_quantiles_are_within_rank_tolerance(spark, tables):
    sizes = defaultdict(list)
    query = (
        "SELECT topic, octet_length(msg_value) FROM topic_log WHERE msg_value NOT NULL"
    )
    for topic, size in sorted(query_row_counts(query, tables).elements()):
        sizes[topic].append(size)

    rows = estimates.approx_payload_sizes(spark, tables).collect()
    assert sorted(row.topic for row in rows) == sorted(sizes)
    for topic, count, *quantiles, max_size in rows:
        assert (count, max_size) == (len(sizes[topic]), sizes[topic][-1])
        for probability, size in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert size in sizes[topic]
            assert (
                bisect.bisect_left(sizes[topic], size) <= (probability + 0.005) * count
            )
            assert (
                bisect.bisect_right(sizes[topic], size) >= (probability - 0.005) * count
            )


def traffic(data_dir, days, get_hourly_count):
    midnight = NOON.replace(hour=0)
    hours = [midnight + timedelta(hours=i) for i in range(24 * days)]
    timestamps = [hour for hour in hours for _ in range(get_hourly_count(hour))]
    log = [
        message("test", offset, "ann", timestamp)
        for offset, timestamp in enumerate(timestamps)
    ]
    return write_tables(data_dir, {"topic_log": log})


def error_ratio_to_baseline(forecast_df):
    error_exprs = [
        "sum(pow(predicted - n_actual, 2))",
        "sum(pow(baseline - n_actual, 2))",
    ]
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    return model_error / baseline_error


def test_forecast_covers_every_topic_and_hour_of_last_day(spark, tables):
    forecast_df = topic_traffic_forecast(spark, tables)
    expected = query_row_counts(
        """WITH days AS (SELECT min(msg_ts::DATE) first, max(msg_ts::DATE) target FROM topic_log)
        SELECT topic, target::TIMESTAMPTZ + to_hours(h),
               count(*) FILTER (hour(msg_ts) = h AND msg_ts::DATE = target),
               count(*) FILTER (hour(msg_ts) = h AND msg_ts::DATE < target)
                   / greatest(target - first, 1)
        FROM topic_log, days, range(24) hours(h) GROUP BY topic, h, first, target""",
        tables,
    )
    assert_same_rows(collect_row_counts(forecast_df.drop("predicted")), expected)
    assert all(
        0 <= row.predicted < math.inf
        for row in forecast_df.select("predicted").collect()
    )


def test_forecast_beats_baseline_on_held_out_day(spark, medium_dir):
    assert error_ratio_to_baseline(topic_traffic_forecast(spark, medium_dir)) < 0.8


@pytest.mark.parametrize("seed", range(3))
def test_forecast_does_not_overfit_noise(spark, tmp_path, seed):
    rng = random.Random(seed)
    data_dir = traffic(tmp_path, 12 + seed, lambda hour: rng.randint(30, 70))
    assert error_ratio_to_baseline(topic_traffic_forecast(spark, data_dir)) <= 1.1


def test_forecast_learns_weekend_seasonality_without_target_leakage(spark, tmp_path):
    def get_hourly_count(hour):
        return 50 if hour.day == 16 else 2 if hour.weekday() >= 5 else 10

    forecast_rows = topic_traffic_forecast(
        spark, traffic(tmp_path, 13, get_hourly_count)
    ).collect()
    assert [(row.n_actual, row.predicted) for row in forecast_rows] == [
        (50, pytest.approx(2))
    ] * 24


def test_forecast_is_zero_without_training_days(spark, tmp_path):
    forecast_df = topic_traffic_forecast(spark, traffic(tmp_path, 1, lambda hour: 1))
    assert collect_row_counts(
        forecast_df.select("n_actual", "baseline", "predicted")
    ) == {(1, 0, 0): 24}
