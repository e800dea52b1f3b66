"""Tests for query plan scalability: predicate pushdown, skew handling and no unnecessary Python UDFs."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, input_file_name, spark_partition_id

from tests.compare import assert_matches_sql, collect_row_counts
from tests.tables import NOON, message, generate_edge_case_tables, write_tables
from topicweave.operators.consumers import (
    find_first_deliveries,
    get_min_saved_offsets,
    saved_offsets,
)
from topicweave.operators.ranges import build_start_offset_filter
from topicweave.operators.skew import ShardLayout, find_hot_keys
from topicweave.plans.catalog import find_jobs
from topicweave.plans.definitions import definition_sql
from topicweave.plans.pairing.streams import build_salary_person_join
from topicweave.session import get_shuffle_parallelism
from topicweave.sources.tables import read_table
from topicweave.sources.topics import ArchivedTopics
from topicweave.streaming.runner import BatchRejectedError

JOBS = find_jobs()
BATCH_JOBS = [name for name, job in JOBS.items() if job.__code__.co_kwonlyargcount == 0]

# These settings make Spark plan a few thousand rows as it would terabytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "1MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def max_rows_per_task(stored_df) -> int:
    return max(collect_row_counts(stored_df.select(input_file_name())).values())


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed tables of four files each, where one hot key has a third of the rows."""
    data_dir = tmp_path_factory.mktemp("skewed")
    rng = random.Random(0)

    def sample_key(hot_key):
        return str(hot_key if rng.random() < 1 / 3 else rng.randrange(4000))

    def sample_int():
        return rng.randrange(2**31)

    for partition_id in range(4):
        row_ids = range(3000)
        offsets = rng.sample(range(2**31), len(row_ids))
        log = [
            message("example", offset, sample_key(1), partition_id=partition_id)
            for offset in offsets
        ]
        log += [
            message("test", offset, str(offset), partition_id=partition_id)
            for offset in row_ids
        ]
        tables = {
            "topic_log": log,
            "persons": [
                (sample_key(1), sample_key(2), 30, rng.randrange(100)) for _ in row_ids
            ],
            "salaries": [(sample_key(1), sample_int()) for _ in row_ids],
            "owners": [(str(sample_int()), 30, 1, sample_key(1)) for _ in row_ids],
            "vehicles": [(str(sample_int()), 1, sample_key(2)) for _ in row_ids],
        }
        write_tables(data_dir, tables)
    return str(data_dir)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_avoid_python_udfs_and_use_equi_joins(
    spark, small_dir, capsys, name
):
    JOBS[name](spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert "SinglePartition" not in plan or name == "approx_join_size"


@pytest.mark.parametrize(
    ("name", "n_split_inputs"),
    [
        ("owner_vehicle_lookup_strict", 1),
        ("owner_latest_vehicle_lookup", 1),
        ("owner_vehicle_left_join", 3),
        ("owner_vehicle_order_join", 2),
        ("salary_latest_person_lookup", 1),
        ("unmatched_messages", 1),
    ],
)
def test_aqe_splits_skewed_join_partitions(
    spark, configure, skewed_dir, capsys, name, n_split_inputs
):
    configure(LARGE_SCALE_CONF)
    result_df = JOBS[name](spark, skewed_dir)
    skewed_reads = re.findall(
        "AQEShuffleRead.*skewed", get_final_plan(result_df, capsys)
    )
    assert len(skewed_reads) == n_split_inputs
    assert_matches_sql(result_df, definition_sql(JOBS[name]), skewed_dir)


@pytest.mark.parametrize("n_persons", [1, 300])
def test_asof_join_distributes_hot_key_across_tasks(
    spark, configure, tmp_path, n_persons
):
    for partition_id in range(4):
        log = [
            message("example", offset, "hot", partition_id=partition_id)
            for offset in range(1000)
        ]
        log += [
            message("test", offset, "hot", partition_id=partition_id)
            for offset in range(n_persons)
        ]
        data_dir = write_tables(tmp_path, {"topic_log": log})
    configure(
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    job = JOBS["salary_person_asof_join"]
    result_df = job(spark, data_dir)
    rows_per_task = Counter(
        row[0]
        for row in collect_row_counts(result_df.select(spark_partition_id(), "*"))
    )
    assert max(rows_per_task.values()) <= 4000 / 4
    assert_matches_sql(result_df, definition_sql(job), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "consumer_delivery_audit",
        "late_message_audit",
        "offset_gap_audit",
        "replay_chunk_plan",
        "replay_range_merge",
        "replay_request_check",
    ],
)
def test_windows_do_not_sort_entire_topic_partitions(spark, small_dir, capsys, name):
    JOBS[name](spark, small_dir).explain()
    plan = capsys.readouterr().out
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_block" in window for window in windows)
    assert "msg_value" not in plan


@pytest.mark.parametrize(("n_messages", "n_groups"), [(40_000, 1), (10_000, 4)])
def test_first_deliveries_respect_max_rows_per_task(
    spark, configure, data_dir, n_messages, n_groups
):
    configure(
        {"spark.topicweave.maxRowsPerTask": "4000", "spark.sql.shuffle.partitions": "2"}
    )
    log = [message("test", offset, "ann") for offset in range(n_messages)]
    ranges = [(0, n_messages // 2), (-(2**63), 2**63 - 1)]
    batches = [
        (str(group), NOON, "test", 0, *bounds)
        for group in range(n_groups)
        for bounds in ranges
    ]
    write_tables(data_dir, {"topic_log": log + log[:100], "consumer_batches": batches})
    tables = (
        read_table(spark, data_dir, name) for name in ("topic_log", "consumer_batches")
    )

    rows_per_task = collect_row_counts(
        find_first_deliveries(*tables).select(spark_partition_id())
    )
    assert rows_per_task.total() == n_messages * n_groups
    assert max(rows_per_task.values()) <= 4000


def test_declared_ranges_are_pushed_down(spark, configure, small_dir, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(JOBS["declared_range_read"](spark, small_dir), capsys)
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(topic,test)",
        "EqualTo(partition_id,1)",
        "LessThan(msg_offset,100)",
    ):
        assert predicate in pushed_filters
    assert "Exchange" not in plan


@pytest.mark.parametrize(("copies", "by_stretch"), [(1, False), (5, True)])
def test_range_table_is_broadcast_only_below_threshold(
    spark, configure, data_dir, capsys, copies, by_stretch
):
    job = JOBS["offset_range_read"]
    tables = generate_edge_case_tables()
    write_tables(data_dir, tables | {"offset_ranges": tables["offset_ranges"] * copies})
    plan = get_final_plan(job(spark, data_dir), capsys)
    assert "Exchange hashpartitioning" not in plan
    assert ("shiftright(msg_offset" in plan) == by_stretch

    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    result_df = job(spark, data_dir)
    assert "Broadcast" not in get_final_plan(result_df, capsys)
    assert_matches_sql(result_df, definition_sql(job), data_dir)


def test_sharding_balances_hot_key_and_replicates_only_matching_rows(spark):
    left_df = spark.range(90_000).selectExpr("IF(id < 30000, 0, id) AS key", "id")
    right_df = spark.range(1000).selectExpr("id AS key", "id")
    hot_keys_df = find_hot_keys(left_df.select("key"), right_df.select("key"))
    [hot_key] = hot_keys_df.collect()

    layout = ShardLayout(hot_keys_df)
    shard_counts_df = (
        layout.place_left(left_df, "key", "id").groupBy("key", "shards").count()
    )
    assert (
        shard_counts_df.agg(F.max("count")).first()[0]
        < 90_000 / get_shuffle_parallelism(spark) / 4
    )
    replicated_df = layout.place_right(right_df, "key", "id").select(explode("shards"))
    assert replicated_df.count() == 999 + hot_key.left_ways


def test_left_rows_are_not_replicated_for_null_right_keys(spark):
    null_keys_df = spark.range(5000).selectExpr("string(NULL) AS key")
    [hot_key] = find_hot_keys(null_keys_df, null_keys_df).collect()
    assert hot_key.left_ways > 1 and hot_key.right_ways == 1


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["default", "large"])
@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("salary_person_stream_join", {}),
        ("sql_view_stream_join", {}),
        ("time_bounded_stream_join", {}),
        ("join_then_filter", {"condition": "name_person = value_text AND age > 0"}),
    ],
)
def test_key_that_becomes_hot_later_is_distributed_across_tasks(
    spark, configure, data_dir, work_dir, name, options, settings
):
    n_tasks = 4
    # Identical rows compress so well that the size thresholds must be lowered further.
    configure({key: value.replace("4KB", "100B") for key, value in settings.items()})
    configure({"spark.sql.files.minPartitionNum": str(n_tasks)})
    initial_tables = {
        "persons": [("a", "hot", 30, 1)],
        "topic_log": [message("test", 0, "hot")],
    }
    write_tables(data_dir, initial_tables)
    JOBS[name](spark, data_dir, work_dir=work_dir, **options)

    for start in range(0, 8000, 1000):
        log = [
            message("example", offset, "hot") for offset in range(start, start + 1000)
        ]
        write_tables(data_dir, {"salaries": [("hot", 5)] * 1000, "topic_log": log})
    joined_df = JOBS[name](spark, data_dir, work_dir=work_dir, **options)
    assert joined_df.count() == 8000
    assert max_rows_per_task(joined_df) <= 2 * 8000 / n_tasks


@pytest.mark.parametrize(
    ("name", "options", "is_hot"),
    [
        ("scheduled_stream_join", {"run_no": 1}, False),
        ("scheduled_stream_join", {"run_no": 1}, True),
        ("time_bounded_stream_join", {}, False),
    ],
)
def test_resumed_join_keeps_rows_per_task_bounded(
    spark, configure, data_dir, work_dir, name, options, is_hot
):
    configure(
        {"spark.topicweave.maxRowsPerTask": "500", "spark.sql.shuffle.partitions": "2"}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.files.maxPartitionBytes": "1MB"})
    original_conf = spark.conf.getAll
    for person_base, salary_base in [(0, 4000), (4000, 0)]:
        for start in range(0, 4000, 500):
            row_ids = range(start, start + 500)
            log = [
                message("test", person_base + n, str(person_base + n)) for n in row_ids
            ]
            payees = {
                salary_base + n: 0 if is_hot else salary_base + n for n in row_ids
            }
            log += [
                message("example", offset, str(payee))
                for offset, payee in payees.items()
            ]
            write_tables(data_dir, {"topic_log": log})
        joined_df = JOBS[name](spark, data_dir, work_dir=work_dir, **options)

    expected = Counter((offset, 0 if is_hot else offset) for offset in range(8000))
    assert (
        collect_row_counts(joined_df.select("salary_offset", "person_offset"))
        == expected
    )
    assert max_rows_per_task(joined_df) <= 1500
    assert spark.conf.getAll == original_conf


def test_large_join_keeps_stricter_limits_and_restores_conf_on_failure(
    spark, configure, data_dir, work_dir
):
    def reject_batch(joined_df, batch_id):
        raise BatchRejectedError(
            f"{spark.conf.get(advisory_size_key)} and {spark.conf.get(skew_threshold_key)}"
        )

    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    skew_threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    configure(
        {
            "spark.topicweave.maxRowsPerTask": "100",
            advisory_size_key: "1k",
            skew_threshold_key: "1GB",
        }
    )
    original_conf = spark.conf.getAll
    write_tables(
        data_dir, {"topic_log": [message("test", n, "ann") for n in range(200)]}
    )
    with pytest.raises(BatchRejectedError, match="^1024 and 1600$"):
        build_salary_person_join(ArchivedTopics(spark, data_dir)).run(
            work_dir, reject_batch
        )
    assert spark.conf.getAll == original_conf


def test_small_batch_pushes_down_join_keys_and_avoids_shuffling_history(
    spark, configure, tmp_path, capsys
):
    def capture_plan(joined_df, batch_id):
        plans.append(get_final_plan(joined_df, capsys))

    configure({"spark.sql.autoBroadcastJoinThreshold": "8KB"})
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    for offsets in (range(20_000), [20_000, 20_001]):
        log = [
            message(topic, n, str(n % 9000))
            for n in offsets
            for topic in ("test", "example")
        ]
        source = ArchivedTopics(spark, write_tables(tmp_path, {"topic_log": log}))
        build_salary_person_join(source).run(str(tmp_path / "work"), capture_plan)
    assert plans[1].count("In(key_hash") == 2
    assert "Exchange hashpartitioning" not in plans[1]


def test_saved_offsets_are_pushed_down(spark, configure, data_dir, work_dir, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    end_offsets = [("a", 0, 70), ("b", 0, 41), ("a", 1, 55)]
    batches = [
        (group, NOON, "test", partition_id, 0, end)
        for group, partition_id, end in end_offsets
    ]
    write_tables(
        data_dir,
        {"consumer_batches": batches, "topic_log": [message("test", 0, "ann")]},
    )
    start_offsets = get_min_saved_offsets(
        saved_offsets(read_table(spark, data_dir, "consumer_batches"))
    )
    assert start_offsets == {("test", 0): 41}

    writer = (
        ArchivedTopics(spark, data_dir)
        .stream(["test"], starts=start_offsets)
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        format="noop", checkpointLocation=work_dir
    )
    query.awaitTermination()
    query.explain()
    assert (
        "GreaterThanOrEqual(msg_offset,41)"
        in capsys.readouterr().out.partition("Pushed")[2]
    )


def test_start_offset_filter_keeps_required_rows_with_many_partitions(spark):
    start_offsets = {
        ("test", partition_id): 3 + partition_id % 4
        for partition_id in range(1500)
        if partition_id % 50
    }
    columns = "'test' AS topic", "id DIV 10 AS partition_id", "id % 10 AS msg_offset"
    log_df = spark.range(15_000).selectExpr(*columns)
    filtered_rows = set(
        collect_row_counts(log_df.where(build_start_offset_filter(start_offsets)))
    )
    assert {
        row
        for row in collect_row_counts(log_df)
        if row[2] >= start_offsets.get(row[:2], 0)
    } <= filtered_rows
    assert all(
        offset >= 3 or partition_id % 50 == 0
        for _, partition_id, offset in filtered_rows
    )


def test_per_partition_offset_bounds_are_pushed_down(
    spark, configure, data_dir, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "20000"})
    ranges = [
        ("test", partition_id, 100 * partition_id, 100 * partition_id + 7)
        for partition_id in range(12)
    ]
    write_tables(
        data_dir, {"offset_ranges": ranges, "topic_log": [message("test", 0, "ann")]}
    )
    plan = get_final_plan(JOBS["offset_range_read"](spark, data_dir), capsys)
    assert all(f"LessThan(msg_offset,{end})" in plan for *_, end in ranges)


@pytest.mark.parametrize("name", ["incremental_join_delta", "replay_join_backfill"])
def test_partial_join_materializes_flagged_messages_once(
    spark, configure, small_dir, capsys, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS[name](spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 4
    assert "topic_log" not in plan


@pytest.mark.parametrize(
    ("master", "configured", "expected"),
    [("local[4000]", None, 200), ("yarn", None, 8000), ("yarn", "300", 300)],
)
def test_state_partitions_scale_with_cluster_unless_configured(
    master, configured, expected
):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, defaultParallelism=4000),
        conf=SimpleNamespace(get=lambda name, default="200": configured or default),
    )
    assert get_shuffle_parallelism(session) == expected
