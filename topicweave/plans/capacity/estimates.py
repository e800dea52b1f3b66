"""Jobs that estimate the size of the join and its inputs from sketches and other summaries."""

from pyspark.sql import DataFrame, SparkSession

from topicweave.functions.times import utc_day
from topicweave.operators import sketches
from topicweave.plans.records import (
    JOINED_TOPICS,
    PERSON_TOPIC,
    SALARY_TOPIC,
    with_name,
)
from topicweave.sinks.tables import BatchTable
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import for_each_batch


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct names per joined topic, to size join state."""
    messages = with_name(open_topics(spark, data_dir).read(JOINED_TOPICS))
    dated_messages = messages.withColumn("msg_date", utc_day("msg_ts"))
    estimates = sketches.estimate_cumulative_distinct(
        dated_messages, ["topic"], "msg_date", "name"
    )
    return estimates.toDF(
        "topic", "msg_date", "n_messages", "est_names", "est_names_to_date"
    )


def approx_hot_names(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    share: float = 0.01,
) -> DataFrame:
    """Find names that account for at least `share` of a joined topic's messages, in fixed memory."""
    job_dir = resolve_work_folder(spark, work_dir, "hot-names")
    messages = with_name(open_topics(spark, data_dir).stream(JOINED_TOPICS))
    hot_names = sketches.find_frequent_values(messages, ["topic"], "name", share)
    report_table = BatchTable(spark, f"{job_dir}/rows", hot_names.schema)
    for_each_batch(hot_names, job_dir, report_table.write, output_mode="complete")
    latest_report = report_table.read(since=max(report_table.paths(), default=0))
    return latest_report.withColumnRenamed("est_rows", "est_messages")


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the salary-person join without running it."""
    salaries, persons = _read_join_inputs(spark, data_dir)
    estimate = sketches.estimate_join_size(salaries, persons, "name")
    return estimate.toDF("n_salaries", "n_persons", "est_pairs")


def approx_match_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter the salary topic using a Bloom filter of person names, with no false negatives."""
    salaries, persons = _read_join_inputs(spark, data_dir)
    candidates = sketches.apply_bloom_filter(salaries, persons, "name")
    return candidates.select("partition_id", "msg_offset", "name")


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload size percentiles per topic, for setting batch and fetch limits."""
    probabilities = {
        "p50_bytes": 0.5,
        "p90_bytes": 0.9,
        "p99_bytes": 0.99,
        "max_bytes": 1.0,
    }
    messages = open_topics(spark, data_dir).read()
    sizes = sketches.compute_size_quantiles(
        messages, ["topic"], "msg_value", probabilities
    )
    return sizes.withColumnRenamed("n_values", "n_payloads")


def _read_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = open_topics(spark, data_dir)
    return with_name(source.read([SALARY_TOPIC])), with_name(
        source.read([PERSON_TOPIC])
    )
