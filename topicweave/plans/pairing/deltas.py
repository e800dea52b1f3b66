"""Incremental batch joins that emit only the pairs involving new or replayed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from topicweave.operators.consumers import saved_offsets
from topicweave.operators.joins import lookup_join
from topicweave.operators.ranges import MESSAGE_ID, PARTITION_KEY, mark_covered
from topicweave.plans.pairing.sides import (
    PAIR_ID_COLUMNS,
    select_person_columns,
    select_salary_columns,
    join_by_name,
)
from topicweave.plans.records import JOINED_TOPICS, PERSON_TOPIC, SALARY_TOPIC
from topicweave.sources.tables import read_table
from topicweave.sources.topics import open_topics
from topicweave.storage.versions import materialize


def get_incremental_pairs(messages: DataFrame) -> DataFrame:
    """Return pairs where either message has `is_new` set, with `new_side` indicating which.

    New salaries join to all persons and old salaries only to new persons, so existing pairs are
    never recomputed. The flagged messages feed four join inputs, so the required columns are
    materialized first.
    """
    projected = messages.select(*MESSAGE_ID, "msg_value", "is_new").filter(
        "msg_value IS NOT NULL"
    )
    flagged = materialize(projected, "marked-messages")
    salaries = select_salary_columns(
        flagged.filter(col("topic") == SALARY_TOPIC), "is_new"
    )
    persons = select_person_columns(
        flagged.filter(col("topic") == PERSON_TOPIC), "is_new"
    )
    new_salary_pairs = join_by_name(
        salaries.filter("is_new").drop("is_new"), persons
    ).withColumn("new_side", expr("IF(is_new, 'both', 'salary')"))
    old_salary_pairs = join_by_name(
        salaries.filter("NOT is_new").drop("is_new"), persons.filter("is_new")
    ).withColumn("new_side", lit("person"))
    return new_salary_pairs.union(old_salary_pairs).drop("is_new")


def incremental_join_delta(
    spark: SparkSession, data_dir: str, *, consumer_group: str = "joiner"
) -> DataFrame:
    """Return the pairs that are new since a consumer group last saved its offsets."""
    batches = read_table(spark, data_dir, "consumer_batches")
    offsets = saved_offsets(batches.filter(col("consumer_group") == consumer_group))
    offsets = materialize(
        offsets.select(*PARTITION_KEY, "saved_offset"), "saved-offsets"
    )
    messages = lookup_join(
        open_topics(spark, data_dir).read(JOINED_TOPICS), offsets, PARTITION_KEY
    )
    flagged = messages.withColumn(
        "is_new", expr("coalesce(msg_offset >= saved_offset, true)")
    )
    return get_incremental_pairs(flagged).select(*PAIR_ID_COLUMNS, "name", "new_side")


def replay_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pairs that involve any message in the requested replay ranges."""
    messages = open_topics(spark, data_dir).read(JOINED_TOPICS)
    ranges = read_table(spark, data_dir, "offset_ranges").filter(
        col("topic").isin(*JOINED_TOPICS)
    )
    pairs = get_incremental_pairs(mark_covered(messages, ranges, flag="is_new"))
    return pairs.select(
        *PAIR_ID_COLUMNS, "name", col("new_side").alias("replayed_side")
    )
