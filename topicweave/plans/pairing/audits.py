"""Audit the fan-out and unmatched rows of the name join without running the full join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from topicweave.functions.text import normalise_text
from topicweave.operators.joins import null_safe_semi_join
from topicweave.operators.ranges import MESSAGE_ID
from topicweave.plans.records import (
    JOINED_TOPICS,
    PERSON_TOPIC,
    SALARY_TOPIC,
    with_name,
)
from topicweave.sources.tables import read_table
from topicweave.sources.topics import open_topics


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per name, the messages the stream join keeps in state and the pairs it emits."""
    messages = (
        open_topics(spark, data_dir).read(JOINED_TOPICS).filter("msg_value IS NOT NULL")
    )
    return _counts_by_name(with_name(messages)).selectExpr(
        "*", "n_salaries + n_persons AS n_held", "n_salaries * n_persons AS n_pairs"
    )


def unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched salary and person messages, with the reason for each."""
    messages = with_name(open_topics(spark, data_dir).read(JOINED_TOPICS))
    unmatched_names = _counts_by_name(messages).filter(
        "name IS NULL OR n_salaries = 0 OR n_persons = 0"
    )
    return null_safe_semi_join(messages, unmatched_names.select("name")).selectExpr(
        *MESSAGE_ID, "name", "IF(name IS NULL, 'null_name', 'no_partner') AS reason"
    )


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payees that fail to match a person only because of case, whitespace or Unicode form.

    Names are deduplicated first, so only distinct spellings are normalized and joined.
    """
    salaries = read_table(spark, data_dir, "salaries")
    persons = read_table(spark, data_dir, "persons").filter("name_person IS NOT NULL")
    person_names = persons.select("name_person").distinct()
    unmatched_payees = (
        salaries.groupBy("payee_name")
        .agg(count("*").alias("n_salaries"))
        .join(person_names, expr("payee_name = name_person"), "left_anti")
    )
    near_misses = (
        unmatched_payees.withColumn("plain_name", normalise_text("payee_name"))
        .filter("plain_name != ''")
        .join(
            person_names.withColumn("plain_name", normalise_text("name_person")),
            "plain_name",
        )
    )
    return near_misses.select("payee_name", "name_person", "plain_name", "n_salaries")


def _counts_by_name(messages: DataFrame) -> DataFrame:
    return messages.groupBy("name").agg(
        count_if(col("topic") == SALARY_TOPIC).alias("n_salaries"),
        count_if(col("topic") == PERSON_TOPIC).alias("n_persons"),
    )
