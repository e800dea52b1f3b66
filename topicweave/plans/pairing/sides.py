"""Join keys and input projections for the salary-person join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from topicweave.plans.records import (
    PERSON_TOPIC,
    SALARY_TOPIC,
    person_records,
    salary_records,
)

JOIN_KEYS = ("name", "name_person")
EVENT_TIME_COLUMNS = ("salary_ts", "person_ts")
PAIR_ID_COLUMNS = (
    "salary_partition",
    "salary_offset",
    "person_partition",
    "person_offset",
)


def select_salary_columns(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `salary_partition`, `salary_offset`, `name` and any `extra_columns`."""
    return _select_side_columns(
        salary_records(messages), "salary", "name", *extra_columns
    )


def select_person_columns(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `person_partition`, `person_offset`, `name_person` and any `extra_columns`."""
    return _select_side_columns(
        person_records(messages), "person", "name_person", *extra_columns
    )


def join_by_name(salaries: DataFrame, persons: DataFrame) -> DataFrame:
    """Inner join salaries to persons on name."""
    return salaries.join(persons, expr("name = name_person"))


def split_by_topic(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages by topic into salaries and persons, each with its event time column."""
    return (
        select_salary_columns(
            messages.filter(col("topic") == SALARY_TOPIC), "salary_ts"
        ),
        select_person_columns(
            messages.filter(col("topic") == PERSON_TOPIC), "person_ts"
        ),
    )


def _select_side_columns(
    records: DataFrame, side: str, *extra_columns: str
) -> DataFrame:
    suffixes = {"partition_id": "partition", "msg_offset": "offset", "msg_ts": "ts"}
    renamed = records.withColumnsRenamed(
        {old: f"{side}_{new}" for old, new in suffixes.items()}
    )
    return renamed.select(f"{side}_partition", f"{side}_offset", *extra_columns)
