"""Unbounded stream-stream joins of salaries and persons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicweave.plans.pairing.sides import (
    JOIN_KEYS,
    PAIR_ID_COLUMNS,
    select_person_columns,
    select_salary_columns,
    join_by_name,
)
from topicweave.plans.records import (
    PERSON_TOPIC,
    SALARY_TOPIC,
    person_records,
    salary_records,
    text_records,
)
from topicweave.sources.tables import stream_table
from topicweave.sources.topics import TopicSource, open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.joins import StreamJoin
from topicweave.streaming.runner import TriggerSchedule
from topicweave.streaming.statements import Tables, run_query, run_statement

SALARY_FIELDS = ("amount", "name")
PERSON_FIELDS = ("age", "id", "name_person", "version_number")

TABLE_JOIN_SQL = """
SELECT s.amount, s.payee_name, p.age, p.id, p.name_person, p.version_number
FROM salary s INNER JOIN persons p ON s.payee_name = p.name_person
"""
TOPIC_JOIN_SQL = "SELECT * FROM salary s INNER JOIN persons p ON s.name = p.name_person"


def build_salary_person_join(source: TopicSource, *columns: Column | str) -> StreamJoin:
    """Build the stream join of salaries and persons on name, optionally selecting only `columns`.

    Also registers the input streams as the temp views `salary` and `persons`.
    """
    salaries = select_salary_columns(source.stream([SALARY_TOPIC]), "amount")
    persons = select_person_columns(
        source.stream([PERSON_TOPIC]), "age", "id", "version_number"
    )
    salaries.select(*SALARY_FIELDS).createOrReplaceTempView("salary")
    persons.select(*PERSON_FIELDS).createOrReplaceTempView("persons")
    columns = columns or (*PAIR_ID_COLUMNS, *SALARY_FIELDS, *PERSON_FIELDS)

    def join_and_select(salary_df: DataFrame, person_df: DataFrame) -> DataFrame:
        return join_by_name(salary_df, person_df).select(*columns)

    return StreamJoin(salaries, persons, join_and_select, JOIN_KEYS)


def salary_person_stream_join(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    follow_seconds: float = 0.0,
) -> DataFrame:
    """Stream the salary and person topics as typed records and join them on name.

    Matching messages may arrive in either order, with any delay between them. Each micro-batch of
    new pairs is printed. Returns all pairs so far once the stream has caught up and
    `follow_seconds` have elapsed.
    """
    schedule = TriggerSchedule("0 seconds", follow_seconds) if follow_seconds else None
    join = build_salary_person_join(open_topics(spark, data_dir))
    return join.store(
        resolve_work_folder(spark, work_dir, "pairs"), show=True, pace=schedule
    )


def scheduled_stream_join(
    spark: SparkSession, data_dir: str, *, work_dir: str, run_no: int
) -> DataFrame:
    """Run the stream join until it has caught up, as one of a series of scheduled runs.

    Runs that share `work_dir` resume from the last checkpoint and still match messages from earlier
    runs. Each pair is appended once, tagged with the `run_no` that produced it. Returns all pairs.
    """
    run_no_column = lit(run_no).alias("run_no")
    return build_salary_person_join(
        open_topics(spark, data_dir), *PAIR_ID_COLUMNS, "name", run_no_column
    ).store(work_dir)


def sql_view_stream_join(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    statement: str = TABLE_JOIN_SQL,
) -> DataFrame:
    """Stream the tables as the views `salary` and `persons`, and run a SQL statement on them."""
    views = {
        "salary": stream_table(spark, data_dir, "salaries"),
        "persons": stream_table(spark, data_dir, "persons"),
    }
    return run_statement(
        statement, views, resolve_work_folder(spark, work_dir, "sql-pairs")
    )


def topic_view_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    statement: str = TOPIC_JOIN_SQL,
) -> DataFrame:
    """Register the topics as streaming views and run a streaming-compatible SQL statement on them.

    `salary` and `persons` expose the typed records, and `exampledata` exposes the salary topic's
    raw text as `value`. Each output micro-batch is printed. Aggregations return their latest state.
    """
    source = open_topics(spark, data_dir)
    salary_messages = source.stream([SALARY_TOPIC])
    views = {
        "salary": salary_records(salary_messages).select(*SALARY_FIELDS),
        "persons": person_records(source.stream([PERSON_TOPIC])).select(*PERSON_FIELDS),
        "exampledata": text_records(salary_messages).selectExpr("value_text AS value"),
    }
    return run_statement(
        statement, views, resolve_work_folder(spark, work_dir, "topic-sql"), show=True
    )


def raw_typed_stream_join(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Join the salary topic's raw text to the person stream, matching payload to person name.

    Also registers the input streams as the views `salary_text` and `persons`.
    """
    views = {
        "salary_text": _stream_salary_text(
            spark, data_dir, "partition_id", "msg_offset"
        ),
        "persons": stream_table(spark, data_dir, "persons"),
    }
    statement = (
        "SELECT * FROM salary_text INNER JOIN persons ON value_text = name_person"
    )
    return run_statement(
        statement, views, resolve_work_folder(spark, work_dir, "raw-pairs")
    )


def join_then_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    condition: str = "name_person = value_text",
) -> DataFrame:
    """Join the person stream to salary payloads and filter the result by `condition`.

    No Cartesian product is computed: Spark uses the condition's equality predicates as join keys,
    and rejects stream-stream joins that have none.
    """

    def build_query(tables: Tables) -> DataFrame:
        return tables["persons"].join(tables["texts"]).filter(condition)

    streams = {
        "persons": stream_table(spark, data_dir, "persons"),
        "texts": _stream_salary_text(spark, data_dir),
    }
    return run_query(
        build_query, streams, resolve_work_folder(spark, work_dir, "filtered-pairs")
    )


def _stream_salary_text(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    messages = open_topics(spark, data_dir).stream([SALARY_TOPIC])
    return text_records(messages).select(*extra_columns, "value_text")
