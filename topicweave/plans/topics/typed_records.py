"""Convert messages to typed records and render records as text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from topicweave.functions.text import render_template
from topicweave.operators.callbacks import (
    Columns,
    BatchMapper,
    map_records,
    runs_on_executors,
)
from topicweave.plans.formats import (
    OWNER_TEXT,
    PERSON_TEXT,
    PERSON_LOG_LINE,
    SALARY_LOG_LINE,
    VEHICLE_TEXT,
)
from topicweave.plans.records import (
    RANDOM_FIELD_BOUNDS,
    PERSON_TOPIC,
    SALARY_TOPIC,
    build_random_fields,
    person_records,
    salary_records,
    text_records,
)
from topicweave.sources.tables import read_table, records_to_dataframe, stream_table
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import new_version
from topicweave.streaming.outputs import append_to_table, store_and_show

GREETING_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, name_person STRING, n_chars INT, greeting STRING"


def person_record_stream(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert each message in the person topic to a person record with a trace line."""
    persons = person_records(open_topics(spark, data_dir).stream([PERSON_TOPIC]))
    fields = [
        "partition_id",
        "msg_offset",
        "age",
        "id",
        "name_person",
        "version_number",
    ]
    with_trace = persons.select(
        *fields, render_template(PERSON_LOG_LINE).alias("trace")
    )
    return store_and_show(
        {resolve_work_folder(spark, work_dir, "person-records"): with_trace}
    )


def salary_record_stream(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert each message in the salary topic to a salary record with a trace line."""
    salaries = salary_records(open_topics(spark, data_dir).stream([SALARY_TOPIC]))
    fields = ["partition_id", "msg_offset", "amount", "name"]
    with_trace = salaries.select(
        *fields, render_template(SALARY_LOG_LINE).alias("trace")
    )
    return store_and_show(
        {resolve_work_folder(spark, work_dir, "salary-records"): with_trace}
    )


@runs_on_executors
def greet(records: pa.RecordBatch) -> Columns:
    """Map text records to records matching `GREETING_SCHEMA`."""
    names = records["value_text"]
    prefix = PERSON_TEXT.removesuffix("<name_person>")
    return {
        "partition_id": records["partition_id"],
        "msg_offset": records["msg_offset"],
        "name_person": names,
        "n_chars": pc.utf8_length(names),
        "greeting": pc.binary_join_element_wise(prefix, names.fill_null("null"), ""),
    }


def custom_record_mapper(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = PERSON_TOPIC,
    mapping: BatchMapper = greet,
    schema: str = GREETING_SCHEMA,
) -> DataFrame:
    """Stream a topic's text records through a custom Python mapper with output `schema`."""
    records = text_records(open_topics(spark, data_dir).stream([topic]))
    folder = resolve_work_folder(spark, work_dir, "mapped-records")
    return append_to_table(map_records(records, mapping, schema), folder)


def persons_predicate_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    condition: str = "age = version_number",
) -> DataFrame:
    """Filter a stream of person records with a SQL predicate.

    A predicate that references an unknown column fails before the stream starts.
    """
    filtered = stream_table(spark, data_dir, "persons").filter(condition)
    return append_to_table(
        filtered, resolve_work_folder(spark, work_dir, "filtered-persons")
    )


def random_field_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages for every possible value of each random field, including zero counts."""
    source = open_topics(spark, data_dir)
    zero_counts = [
        (field, value, 0)
        for fields in RANDOM_FIELD_BOUNDS.values()
        for field, max_value in fields.items()
        for value in range(1, max_value + 1)
    ]
    samples = records_to_dataframe(
        spark, zero_counts, "field_name STRING, drawn_value INT, n INT"
    )
    for topic in RANDOM_FIELD_BOUNDS:
        fields = build_random_fields(topic)
        topic_samples = source.read([topic]).withColumns(fields)
        topic_samples = topic_samples.unpivot(
            [], list(fields), "field_name", "drawn_value"
        )
        samples = samples.union(topic_samples.withColumn("n", lit(1)))
    counts = samples.groupBy("field_name", "drawn_value").agg(
        F.sum("n").alias("n_messages")
    )
    return counts.withColumn(
        "n_total", F.sum("n_messages").over(Window.partitionBy("field_name"))
    )


def record_text_dump(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the rendered text of every person, owner and vehicle, partitioned by `kind`.

    The output is Parquet, so text containing line breaks stays in a single record.
    """

    def render_table(table: str, kind: str, template: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            lit(kind).alias("kind"), render_template(template).alias("record_text")
        )

    dump = (
        render_table("persons", "person", PERSON_TEXT)
        .union(render_table("owners", "owner", OWNER_TEXT))
        .union(render_table("vehicles", "vehicle", VEHICLE_TEXT))
    )
    with new_version(
        spark, resolve_work_folder(spark, work_dir, "record-texts")
    ) as path:
        dump.write.partitionBy("kind").parquet(path)
    return spark.read.schema(dump.schema).parquet(path).select(*dump.columns)
