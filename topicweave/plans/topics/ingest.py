"""Ingest the topic log into persistent tables: raw, validated, deduplicated or upserted by key."""

from collections.abc import Callable, Iterator
from importlib.resources import files

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from topicweave.functions.text import decode_utf8, classify_payload
from topicweave.functions.times import utc_day
from topicweave.operators.callbacks import (
    Columns,
    PartitionHandler,
    map_partitions,
    runs_on_executors,
)
from topicweave.operators.conform import DeclaredSchema, SchemaFile, SchemaMismatchError
from topicweave.operators.dedup import keep_highest
from topicweave.operators.payloads import parse_json_payload
from topicweave.operators.ranges import MESSAGE_ID, PARTITION_KEY
from topicweave.plans.records import AUDIT_TOPIC, JOINED_TOPICS, text_records, with_name
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import table_path
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import (
    append_to_table,
    for_each_batch,
    merge_into_table,
)
from topicweave.streaming.runner import TriggerSchedule

AUDIT_SCHEMA = files(__package__) / "audit_event.avsc"

RECEIPT_SCHEMA = (
    "batch_id BIGINT, partition_no INT, topic STRING, partition_id BIGINT,"
    " n_messages BIGINT, n_null BIGINT, n_bytes BIGINT"
)


def topic_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    interval: str = "10 seconds",
    follow_seconds: float = 0.0,
) -> DataFrame:
    """Write every raw message exactly once to a table partitioned by topic and UTC date.

    Each micro-batch is rebalanced, so small table partitions get one file and large ones are split.
    The table is the work folder's `topic_log`, so other jobs can use that folder as `data_dir`.
    """
    folder = resolve_work_folder(spark, work_dir, "archive")
    partition_cols = ["topic", "msg_date"]
    messages = (
        open_topics(spark, data_dir).stream().withColumn("msg_date", utc_day("msg_ts"))
    )
    archive = append_to_table(
        messages.hint("rebalance", *partition_cols),
        folder,
        path=table_path(folder, "topic_log"),
        partition_by=partition_cols,
        pace=TriggerSchedule(interval, follow_seconds),
    )
    # Spark reads an empty partition value back as null.
    return archive.fillna({"topic": ""})


def payload_quarantine(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Route messages from the joined topics to an accepted table or a quarantine table.

    Payloads that are missing, invalid UTF-8 or blank are quarantined with their raw bytes.
    Returns the union of both tables.
    """
    folder = resolve_work_folder(spark, work_dir, "quarantine")
    messages = with_name(open_topics(spark, data_dir).stream(JOINED_TOPICS))
    classified = messages.withColumns(
        {"verdict": classify_payload("msg_value"), "n_bytes": octet_length("msg_value")}
    )
    columns = [*MESSAGE_ID, "verdict", "n_bytes", "name"]

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("verdict = 'ok'").select(*columns)

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter("verdict != 'ok'").drop("name")

    accepted = BatchTable(spark, f"{folder}/accepted", select_valid(classified).schema)
    quarantined = BatchTable(
        spark, f"{folder}/quarantined", select_invalid(classified).schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted.write(select_valid(batch_df), batch_id)
        quarantined.write(select_invalid(batch_df), batch_id)

    for_each_batch(classified, folder, route_batch)
    combined = accepted.read().unionByName(quarantined.read(), allowMissingColumns=True)
    return combined.select(*columns)


def structured_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = AUDIT_TOPIC,
    schema_file: SchemaFile = AUDIT_SCHEMA,
) -> DataFrame:
    """Parse a topic's JSON payloads into a table of typed records using a declared schema.

    Messages with a missing or invalid payload are written to the work folder's `quarantined` table
    with their raw bytes and validation result. Returns the union of both tables.
    """
    folder = resolve_work_folder(spark, work_dir, "payloads")
    schema = DeclaredSchema.load(schema_file)
    meta_cols = ["partition_id", "msg_offset", "msg_ts", "verdict"]
    if collisions := [
        name for name in schema.struct.names if name.lower() in meta_cols
    ]:
        raise SchemaMismatchError(
            f"field '{collisions[0]}' has the name of a message column"
        )
    messages = open_topics(spark, data_dir).stream([topic])
    # Parse each payload once, and keep the raw bytes only for invalid payloads.
    raw_payload = when(col("verdict") != "ok", col("msg_value")).alias("msg_value")
    parsed = parse_json_payload(messages, "msg_value", schema).select(
        *meta_cols, "record", raw_payload
    )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter("verdict = 'ok'").select(*meta_cols, "record.*")

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter("verdict != 'ok'").drop("record")

    records = BatchTable(spark, f"{folder}/rows", select_valid(parsed).schema)
    quarantined = BatchTable(
        spark, f"{folder}/quarantined", select_invalid(parsed).schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            records.write(select_valid(batch_df), batch_id)
            quarantined.write(select_invalid(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    for_each_batch(parsed, folder, route_batch)
    return records.read().unionByName(
        quarantined.read().select(*meta_cols), allowMissingColumns=True
    )


def stream_resend_dedup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries, keeping the message with the lowest offset.

    Duplicates share a partition, timestamp, key and payload. They can be arbitrarily far apart and
    arrive out of order, so deduplication uses a table instead of watermark-bounded state.
    """
    folder = resolve_work_folder(spark, work_dir, "sends")

    def deduplicate(messages: DataFrame) -> DataFrame:
        grouped = messages.groupBy(*PARTITION_KEY, "msg_ts", "msg_key", "msg_value")
        return grouped.agg(F.min("msg_offset").alias("msg_offset"))

    deduplicated = merge_into_table(
        open_topics(spark, data_dir).stream(), folder, deduplicate
    )
    return text_records(deduplicated, "msg_ts")


def topic_state_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest payload for each message key, treating null payloads as tombstones.

    Tombstones stay in the stored table, so a late, older message cannot restore a deleted key.
    """
    folder = resolve_work_folder(spark, work_dir, "topic-state")
    messages = open_topics(spark, data_dir).stream_in_batches(folder)
    keyed = messages.filter("msg_key IS NOT NULL").select(
        *MESSAGE_ID, "msg_key", "msg_value"
    )
    latest = merge_into_table(
        keyed,
        folder,
        lambda df: keep_highest(df, [*PARTITION_KEY, "msg_key"], by=["msg_offset"]),
    )
    return latest.filter("msg_value IS NOT NULL").select(
        *PARTITION_KEY,
        F.hex("msg_key").alias("key_hex"),
        "msg_offset",
        decode_utf8("msg_value").alias("value_text"),
    )


@runs_on_executors
def tally_payloads(batch_id: int) -> PartitionHandler:
    """Return a partition handler that yields receipts with message, null and byte counts."""

    def handler(
        partition_no: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in record_batches:
            table = pa.table(batch).append_column(
                "size", pc.binary_length(batch["msg_value"])
            )
            totals = table.group_by(
                ["topic", "partition_id"], use_threads=False
            ).aggregate([([], "count_all"), ("size", "count"), ("size", "sum")])
            yield {
                "batch_id": [batch_id] * totals.num_rows,
                "partition_no": [partition_no] * totals.num_rows,
                "topic": totals["topic"],
                "partition_id": totals["partition_id"],
                "n_messages": totals["count_all"],
                "n_null": pc.subtract(totals["count_all"], totals["size_count"]),
                "n_bytes": totals["size_sum"].fill_null(0),
            }

    return handler


def stream_partition_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    open_batch: Callable[[int], PartitionHandler] = tally_payloads,
) -> DataFrame:
    """Run a user-supplied handler on each micro-batch partition and aggregate its receipts.

    `open_batch(batch_id)` is called once per micro-batch. The returned handler runs on the
    executors once per partition and yields receipts matching `RECEIPT_SCHEMA`. Receipts are stored
    by batch ID, so a batch that is retried after a failure is counted only once.
    """
    folder = resolve_work_folder(spark, work_dir, "receipts")
    receipts = BatchTable(spark, f"{folder}/rows", RECEIPT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipts.write(
            map_partitions(batch_df, open_batch(batch_id), RECEIPT_SCHEMA), batch_id
        )

    for_each_batch(open_topics(spark, data_dir).stream(), folder, process_batch)
    totals = [F.sum(name).alias(name) for name in ("n_messages", "n_null", "n_bytes")]
    return receipts.read().groupBy(*PARTITION_KEY).agg(*totals)
