"""Route late messages to a side output instead of letting a watermark silently drop them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros

from topicweave.functions.times import to_micros
from topicweave.operators.joins import lookup_join
from topicweave.operators.offsets import with_max_preceding_timestamp
from topicweave.operators.ranges import PARTITION_KEY
from topicweave.sinks.tables import BatchTable, MergeTable

_LATENESS_STATS_SCHEMA = "topic STRING, partition_id BIGINT, n_messages BIGINT, n_late BIGINT, newest_micros BIGINT"


class LateMessageClassifier:
    """Classifies the messages in each micro-batch as on-time or late and tracks their counts.

    A message is late if it is more than `lateness` older than a preceding message in the same
    partition. This rule is independent of partition interleaving and micro-batch boundaries.
    """

    def __init__(self, messages_df: DataFrame, base_dir: str, lateness: timedelta):
        spark = messages_df.sparkSession
        flagged_df = messages_df.withColumn("is_late", lit(False))
        self._lateness = lateness
        self._marked = BatchTable(spark, f"{base_dir}/marked", flagged_df.schema)
        self._late = BatchTable(spark, f"{base_dir}/late", messages_df.schema)
        self._tallies = MergeTable(
            spark,
            f"{base_dir}/tallies",
            _LATENESS_STATS_SCHEMA,
            _aggregate_lateness_stats,
        )

    def admit(self, batch_df: DataFrame, batch_id: int, watermark: int) -> DataFrame:
        """Record a micro-batch's late messages and counts, and return its on-time messages.

        Messages with a timestamp before `watermark` (epoch microseconds) are also late.
        """
        event_micros = unix_micros("msg_ts")
        previous_max_df = self._tallies.read(before=batch_id).select(
            *PARTITION_KEY, "newest_micros"
        )
        max_event_micros = greatest(
            event_micros, unix_micros("newest_ts"), "newest_micros"
        )
        is_late = (max_event_micros - event_micros > to_micros(self._lateness)) | (
            event_micros < watermark
        )
        joined_df = lookup_join(
            with_max_preceding_timestamp(batch_df, "newest_ts"),
            previous_max_df,
            PARTITION_KEY,
        )
        flagged_df = joined_df.select(*batch_df.columns, is_late.alias("is_late"))
        flagged_df = self._marked.write(flagged_df, batch_id)

        self._late.write(flagged_df.filter("is_late").drop("is_late"), batch_id)
        stats_df = flagged_df.selectExpr(
            *PARTITION_KEY,
            "1L AS n_messages",
            "bigint(is_late) AS n_late",
            "unix_micros(msg_ts) AS newest_micros",
        )
        self._tallies.merge(stats_df, batch_id)
        return flagged_df.filter("NOT is_late").drop("is_late")

    def late_messages(self) -> DataFrame:
        """Return all messages classified as late, unmodified."""
        return self._late.read()

    def counts(self) -> DataFrame:
        """Return the cumulative total (`n_messages`) and late (`n_late`) counts per topic."""
        by_topic = self._tallies.read().groupBy("topic")
        return by_topic.agg(
            *(F.sum(col_name).alias(col_name) for col_name in ("n_messages", "n_late"))
        )


def _aggregate_lateness_stats(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*PARTITION_KEY).agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_late").alias("n_late"),
        F.max("newest_micros").alias("newest_micros"),
    )
