"""Jobs that measure and forecast message volume per topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, octet_length, zeroifnull

from topicweave.functions.times import interval_start
from topicweave.operators.forecast import forecast_last_day
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import merge_into_table


def topic_interval_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    length: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Count messages and bytes per topic and event-time interval.

    Counts are accumulated in a table, so late-arriving messages always update their interval.
    """
    messages = open_topics(spark, data_dir).stream()
    metrics = {
        "n_messages": lit(1),
        "n_null": isnull("msg_value").cast("int"),
        "n_bytes": zeroifnull(octet_length("msg_value")),
    }
    message_metrics = messages.select(
        "topic",
        interval_start("msg_ts", length).alias("interval_start"),
        *(value.alias(name) for name, value in metrics.items()),
    )

    def sum_by_interval(df: DataFrame) -> DataFrame:
        intervals = df.groupBy("topic", "interval_start")
        return intervals.agg(*(F.sum(name).alias(name) for name in metrics))

    return merge_into_table(
        message_metrics,
        resolve_work_folder(spark, work_dir, "traffic"),
        sum_by_interval,
    )


def topic_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly message counts for the log's last day from the preceding days."""
    return forecast_last_day(open_topics(spark, data_dir).read(), "topic", "msg_ts")
