"""Jobs that look up the vehicles for each owner's order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topicweave.functions.text import render_template
from topicweave.operators.callbacks import RecordSink, emit_records
from topicweave.operators.dedup import keep_lowest
from topicweave.operators.joins import left_join, lookup_join
from topicweave.plans import formats
from topicweave.sources.tables import read_table
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.publishing import publish_table
from topicweave.storage.versions import new_version, write_version

# Maps owner join key columns to the corresponding vehicle columns.
ORDER_KEY = {"order_id": "order_id", "order_version": "car_version"}
VEHICLE_KEY = tuple(ORDER_KEY.values())
OWNER_COLUMNS = ("owner_name", "age", "order_version", "order_id")


def one_vehicle_per_key(vehicles: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate vehicles by order and version, keeping the first by name (nulls last)."""
    return keep_lowest(vehicles, VEHICLE_KEY, by=["vehicle_name"], count_as=count_as)


def with_vehicle(
    owners: DataFrame, deduped_vehicles: DataFrame, null_matches: bool = True
) -> DataFrame:
    """Add `is_matched` and `vehicle_name` from vehicles that are unique per order and version."""
    joined = lookup_join(
        owners,
        deduped_vehicles,
        ORDER_KEY,
        null_matches=null_matches,
        flag="is_matched",
    )
    return joined.select(*owners.columns, "is_matched", "vehicle_name")


def owner_vehicle_lookup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Look up one vehicle for every owner, and write a text report with one entry per owner.

    The join on order and version is null-safe. The report is written under `<work_dir>/report`.
    """
    job_dir = resolve_work_folder(spark, work_dir, "vehicle-report")
    owners, vehicles = read_orders(spark, data_dir)
    enriched_owners = write_version(
        with_vehicle(owners, one_vehicle_per_key(vehicles)), f"{job_dir}/rows"
    )
    report = _with_report_text_columns(enriched_owners)
    with new_version(spark, f"{job_dir}/report") as path:
        report.select(render_template(formats.REPORT_ENTRY)).write.text(path)
    return report


def owner_vehicle_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    output: RecordSink | None = None,
) -> DataFrame:
    """Emit each owner's vehicle report entry to the `output` sink, and return the emitted rows.

    By default the entries are written as text files to `<work_dir>/lines`.
    """
    owners, vehicles = read_orders(spark, data_dir)
    report = _with_report_text_columns(
        with_vehicle(owners, one_vehicle_per_key(vehicles))
    )
    entries = report.select(
        *ORDER_KEY, render_template(formats.REPORT_ENTRY).alias("line")
    )
    job_dir = resolve_work_folder(spark, work_dir, "entries")
    emitted_entries = write_version(
        emit_records(entries, output) if output else entries, job_dir
    )
    if not output:
        publish_table(
            spark, f"{job_dir}/lines", emitted_entries.select("line").write.text
        )
    return emitted_entries


def owner_vehicle_lookup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one vehicle for every owner. A null order or version never matches."""
    owners, vehicles = read_orders(spark, data_dir)
    return with_vehicle(owners, one_vehicle_per_key(vehicles), null_matches=False)


def owner_latest_vehicle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each owner to their order's latest vehicle version, and flag owners on older versions."""
    owners, vehicles = read_orders(spark, data_dir)
    vehicles_with_sort_key = vehicles.withColumn(
        "newest_first", -col("car_version").cast("bigint")
    )
    latest_vehicles = keep_lowest(
        vehicles_with_sort_key, ["order_id"], by=["newest_first", "vehicle_name"]
    )
    return lookup_join(
        owners, latest_vehicles, ["order_id"], flag="is_matched"
    ).selectExpr(
        *OWNER_COLUMNS,
        "is_matched",
        "car_version",
        "vehicle_name",
        "coalesce(order_version < car_version, false) AS is_outdated",
    )


def owner_vehicle_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join owners to all vehicles with the same order and version."""
    owners, vehicles = read_orders(spark, data_dir)
    joined = left_join(owners, vehicles, ORDER_KEY, flag="is_matched")
    return joined.select(*OWNER_COLUMNS, "is_matched", "vehicle_name")


def owner_vehicle_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join owners to vehicles on order ID across all versions, keeping both ID columns."""
    owners, vehicles = read_orders(spark, data_dir)
    joined = owners.alias("o").join(
        vehicles.alias("v"), col("o.order_id") == col("v.order_id")
    )
    return joined.select(
        "owner_name",
        "age",
        "order_version",
        col("o.order_id").alias("owner_order_id"),
        "vehicle_name",
        "car_version",
        col("v.order_id").alias("vehicle_order_id"),
    )


def vehicles_keep_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vehicles by order and version, with each key's original row count in `n_rows`."""
    deduped_vehicles = one_vehicle_per_key(
        read_table(spark, data_dir, "vehicles"), count_as="n_rows"
    )
    return deduped_vehicles.select(*VEHICLE_KEY, "vehicle_name", "n_rows")


def read_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the owners and vehicles tables."""
    return read_table(spark, data_dir, "owners"), read_table(
        spark, data_dir, "vehicles"
    )


def _with_report_text_columns(enriched_owners: DataFrame) -> DataFrame:
    vehicle_text = render_template(
        formats.VEHICLE_TEXT, car_version=col("order_version")
    )
    return enriched_owners.select(
        "*",
        render_template(formats.REPORT_HEADER).alias("header_text"),
        render_template(formats.OWNER_TEXT).alias("owner_text"),
        when(col("is_matched"), vehicle_text).otherwise("null").alias("vehicle_text"),
    )
