"""Streaming vehicle deduplication and lookup jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from topicweave.operators.joins import lookup_join
from topicweave.plans.orders.lookups import (
    ORDER_KEY,
    OWNER_COLUMNS,
    VEHICLE_KEY,
    one_vehicle_per_key,
    with_vehicle,
)
from topicweave.sinks.tables import MergeTable
from topicweave.sources.tables import (
    SCHEMAS,
    read_table,
    stream_table,
    stream_table_in_batches,
)
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import write_once
from topicweave.streaming.dedup import append_first_per_key
from topicweave.streaming.outputs import append_to_table, for_each_batch
from topicweave.streaming.tandem import (
    union_join_sides,
    unpack_left_rows,
    unpack_right_rows,
)

_LOOKUP_SCHEMA = (
    f"{SCHEMAS['owners']}, n_copies BIGINT, is_matched BOOLEAN, vehicle_name STRING"
)


def stream_vehicle_dedup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate vehicles by order and version across batches and restarts, keeping the first."""
    folder = resolve_work_folder(spark, work_dir, "first-vehicles")
    vehicles = stream_table_in_batches(spark, data_dir, "vehicles", folder)
    return append_first_per_key(vehicles, VEHICLE_KEY, folder)


def stream_owner_lookup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Enrich the owner stream from a deduplicated vehicle snapshot that is reused across runs."""
    folder = resolve_work_folder(spark, work_dir, "enriched-owners")
    vehicle_snapshot = write_once(
        spark,
        f"{folder}/vehicles",
        lambda: one_vehicle_per_key(read_table(spark, data_dir, "vehicles")),
    )
    return append_to_table(
        with_vehicle(stream_table(spark, data_dir, "owners"), vehicle_snapshot), folder
    )


def owner_vehicle_lookup_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the owner and vehicle streams into a table of distinct owners and their vehicles.

    Each micro-batch inserts its owners with the vehicles seen so far, and updates existing owners
    that get their first match or a vehicle whose name sorts lower. Both stored tables are first
    filtered to the batch's keys to limit the shuffle for small batches.
    """
    folder = resolve_work_folder(spark, work_dir, "owner-vehicles")
    vehicles = MergeTable(
        spark, f"{folder}/vehicles", SCHEMAS["vehicles"], one_vehicle_per_key
    )
    owners = MergeTable(spark, f"{folder}/rows", _LOOKUP_SCHEMA, _merge_owner_rows)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_owners = unpack_left_rows(batch)
        candidate_vehicles = vehicles.merge(unpack_right_rows(batch), batch_id)
        lookup_keys = new_owners.select(*ORDER_KEY).toDF(*VEHICLE_KEY).distinct()
        inserts = with_vehicle(
            new_owners.selectExpr("*", "1L AS n_copies"),
            vehicles.read(batch_id + 1, keys=lookup_keys),
        )
        affected_owners = owners.read(
            batch_id, keys=candidate_vehicles.select(*VEHICLE_KEY).toDF(*ORDER_KEY)
        )
        owners.merge(
            inserts.union(_build_vehicle_updates(affected_owners, candidate_vehicles)),
            batch_id,
        )

    combined_stream = union_join_sides(
        stream_table_in_batches(spark, data_dir, "owners", folder),
        stream_table_in_batches(spark, data_dir, "vehicles", folder),
    )
    for_each_batch(combined_stream, folder, upsert_batch)
    return owners.read()


def _merge_owner_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*OWNER_COLUMNS).agg(
        F.sum("n_copies").alias("n_copies"),
        bool_or("is_matched").alias("is_matched"),
        F.min("vehicle_name").alias("vehicle_name"),
    )


def _build_vehicle_updates(
    existing_owners: DataFrame, candidate_vehicles: DataFrame
) -> DataFrame:
    """Return update rows, with `n_copies` set to 0, for existing owners whose vehicle changes."""
    return (
        lookup_join(
            existing_owners,
            candidate_vehicles.withColumnRenamed("vehicle_name", "offered_name"),
            ORDER_KEY,
        )
        .filter(
            "NOT is_matched OR least(offered_name, vehicle_name) IS DISTINCT FROM vehicle_name"
        )
        .selectExpr(
            *OWNER_COLUMNS, "0L AS n_copies", "true AS is_matched", "offered_name"
        )
    )
