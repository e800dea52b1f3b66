"""Audit reports on matches, misses and key conflicts in the vehicle lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from topicweave.operators.joins import count_by_side, lookup_join
from topicweave.plans.orders.lookups import ORDER_KEY, VEHICLE_KEY, read_orders


def owner_vehicle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners and vehicles per join key, including keys present in only one table."""
    return _counts_by_key(*read_orders(spark, data_dir)).selectExpr(
        "*",
        """CASE WHEN n_vehicles = 0 THEN 'owner_only'
                WHEN n_owners = 0 THEN 'vehicle_only'
                ELSE 'both' END AS presence""",
    )


def lookup_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owners by order version and lookup outcome, including the reason for each miss."""
    owners, vehicles = read_orders(spark, data_dir)
    key_counts = lookup_join(
        _counts_by_key(owners, vehicles).filter("n_owners > 0"),
        vehicles.select("order_id").distinct(),
        ["order_id"],
        null_matches=False,
        flag="order_has_vehicle",
    )
    outcome = expr(
        """CASE WHEN n_vehicles = 0 THEN IF(order_has_vehicle, 'other_version', 'no_vehicle')
                WHEN order_id IS NULL OR order_version IS NULL THEN 'matched_on_null'
                ELSE 'matched' END AS outcome"""
    )
    return key_counts.groupBy("order_version", outcome).agg(
        F.sum("n_owners").alias("n_owners")
    )


def vehicle_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys with conflicting vehicle names, and count the affected owners."""
    owners, vehicles = read_orders(spark, data_dir)
    conflicts = (
        vehicles.groupBy(*VEHICLE_KEY, "vehicle_name")
        .count()
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_names"),
            F.min("vehicle_name").alias("least_name"),
            F.max("vehicle_name").alias("greatest_name"),
        )
        .filter("n_names > 1")
    )
    owner_counts = owners.withColumnsRenamed(ORDER_KEY).groupBy(*VEHICLE_KEY).count()
    joined = lookup_join(conflicts, owner_counts, VEHICLE_KEY)
    return joined.select(*conflicts.columns, zeroifnull("count").alias("n_owners"))


def _counts_by_key(owners: DataFrame, vehicles: DataFrame) -> DataFrame:
    vehicle_keys = vehicles.withColumnRenamed("car_version", "order_version")
    return count_by_side(list(ORDER_KEY), n_owners=owners, n_vehicles=vehicle_keys)
