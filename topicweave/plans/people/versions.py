"""Deduplication, version history and identity grouping for out-of-order person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from topicweave.operators.components import connected_components
from topicweave.operators.dedup import keep_highest
from topicweave.operators.history import build_version_history
from topicweave.operators.joins import lookup_join
from topicweave.sinks.tables import BatchTable, MergeTable
from topicweave.sources.tables import read_table, stream_table_in_batches
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import materialize
from topicweave.streaming.outputs import for_each_batch


def latest_person_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-version record per name, breaking ties by highest age, then id."""
    persons = read_table(spark, data_dir, "persons")
    return keep_highest(persons, ["name_person"], by=["version_number", "age", "id"])


def person_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each person id, flagging renames and the current version."""
    persons = read_table(spark, data_dir, "persons").filter("id IS NOT NULL")
    history = build_version_history(
        persons, "id", "version_number", prefer=["age", "name_person"]
    )
    return history.selectExpr(
        "id",
        "version_number",
        "name_person",
        "age",
        "next_version",
        "next_version IS NULL AS is_current",
        "previous IS NOT NULL AND previous.name_person IS DISTINCT FROM name_person AS is_renamed",
    )


def person_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed records into a table of current persons, keeping the highest version per id.

    Records with a null id are written to the work folder's `quarantined` table.
    """
    folder = resolve_work_folder(spark, work_dir, "current-persons")
    persons = stream_table_in_batches(spark, data_dir, "persons", folder)

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_highest(df, ["id"], by=["version_number", "age", "name_person"])

    current_table = MergeTable(
        spark, f"{folder}/rows", persons.schema, get_latest_records
    )
    quarantine_table = BatchTable(spark, f"{folder}/quarantined", persons.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        current_table.merge(batch.filter("id IS NOT NULL"), batch_id)
        quarantine_table.write(batch.filter("id IS NULL"), batch_id)

    for_each_batch(persons, folder, upsert_batch)
    return current_table.read()


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that a name join would conflate, using connected components over shared names.

    Each id is linked only to the minimum id for each of its names, so a name shared by many ids
    adds one edge per id rather than one per pair.
    """
    persons = read_table(spark, data_dir, "persons").filter("id IS NOT NULL")
    id_name_pairs = persons.select("id", "name_person").distinct()
    min_id_per_name = persons.groupBy("name_person").agg(F.min("id").alias("holder"))
    edges = lookup_join(
        id_name_pairs, min_id_per_name, ["name_person"], null_matches=False
    )
    edges = materialize(edges.select("id", "holder"), "name-links")

    # Count each name once by attributing it to its minimum id (`holder`).
    name_counts = edges.groupBy("id").agg(expr("count_if(id = holder) AS n_held"))
    members = lookup_join(
        name_counts, connected_components(edges), {"id": "node"}
    ).selectExpr("id", "coalesce(root, id) AS group_root", "n_held")
    group_sizes = members.groupBy("group_root").agg(
        count("*").alias("n_ids"), F.sum("n_held").alias("n_names")
    )
    return lookup_join(members.drop("n_held"), group_sizes, ["group_root"])
