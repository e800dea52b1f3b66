"""Enrich and aggregate salaries without join fan-out across person versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from topicweave.operators.joins import lookup_join
from topicweave.plans.people.versions import latest_person_per_name
from topicweave.sources.tables import read_table, stream_table_in_batches
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import merge_into_table


def salary_latest_person_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each salary with the latest person record for the payee's name."""
    salaries = read_table(spark, data_dir, "salaries")
    enriched = _lookup_person(salaries, latest_person_per_name(spark, data_dir))
    return enriched.select(
        "payee_name", "amount", "is_matched", "id", "age", "version_number"
    )


def salary_totals_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum salaries by the payee's latest known age, pre-aggregating per payee before the join."""
    payee_totals = _aggregate_totals(
        _to_partial_totals(read_table(spark, data_dir, "salaries"))
    )
    enriched = _lookup_person(payee_totals, latest_person_per_name(spark, data_dir))
    return enriched.groupBy("is_matched", "age").agg(
        F.sum("n_salaries").alias("n_salaries"),
        count("payee_name").alias("n_payees"),
        F.sum("total_amount").alias("total_amount"),
    )


def stream_salary_totals(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of running salary totals per name, counting each payment exactly once."""
    folder = resolve_work_folder(spark, work_dir, "salary-totals")
    salaries = stream_table_in_batches(spark, data_dir, "salaries", folder)
    return merge_into_table(_to_partial_totals(salaries), folder, _aggregate_totals)


def _lookup_person(payments: DataFrame, latest_persons: DataFrame) -> DataFrame:
    join_keys = {"payee_name": "name_person"}
    return lookup_join(
        payments, latest_persons, join_keys, null_matches=False, flag="is_matched"
    )


def _to_partial_totals(salaries: DataFrame) -> DataFrame:
    return salaries.selectExpr(
        "payee_name",
        "1L AS n_salaries",
        "bigint(amount) AS total_amount",
        "amount AS max_amount",
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("payee_name").agg(
        F.sum("n_salaries").alias("n_salaries"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )
