"""Corpus jobs that run the operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, length

from topicweave.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from topicweave.llm.decontamination import build_contamination_report
from topicweave.llm.exact_duplicates import find_exact_duplicate_groups
from topicweave.llm.frames import read_corpus_table
from topicweave.llm.labels import Holdout
from topicweave.llm.licence_templates import common_templates
from topicweave.llm.licences import scan_licences
from topicweave.llm.near_duplicates import find_near_duplicate_groups
from topicweave.llm.quality import fit_quality_model
from topicweave.llm.token_counts import count_tokens
from topicweave.llm.toxicity import fit_toxicity_model
from topicweave.llm.url_filter import apply_url_rules
from topicweave.llm.warc import read_warc, write_warc
from topicweave.operators.joins import lookup_join
from topicweave.sources.tables import records_to_dataframe
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import materialize

QUALITY_HOLDOUT = Holdout(folds=5, fold=0)
MIN_QUALITY = 0.3
TOXICITY_HOLDOUT = Holdout(folds=3, fold=1)
MIN_TOXICITY = 0.7

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Mean weights are 5, 2 and 1. The highest weights decay, and the lowest ramp up towards the end.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 0.75, 2))
MIX_SHARE, MAX_REPEATS = 1.5, 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the non-holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict(
        docs, fit_quality_scorer(spark, docs, data_dir), QUALITY_HOLDOUT, MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    )
    return _predict(docs, model.score(), TOXICITY_HOLDOUT, MIN_TOXICITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. Pages that match no rule are allowed."""
    rules = records_to_dataframe(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or edited copy of a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, percent=85)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents with identical texts, and keep the one with the largest id."""
    return find_exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to the source mix, ordered by first position."""
    plan = plan_source_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the common licences detected in each document."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), common_templates()
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `work_dir`, read them back and return record metadata."""
    folder = resolve_work_folder(spark, work_dir, "web-archive")
    index = write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    payload_size = length("payload").cast("long")
    with_size = read_warc(index, folder).withColumn("payload_bytes", payload_size)
    records = materialize(with_size.drop("payload", "url"), "archived-records")

    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id", "page_id refers_to", "payload_bytes"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    return (
        lookup_join(revisits, originals, {"refers_to_record": "record_id"})
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def fit_quality_scorer(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Fit the quality classifier on `docs` and the `data_dir` labels; return its score column."""
    return fit_quality_model(
        docs, _read_training_labels(spark, data_dir, QUALITY_HOLDOUT)
    ).score()


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan the curriculum for `docs` using the production schedules."""
    schedules = assign_schedules_round_robin(docs, SCHEDULES)
    return plan_curriculum(docs, schedules, share=MIX_SHARE, max_repeats=MAX_REPEATS)


def _read_training_labels(
    spark: SparkSession, data_dir: str, holdout: Holdout
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~holdout.contains())


def _predict(
    docs: DataFrame, score: Column, holdout: Holdout, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", holdout.contains().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
