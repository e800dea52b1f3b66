"""Build a training sequence from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the full output of the previous one. All stages except the last only filter
rows, preserving the input schema and values. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from topicweave.llm.curriculum import apply_curriculum
from topicweave.llm.decontamination import drop_contaminated
from topicweave.llm.exact_duplicates import drop_exact_duplicates
from topicweave.llm.frames import read_corpus_table
from topicweave.llm.near_duplicates import drop_near_duplicates
from topicweave.llm.queries import MIN_QUALITY, fit_quality_scorer, plan_source_mix
from topicweave.session import build_session
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import write_once


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold, scoring each row on its text alone.

    Null and empty texts are scored with the mean label. If there are no labels, all rows are kept.
    """
    return docs.filter(fit_quality_scorer(spark, docs, sf_dir) >= MIN_QUALITY)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null ID are kept. Rows with the same ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Rows with no words or a null ID are kept. Rows with the same ID are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size, and sort into training order.

    Adds `epoch` and `position`, replacing existing columns with those names. Rows with no words are
    dropped, duplicate rows are sampled together, and null is treated as a separate source.
    """
    return apply_curriculum(docs, plan_source_mix(docs))


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet.

    Rerunning with the same `work_dir` resumes after the last completed stage.
    """
    output_dir = resolve_work_folder(spark, work_dir, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(
            spark, f"{output_dir}/{name}", lambda: stage(spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--work-dir", required=True, help="folder for each stage's result"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, work_dir=args.work_dir)


if __name__ == "__main__":
    main()
