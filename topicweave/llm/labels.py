"""Labelled examples for the classifiers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, equal_null, lit, xxhash64

from topicweave.llm.frames import select_id_and_text, materialize_for_join


class Holdout(NamedTuple):
    """The holdout split used to evaluate a classifier: one `fold` out of `folds`."""

    folds: int
    fold: int

    def contains(self) -> Column:
        """Return whether a row is held out, by the CRC-32 of `doc_id` as a string. False for null ids."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return equal_null(checksum % self.folds, lit(self.fold))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` distinct labelled texts, as `text_hash`, `text` and `label`.

    The texts with the lowest hashes are selected, so the sample is deterministic. Duplicate texts
    become one example with the mean of their labels. Null labels and null ids are ignored.
    """
    hashed = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    sampled = (
        hashed.join(valid_labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
        .orderBy("text_hash")
        .limit(max_examples)
    )
    examples = hashed.join(
        materialize_for_join(sampled, "drawn-examples"), ["doc_id", "text_hash"]
    )
    return examples.select("text_hash", "text", "label").distinct()
