"""Helpers for building small test corpora. All words, insults and corrupted texts are synthetic."""

import itertools
import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, collect_row_counts
from topicweave.sources.tables import records_to_dataframe

COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label kept size rank row row_no block bits text_hash host path rule verdict digest"
    " position epoch target payload offset matches n n_tokens component_id item_id count a.b"
).split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
VOCABULARY = [*_SYLLABLES, *map("".join, itertools.product(_SYLLABLES, repeat=2))]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1))
)
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng, n_words):
    """Generate a text of `n_words` words with Zipf-distributed frequencies."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def apply_random_edits(rng, text, n_edits):
    """Apply `n_edits` random word substitutions, insertions or deletions to a text."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def words_of(text):
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def generate_edge_case_texts():
    """Return null, blank, short, very long and nearly identical texts."""
    long_text = generate_text(random.Random(0), 60_000)
    return [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "É é",
            "é é",
        ),
        *(
            "a\N{NO-BREAK SPACE}b c",
            "a b c",
            "a\x00 b c",
            "a a a a a a a",
            "a a a a a",
            "?!",
        ),
        *(
            "x" * 100_000,
            "x" * 99_999 + "y",
            "漢字 \N{GRINNING FACE}",
            long_text,
            f"{long_text} end",
        ),
    ]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        records_to_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir, **tables):
    """Write the four corpus tables as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assert_matches_corpus_sql(df, query, data_dir):
    """Assert that a DataFrame matches a DuckDB query's column names, types and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_row_counts(actual), collect_row_counts(expected))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
