"""URL filtering with allow and block rules on hosts and paths, using only built-in functions.

Each URL is expanded into candidate lookup keys: a host suffix followed by a path prefix. Candidates
are equi-joined to the rules on a 32-bit prefix of their SHA-256 digests, and matches are verified
against the full digests. The work per URL does not grow with the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from topicweave.llm.frames import materialize_for_join
from topicweave.operators.joins import lookup_join

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for every row of `pages`.

    `pages` has `page_id` and `url`. `rules` has `host`, `path` (with leading slash; null or empty
    for the whole host) and `verdict`, 'allow' or 'block'. A rule matches its host and subdomains
    if its path is a prefix of the URL's path. The longest rule takes precedence; ties prefer
    'block', then the longer host. If none matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path, and matches no rule. Rules without
    a host or a valid verdict are ignored. Duplicate pages and null ids are evaluated like any other
    row. Other columns are ignored, and either table may be empty.
    """
    unique_rules = materialize_for_join(_deduplicate_rules(rules), "url-rules")
    # Only generate candidates for the host label counts and path lengths present in the rules.
    label_counts, path_lengths = unique_rules.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()

    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    host_suffixes = [
        substring_index("host", ".", -count) for count in sorted(label_counts)
    ]
    path_prefixes = [substring("path", 1, length) for length in sorted(path_lengths)]
    candidates = (
        parsed.withColumn("host_suffix", _explode_distinct(host_suffixes))
        .withColumn("path_prefix", _explode_distinct(path_prefixes))
        .select(
            *_PAGE_COLUMNS,
            sha2(concat("host_suffix", "path_prefix"), 256).alias("digest")
        )
        .withColumn("hash_prefix", _hash_prefix("digest"))
    )
    # Compare full digests inside the aggregation; otherwise Spark would add them to the join key.
    precedence = struct(F.length("rule").alias("length"), "verdict", "n_labels", "rule")
    best_matches = (
        candidates.join(unique_rules, "hash_prefix")
        .groupBy(*_PAGE_COLUMNS)
        .agg(
            F.max(when(col("digest") == col("rule_digest"), precedence)).alias("winner")
        )
    )
    return lookup_join(parsed, best_matches, _PAGE_COLUMNS).select(
        *_PAGE_COLUMNS,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host <> '' AND verdict IN ('allow', 'block')")
        .groupBy(
            _ascii_lower("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            concat("host", "path").alias("rule"),
            "verdict",
            size(split("host", r"\.")).alias("n_labels"),
            F.length("path").alias("path_length"),
        )
        .withColumn("rule_digest", sha2("rule", 256))
        .withColumn("hash_prefix", _hash_prefix("rule_digest"))
    )


def _explode_distinct(values: list[Column]) -> Column:
    return explode(array_distinct(array(*values).cast("array<string>")))


def _hash_prefix(digest_col: str) -> Column:
    return conv(substring(digest_col, 1, 8), 16, 10).cast("long")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
