"""Near-duplicate detection by min-max hashing, verified by exact Jaccard similarity of shingle sets.

Candidate pairs are never materialized. Documents are compared in bounded-size tiles, where a matrix
product gives all pairwise intersection sizes and only edges spanning each component are emitted.

1. Documents with identical shingle sets are reduced to one representative.
2. Each document is assigned to the neighbourhood of its hub, the most central document it shares a
   bucket with, and is compared with that hub in one tile. The cost is linear in the group size.
3. Buckets that still contain multiple components are searched exhaustively. Members of a
   neighbourhood's largest component need not be compared with each other, and documents that
   provably cannot reach the threshold with any other component are pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from topicweave.llm.frames import (
    select_id_and_text,
    materialize_for_join,
    map_text_batches,
    exclude_documents,
)
from topicweave.llm.minmax_hashing import (
    required_permutations,
    build_shingle_sets,
    sketch_texts,
)
from topicweave.llm.words import RaggedArray
from topicweave.operators.callbacks import Columns
from topicweave.operators.components import connected_components
from topicweave.operators.joins import null_safe_semi_join, lookup_join
from topicweave.session import get_shuffle_parallelism
from topicweave.storage.versions import materialize

_CHUNK_SHINGLES = 1 << 19
_PRODUCT_COLUMNS = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    chunk_rows: int = 100,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` has
    one shingle. Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `percent` / 100. `component_id` is the smallest `doc_id` in the connected component, and that
    document is kept. LSH misses a pair exactly at the threshold with probability `miss_rate`; there
    are no false positives. `chunk_rows` controls the tile size.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept and have a null component. Rows that share an id count as one document. Other columns are
    ignored, and the table may be empty.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "need shingle_words >= 1, 0 < percent <= 100 and 0 < miss_rate < 1"
        )
    texts = select_id_and_text(docs)
    num_permutations = required_permutations(percent / 100, miss_rate)
    sketches = materialize(
        sketch_texts(texts, shingle_words, num_permutations), "min-max-sketches"
    )

    valid_sketches = _with_representative_id(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    entries = materialize(
        _find_candidate_buckets(valid_sketches.filter("doc_id = first_id")),
        "shared-buckets",
    )
    candidate_ids = materialize_for_join(
        entries.select("doc_id").distinct(), "candidate-ids"
    )
    candidate_texts = materialize(
        texts.join(candidate_ids, "doc_id").distinct(), "candidate-texts"
    )
    comparator = _TiledComparator(candidate_texts, shingle_words, percent, chunk_rows)

    identical_set_edges = valid_sketches.filter("doc_id > first_id").select(
        "doc_id", "first_id"
    )
    roots = connected_components(
        comparator.likely_links(entries).union(identical_set_edges)
    )
    remaining_edges = materialize(
        comparator.remaining_links(_with_component_id(entries, roots)), "last-links"
    )
    if not remaining_edges.isEmpty():
        roots = connected_components(roots.union(remaining_edges))

    assignments = _with_component_id(sketches.select("doc_id", "n_shingles"), roots)
    return assignments.withColumn("kept", equal_null("doc_id", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, **options).filter("NOT kept")
    )


def _with_representative_id(sketches: DataFrame) -> DataFrame:
    min_ids = _aggregate_multi_value_keys(
        sketches, "set_hash", "doc_id", F.min("doc_id").alias("first_id")
    )
    joined = lookup_join(
        sketches, materialize_for_join(min_ids, "equal-sets"), ["set_hash"]
    )
    return joined.withColumn("first_id", coalesce("first_id", "doc_id"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain multiple documents.

    A document's `centrality` is the total size of these buckets, so an original tends to rank above
    its modified copies.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = _aggregate_multi_value_keys(
        entries, "bucket", "doc_id", count("*").alias("centrality")
    )
    members = entries.join(materialize_for_join(bucket_sizes, "bucket-sizes"), "bucket")
    return members.withColumn(
        "centrality", F.sum("centrality").over(Window.partitionBy("doc_id"))
    )


def _aggregate_multi_value_keys(
    df: DataFrame, key_col: str, value_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key_col`, keeping only keys with multiple distinct values of `value_col`."""
    has_multiple_values = (F.min(value_col) < F.max(value_col)).alias("several")
    return (
        df.groupBy(key_col)
        .agg(has_multiple_values, *aggregates)
        .filter("several")
        .drop("several")
    )


def _most_central(id_col: str) -> Column:
    return F.max(struct("centrality", id_col))[id_col].alias("hub")


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots, {"doc_id": "node"})
    return joined.select(*df.columns, coalesce("root", "doc_id").alias("component_id"))


@dataclass(frozen=True)
class _TiledComparator:
    """Compares the candidate `texts` within neighbourhoods, each keyed by its `hub`."""

    texts: DataFrame
    shingle_words: int
    percent: int
    chunk_rows: int

    def likely_links(self, entries: DataFrame) -> DataFrame:
        """Find edges within each neighbourhood chunk, replicating the hub to all of its chunks."""
        hubs = entries.groupBy("bucket").agg(
            _most_central("doc_id"), F.max("centrality").alias("centrality")
        )
        members = (
            lookup_join(entries.drop("centrality"), hubs, ["bucket"])
            .groupBy("doc_id")
            .agg(_most_central("hub"), F.max("n_shingles").alias("n_shingles"))
        )
        members = materialize(members.filter("doc_id <> hub"), "hub-members")
        chunk_counts = materialize_for_join(
            members.groupBy("hub").agg(self._chunk_count().alias("chunks")), "hubs"
        )
        tiled = members.join(chunk_counts, "hub").select(
            "hub", "doc_id", _chunk_id("chunks").alias("tile")
        )
        tiled = tiled.union(
            chunk_counts.selectExpr("hub", "hub", "explode(sequence(0, chunks - 1))")
        )
        return self._link(tiled.withColumn("component_id", col("doc_id")))

    def remaining_links(self, entries: DataFrame) -> DataFrame:
        """Find edges connecting the components of all similar documents that share a bucket.

        A neighbourhood's largest component is split into major chunks, and the rest into minor ones.
        One tile is created for each pair of chunks that includes a minor chunk.
        """
        mixed_buckets = _aggregate_multi_value_keys(
            entries, "bucket", "component_id", _most_central("component_id")
        )
        members = (
            entries.join(materialize_for_join(mixed_buckets, "mixed"), "bucket")
            .drop("bucket")
            .distinct()
        )
        members = self._with_chunk_counts(members)
        multi_chunk_members = members.filter("minor_chunks > 1")
        if not multi_chunk_members.isEmpty():
            pruned = self._with_chunk_counts(self._without_loners(multi_chunk_members))
            members = members.filter("minor_chunks = 1").unionByName(pruned)

        is_major = col("is_major")
        num_minor = col("minor_chunks")
        chunk_id = when(is_major, num_minor + _chunk_id("major_chunks")).otherwise(
            _chunk_id("minor_chunks")
        )
        num_paired_chunks = when(is_major, num_minor).otherwise(
            num_minor + col("major_chunks")
        )
        return self._link(
            members.withColumn("own", chunk_id)
            .withColumn("other", explode(sequence(lit(0), num_paired_chunks - 1)))
            .filter("own <> other")
            .withColumn(
                "tile", greatest("own", "other") * num_minor + least("own", "other")
            )
        )

    def _chunk_count(self, condition: Column | None = None) -> Column:
        """Return an aggregate for the number of chunks needed, optionally filtering rows by `condition`."""
        sizes = (
            col("n_shingles")
            if condition is None
            else when(condition, col("n_shingles"))
        )
        return ceil(
            greatest(count(sizes) / self.chunk_rows, F.sum(sizes) / _CHUNK_SHINGLES)
        )

    def _with_chunk_counts(self, members: DataFrame) -> DataFrame:
        """Add chunk counts, flag each hub's largest component and drop single-component neighbourhoods."""
        members = members.select("hub", "doc_id", "component_id", "n_shingles")
        members = materialize(members, "neighbourhoods")
        components_by_hub = (
            members.groupBy("hub", "component_id").count().groupBy("hub")
        )
        major_ids = components_by_hub.agg(
            expr("max(struct(count, component_id)).component_id AS major")
        )
        is_major = col("component_id") == col("major")
        chunk_counts = (
            members.join(materialize_for_join(major_ids, "major-components"), "hub")
            .groupBy("hub", "major")
            .agg(
                self._chunk_count(is_major).alias("major_chunks"),
                self._chunk_count(~is_major).alias("minor_chunks"),
            )
            .filter("minor_chunks > 0")
        )
        joined = members.join(materialize_for_join(chunk_counts, "chunk-counts"), "hub")
        return joined.withColumn("is_major", is_major)

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match another component, such as those sharing only boilerplate.

        Only shingles found in multiple components can contribute to an intersection. A member's
        overlap is bounded using the highest count of such shingles per set size in its neighbourhood.
        """
        shingle_words = self.shingle_words

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            sets = build_shingle_sets(batch["text"], shingle_words)
            row_indices = sets.owners()
            ids = {
                name: batch[name].take(row_indices)
                for name in ("doc_id", "component_id")
            }
            return ids | {
                "n_shingles": sets.sizes()[row_indices],
                "shingle": sets.values.view(np.int64),
            }

        texts = self.texts.join(
            members.select("doc_id", "component_id").distinct(), "doc_id"
        )
        schema = "doc_id BIGINT, component_id BIGINT, n_shingles BIGINT, shingle BIGINT"
        shingles = map_text_batches(texts, explode_shingles, schema)
        shared_shingles = _aggregate_multi_value_keys(
            shingles, "shingle", "component_id"
        )
        occurrences = null_safe_semi_join(
            shingles, materialize_for_join(shared_shingles, "spread-shingles")
        )
        doc_keys = ["doc_id", "n_shingles"]
        shared_counts = occurrences.groupBy(*doc_keys).agg(count("*").alias("n_shared"))
        member_stats = materialize(
            members.join(shared_counts, doc_keys), "shared-counts"
        )

        max_shared = member_stats.groupBy("hub", "n_shingles").agg(
            F.max("n_shared").alias("n_shared")
        )
        overlap_bounds = collect_list(struct("n_shingles", "n_shared")).alias(
            "partners"
        )
        return lookup_join(
            member_stats, max_shared.groupBy("hub").agg(overlap_bounds), ["hub"]
        ).filter(
            f"""exists(partners, other -> {100 + self.percent} * least(n_shared, other.n_shared)
                >= {self.percent} * (n_shingles + other.n_shingles))"""
        )

    def _link(self, members: DataFrame) -> DataFrame:
        """Return edges connecting the components of all similar documents in each tile."""
        shingle_words = self.shingle_words
        percent = self.percent

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("component_id")
            sets = build_shingle_sets(tile["text"].combine_chunks(), shingle_words)
            nodes = tile["component_id"].to_numpy()
            roots = nodes[
                _find_component_roots(_jaccard_adjacency_matrix(sets, percent))
            ]
            return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

        # Assign each neighbourhood's tiles to partitions round-robin; hash partitioning would cause skew.
        num_partitions = get_shuffle_parallelism(members.sparkSession)
        partition_id = expr(
            f"int((pmod(xxhash64(hub), {num_partitions}) + tile) % {num_partitions}) AS task"
        )
        return (
            members.select(partition_id, "hub", "tile", "doc_id", "component_id")
            .join(self.texts, "doc_id")
            .repartitionById(num_partitions, "task")
            .groupBy("task", "hub", "tile")
            .applyInArrow(find_tile_edges, "node BIGINT, root BIGINT")
        )


def _chunk_id(chunk_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), chunk_count_col)


def _jaccard_adjacency_matrix(sets: RaggedArray, percent: int) -> np.ndarray:
    """Return a boolean matrix marking set pairs with Jaccard similarity of at least `percent` / 100."""
    _, columns, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[columns]
    rows = sets.owners()[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
    sizes = sets.sizes()
    num_columns = np.count_nonzero(doc_freqs > 1)

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, num_columns, _PRODUCT_COLUMNS):
        block = np.zeros(
            (len(sizes), min(num_columns - start, _PRODUCT_COLUMNS)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _PRODUCT_COLUMNS)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in the connected component of each row of an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = roots[np.where(adjacency, roots, len(adjacency)).min(axis=1)]
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots
