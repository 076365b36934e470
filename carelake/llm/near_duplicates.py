"""Cluster near-duplicate documents using DartMinHash LSH and exact similarity verification.

1. Exact duplicates are collapsed to one representative each.
2. Representatives whose signatures match on a band share an LSH bucket.
3. Small buckets are compared pairwise. In a large bucket, each text is compared with the bucket's
   most central text, which resolves a large group of near duplicates in linear time.
4. If a large bucket still spans several clusters, an upper bound on overlap prunes the texts that
   cannot connect them, and the remaining texts are compared across clusters.

Comparisons run in tiles of bounded size, each emitting only enough edges to connect its similar
texts. No bucket is capped or skipped, and candidate pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from carelake.llm.arrays import to_list_array, lengths_to_offsets
from carelake.llm.batches import map_column
from carelake.llm.dart_minhash import WeightedSets
from carelake.llm.shared_weight import compute_cross_class_overlap
from carelake.operators.graphs import connected_components
from carelake.operators.joins import lookup_join, semi_join
from carelake.session import materialize

# Broadcast up to this many nodes when filtering documents, to avoid shuffling the text column.
_MAX_BROADCAST_NODES = 500_000

# Minimum size assigned to a text, which bounds the number of texts per tile.
_MIN_TEXT_BYTES = 2048

# Maximum factor by which the chunk size may be reduced.
_MAX_SPLIT_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the weighted Jaccard similarity of their shingles is at least `threshold`.

    With the default bands, the LSH false negative rate is 1 in 20,000 at similarity 0.8 and 1 in
    two million at 0.85. `crowded_above` and `chunk_bytes` only control how work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    crowded_above: int = 64
    chunk_bytes: int = 2**20


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component.

    Identical texts, including empty ones, always share a cluster, and texts are never truncated.
    A null text matches nothing. Rows with a null id are excluded from matching and get a null
    `class_id`. Rows that share an id are each clustered by their own text. Duplicate rows are
    compared once and returned once per occurrence.
    """
    clusters = _assign_clusters(docs, config)
    return clusters.select("node.doc_id", col("class.doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster, the one with the minimum id, plus all rows with a null id."""
    is_duplicate = (col("class") != col("node")).alias("is_copy")
    clusters = _assign_clusters(docs, config).filter(isnotnull("node.doc_id"))
    node_counts = clusters.groupBy("node", is_duplicate).count()
    duplicates = materialize(node_counts.filter(col("is_copy") | (col("count") > 1)))
    unique = _pick(docs, duplicates, "left_anti")
    repeated = duplicates.filter(~col("is_copy"))
    if repeated.isEmpty():
        return unique
    rows = _pick(docs, repeated, "left_semi").select(_node(), struct("*").alias("row"))
    deduplicated = rows.groupBy("node").agg(min_by("row", to_json("row")).alias("row"))
    return unique.union(deduplicated.select("row.*"))


def _node() -> Column:
    """Build the node key from id and text hash, so different texts sharing an id stay distinct."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("node")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `node` and `class`, the minimum node in its connected component."""
    digest = when(isnotnull("doc_id"), unhex(sha2("text", 256))).alias("digest")
    hashed = materialize(
        docs.select(_node(), digest, _lsh_buckets(config).alias("buckets"))
    )
    min_node = F.min("node").alias("node")
    by_digest = hashed.filter(isnotnull("digest")).groupBy("digest")
    candidates = _suspects(
        docs, by_digest.agg(min_node, first("buckets").alias("buckets"))
    )

    components = connected_components(_find_edges_around_leaders(candidates, config))
    cross_edges = _find_cross_cluster_edges(candidates, components, config)
    if not cross_edges.isEmpty():
        known_edges = components.withColumnRenamed("component", "other")
        components = connected_components(known_edges.unionByName(cross_edges))

    rows = hashed.select(col("node").alias("own"), "digest")
    clusters = lookup_join(
        lookup_join(rows, by_digest.agg(min_node), "digest"), components, "node"
    )
    return clusters.select("own", coalesce("component", "node", "own")).toDF(
        "node", "class"
    )


def _pick(docs: DataFrame, materialized_nodes: DataFrame, how: str) -> DataFrame:
    nodes = materialized_nodes.select("node")
    nodes = broadcast(nodes) if nodes.count() <= _MAX_BROADCAST_NODES else nodes
    return docs.join(nodes, _node() == nodes["node"], how)


def _lsh_buckets(config: SimilarityConfig) -> Column:
    """Hash each band of the text's signature. A text without words yields an empty array."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        sets = WeightedSets.of_shingles(texts, config.shingle_words)
        has_words = np.diff(sets.offsets) > 0
        signatures = sets.signatures(config.bands * config.band_rows)[has_words]
        hashes = signatures.reshape(-1, config.band_rows).sum(axis=1)
        return to_list_array(
            hashes.view(np.int64), lengths_to_offsets(has_words * config.bands)
        )

    return map_column("text", hash_bands, "array<long>")


def _suspects(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return each `node` with an LSH collision, with its shared `buckets`, `text` and `size`."""
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    nodes = materialize(
        lookup_join(entries, shared_buckets, "bucket", "inner")
        .groupBy("node")
        .agg(collect_list(struct("bucket", "count")).alias("buckets"))
    )
    texts = _pick(docs.select("doc_id", "text"), nodes, "left_semi").select(
        _node(), "text"
    )
    candidates = texts.dropDuplicates(["node"]).join(nodes, "node")
    size = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("size")
    return materialize(candidates.select("node", "buckets", size, "text"))


def _find_edges_around_leaders(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing small buckets pairwise and large buckets against their leader.

    A bucket's leader is its text with the largest total bucket size, the most likely original.
    """
    centrality = aggregate("buckets.count", lit(0).cast("long"), lambda acc, x: acc + x)
    entries = candidates.select(
        "node", "size", centrality.alias("centrality"), inline("buckets")
    )
    leader = min_by("node", struct(-col("centrality"), "node")).alias("leader")
    is_large_bucket = col("count") > config.crowded_above
    members = lookup_join(
        entries, entries.groupBy("bucket").agg(leader), "bucket"
    ).select(
        xxhash64("leader", is_large_bucket).alias("group"),
        "node",
        "size",
        (~is_large_bucket | (col("node") == col("leader"))).alias("meets_all"),
    )
    return _link_similar_texts(members.distinct(), ["meets_all"], candidates, config)


def _find_cross_cluster_edges(
    candidates: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges within large buckets that connect the clusters found so far.

    Two texts with similarity t overlap in at least a fraction t of each one's weight, and
    2t / (1 + t) of the smaller weight. These bounds prune texts that only quote the same passage.
    """
    clustered = lookup_join(candidates, components, "node")
    clustered = clustered.withColumn("class", coalesce("component", "node"))
    entries = clustered.select("node", "class", "size", inline("buckets"))
    large_buckets = entries.filter(col("count") > config.crowded_above)
    spans = large_buckets.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("several")
    )
    pending = materialize(
        lookup_join(large_buckets, spans.filter("several"), "bucket", "left_semi")
    )
    (total_bytes,) = (
        pending.select("node", "size").distinct().agg(F.sum("size")).first()
    )
    if total_bytes is None:
        return pending.select("node", col("class").alias("other"))

    min_overlap = config.threshold - 1e-9
    n_blocks = total_bytes // config.chunk_bytes + 1
    texts = semi_join(clustered, pending, "node")
    overlaps = compute_cross_class_overlap(texts, config.shingle_words, n_blocks)
    eligible = materialize(
        pending.join(overlaps.filter(col("share") >= min_overlap), "node")
    )
    largest = max_by("class", struct("count", "class")).alias("largest")
    by_bucket = eligible.groupBy("bucket", "class").count().groupBy("bucket")
    unresolved = by_bucket.agg(largest, count("*").alias("classes")).filter(
        col("classes") > 1
    )
    members = lookup_join(eligible, unresolved, "bucket", "inner").select(
        xxhash64("largest").alias("group"),
        "node",
        "size",
        (col("class") != col("largest")).alias("is_outsider"),
        (col("share") >= 2 * min_overlap / (1 + min_overlap)).alias("may_be_lighter"),
    )
    cover_cols = ["is_outsider", "may_be_lighter"]
    return materialize(
        _link_similar_texts(members.distinct(), cover_cols, candidates, config)
    )


def _link_similar_texts(
    members: DataFrame,
    cover_cols: list[str],
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return (`node`, `other`) edges that connect the similar texts in each `group`.

    Each column in `cover_cols` flags a vertex cover: at least one text of every candidate pair.
    A group's smallest cover fills its first chunks, and only those chunks are compared with all
    others. A small cover is cheap to replicate, so the remaining texts then use smaller chunks.
    """
    members = materialize(members)
    max_bytes = lit(config.chunk_bytes)
    size = least("size", max_bytes)
    cover_sizes = array(
        *[F.sum(when(col(name), size).otherwise(0)) for name in cover_cols]
    )
    cover_bytes = array_min(cover_sizes)
    split_bytes = least(
        greatest(cover_bytes * _MAX_SPLIT_FACTOR, max_bytes / _MAX_SPLIT_FACTOR),
        max_bytes,
    )
    layouts = members.groupBy("group").agg(
        (array_position(cover_sizes, cover_bytes) - 1).alias("cover"),
        ceil(cover_bytes / max_bytes).alias("firsts"),
        ceil((F.sum(size) - cover_bytes) / split_bytes).alias("others"),
    )
    n_cover = col("firsts")
    n_other = col("others")
    chunk = col("chunk")
    in_cover = array(*cover_cols)[col("cover")]
    key = xxhash64("node")
    chunk_id = when(in_cover, pmod(key, n_cover)).otherwise(
        n_cover + pmod(key, n_other)
    )
    partners = sequence(
        lit(0), when(in_cover, n_cover + n_other).otherwise(n_cover) - 1
    )
    tile = xxhash64("group", least(chunk, "partner"), greatest(chunk, "partner"))
    tiles = (
        lookup_join(members, layouts.filter(n_cover > 0), "group", "inner")
        .select("*", chunk_id.alias("chunk"), explode(partners).alias("partner"))
        # A tile compares all its texts, so only single-chunk groups pair a chunk with itself.
        .filter((chunk != col("partner")) | (n_cover + n_other == 1))
        .select("node", tile.alias("tile"))
    )

    def find_tile_edges(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("node")
        sets = WeightedSets.of_shingles(
            texts["text"].combine_chunks(), config.shingle_words
        )
        roots = _label_connected_components(sets.similarities() >= config.threshold)
        edges = pa.table({"node": texts["node"], "other": texts["node"].take(roots)})
        return edges.filter(roots != np.arange(len(roots)))

    tile_texts = tiles.join(candidates.select("node", "text"), "node")
    schema = tiles.select("node", col("node").alias("other")).schema
    return tile_texts.groupBy("tile").applyInArrow(find_tile_edges, schema)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        if (new_roots == roots).all():
            return roots
        roots = new_roots
