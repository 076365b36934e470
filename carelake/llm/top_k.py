"""Exact top-k inner product search, using cover trees over blocks of queries and data."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from carelake.llm.arrays import ragged_indices
from carelake.llm.batches import add_library_to_worker_path
from carelake.llm.cover_tree import CoverTree, dual_tree_search


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    block_rows: int = 8192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` in `data`.

    Both inputs have an integer `vec_id` and an `embedding`. The score is the inner product, which
    is exact for integer components while it stays below 2^53. Ties go to the smaller id. A query
    never matches its own id, and returns all other rows if there are fewer than `k`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows count once.

    Both sides are hash-partitioned by id into blocks of about `block_rows`, so identical vectors do
    not cause skew. Each task searches one pair of blocks and emits at most `k` rows per query.
    """
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    n_query_blocks, n_data_blocks = (
        df.count() // block_rows + 1 for df in (queries, data)
    )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(data_block)):
            empty_ids = np.empty(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
            )
        lengths = [
            pc.list_value_length(block["embedding"])
            for block in (query_block, data_block)
        ]
        dim = max(pc.max(length).as_py() for length in lengths)
        (query_ids, query_points), (data_ids, data_points) = _block_to_matrix(
            query_block, dim
        ), _block_to_matrix(data_block, dim)
        trees = CoverTree(query_points, leaf_size), CoverTree(data_points, leaf_size)
        matches = dual_tree_search(*trees, k, query_ids, data_ids)
        query_ids = query_ids[matches.query_rows]
        data_ids = data_ids[matches.data_rows]
        return pa.table(
            {"query_id": query_ids, "vec_id": data_ids, "score": matches.scores}
        )

    add_library_to_worker_path(data.sparkSession)
    replicated_queries = _replicate_across_blocks(
        queries, "query_block", n_query_blocks, "data_block", n_data_blocks
    )
    replicated_data = _replicate_across_blocks(
        data, "data_block", n_data_blocks, "query_block", n_query_blocks
    )
    group_keys = ["query_block", "data_block"]
    block_pairs = replicated_queries.groupBy(*group_keys).cogroup(
        replicated_data.groupBy(*group_keys)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        block_pairs.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score double"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed.filter(col("vec_id").isNotNull() & is_finite)


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by id hash and replicate it for each block of the other side."""
    return vectors.select(
        pmod(xxhash64("vec_id"), lit(n_blocks)).alias(block_col),
        explode(sequence(lit(0).cast("long"), lit(n_other_blocks - 1))).alias(
            other_block_col
        ),
        "*",
    )


def _block_to_matrix(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted ids and zero-padded vector matrix, with duplicate rows removed."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = block["embedding"].combine_chunks()
    points = np.zeros((len(ids), dim))
    points[ragged_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    is_distinct = np.append(
        True, (ids[1:] != ids[:-1]) | (points[1:] != points[:-1]).any(axis=1)
    )
    return ids[is_distinct], points[is_distinct]
