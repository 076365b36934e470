"""Each text's weighted shingle overlap with other classes, which bounds its similarity to them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from carelake.llm.arrays import to_binary_array, group_by_shard, from_binary_array
from carelake.llm.dart_minhash import WeightedSets

# Sentinel for a shingle found in multiple classes. Class hashes are odd, so 0 cannot collide.
_MULTIPLE_OWNERS = 0


def compute_cross_class_overlap(
    texts: DataFrame, shingle_size: int, n_blocks: int
) -> DataFrame:
    """Return, for each `node`, the `share` of its `text`'s weight also found in another `class`.

    Texts are hash-partitioned into blocks, and shingles into the same number of shards. A block
    sends each shard one packed row of its distinct shingles and their owning classes, and receives
    a mask of those found in multiple classes. A shingle common to all texts is therefore shuffled
    once per block instead of once per text.
    """

    def extract_strips(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return WeightedSets.of_shingles(
            block["text"].combine_chunks(), shingle_size
        ).strips()[:2]

    def aggregate_block(block: pa.Table) -> pa.Table:
        row_indices, strips = extract_strips(block)
        strips, owners, _ = _find_unique_owners(
            strips, block["holder"].to_numpy()[row_indices]
        )
        shards, offsets = group_by_shard(strips, n_blocks)
        packed = {
            "strips": to_binary_array(strips, offsets),
            "holders": to_binary_array(owners, offsets),
        }
        block_ids = pa.repeat(block["block"][0], len(shards))
        return pa.table({"block": block_ids, "shard": shards} | packed)

    def flag_shared(partials: pa.Table) -> pa.Table:
        strips, offsets = from_binary_array(partials["strips"], np.uint64)
        _, owners, inverse = _find_unique_owners(
            strips, from_binary_array(partials["holders"], np.int64)[0]
        )
        is_shared = to_binary_array(owners[inverse] == _MULTIPLE_OWNERS, offsets)
        return partials.select(["block", "shard"]).append_column("is_shared", is_shared)

    def compute_overlap(block: pa.Table, shared_masks: pa.Table) -> pa.Table:
        row_indices, strips = extract_strips(block)
        _, inverse = np.unique(strips, return_inverse=True)
        is_shared, _ = from_binary_array(
            shared_masks.sort_by("shard")["is_shared"], bool
        )
        overlap = np.bincount(row_indices, is_shared[inverse]) / np.bincount(
            row_indices
        )
        return pa.table({"node": block["node"], "share": overlap})

    block_id = pmod(xxhash64("node"), lit(n_blocks)).alias("block")
    class_hash = xxhash64("class").bitwiseOR(1).alias("holder")
    non_blank_texts = texts.filter(col("text").rlike(r"\S"))
    blocks = non_blank_texts.select(block_id, "node", class_hash, "text").groupBy(
        "block"
    )
    partials = blocks.applyInArrow(
        aggregate_block, "block long, shard long, strips binary, holders binary"
    )
    shared_masks = partials.groupBy("shard").applyInArrow(
        flag_shared, "block long, shard long, is_shared binary"
    )
    schema = texts.select("node", lit(0.0).alias("share")).schema.toNullable()
    return blocks.cogroup(shared_masks.groupBy("block")).applyInArrow(
        compute_overlap, schema
    )


def _find_unique_owners(
    strips: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct strips, each one's owner or `_MULTIPLE_OWNERS`, and inverse indices."""
    distinct, first_idx, inverse = np.unique(
        strips, return_index=True, return_inverse=True
    )
    unique_owners = owners[first_idx]
    unique_owners[inverse[owners != unique_owners[inverse]]] = _MULTIPLE_OWNERS
    return distinct, unique_owners, inverse
