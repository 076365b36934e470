"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bits each.

Each count is quantised to a level (its bit length), and the key is inserted once per level up to
that one. A lookup probes successive levels until the first miss, so a level may be overestimated
but never underestimated. See Talbot and Osborne, "Smoothed Bloom filter language models" (2007).

The filter is a table of shards, each covering a key range and sized for its entries, so it grows
with the data at a constant error rate. Keys are shuffled by band, a group of a few consecutive
shards: one row per text slice and shard would make the row count quadratic in the corpus size.
No task builds or loads more than one band at a time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, zeroifnull

from carelake.llm.arrays import (
    scale_to_range,
    to_binary_array,
    group_by_shard,
    mix64,
    from_binary_array,
    lengths_to_offsets,
    ragged_indices,
)
from carelake.llm.batches import map_slices
from carelake.operators.rows import union_all
from carelake.session import materialize

KEYS_PER_SHARD = 2**18

# All bits of an entry are set within one 64-bit word, so a probe needs a single memory read.
_NUM_HASHES = 5
_MAX_LEVEL = 64

# Target number of bands. Band width is capped so that a task can count a band's keys in memory.
_BANDS = 256
_MAX_SHARDS_PER_BAND = 16

_KEYS_PER_PROBE = 2**16


def dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range for each quantisation level."""
    return np.append(0, 1.5 * 2.0 ** np.arange(_MAX_LEVEL) - 0.5)[levels]


def group_by_band(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by band, returning the band ids and their offsets into `keys`."""
    return _find_band_runs(scale_to_range(keys, n_shards) // _band_width(n_shards))


@dataclass(frozen=True)
class BloomShards:
    """In-memory shards, stored as concatenated 64-bit `words` with per-shard `offsets`."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: Mapping[int, bytes], n_shards: int) -> BloomShards:
        """Build a filter from a mapping of shard id to bits. Missing shards are empty."""
        sizes = np.zeros(n_shards, np.int64)
        sizes[list(shards)] = [len(bits) // 8 for bits in shards.values()]
        words = b"".join(shards[shard] for shard in sorted(shards))
        return cls(np.frombuffer(words, np.uint64), lengths_to_offsets(sizes))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key, or 0 if it is not found in the filter."""
        shards = scale_to_range(keys, len(self.offsets) - 1)
        starts = self.offsets[shards]
        sizes = self.offsets[shards + 1] - starts
        levels = np.zeros(len(keys), np.uint8)
        present = np.flatnonzero(sizes)
        for level in range(_MAX_LEVEL):
            word_idx, mask = _place(keys[present], np.uint64(level), sizes[present])
            present = present[(self.words[starts[present] + word_idx] & mask) == mask]
            if not len(present):
                break
            levels[present] += 1
        return levels


@dataclass(frozen=True)
class BloomCounts:
    """A materialized table with one row per `shard`, holding its `bits` and `size` in words."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        n_shards: int,
        bits_per_entry: int,
    ) -> BloomCounts:
        """Count the keys of all texts exactly and build a filter from the quantised counts.

        Each text slice is pre-aggregated into one packed row of distinct keys and counts per band.
        """

        def count_slice(batch: pa.RecordBatch) -> dict:
            keys, counts = np.unique(extract_keys(batch["text"]), return_counts=True)
            bands, offsets = group_by_band(keys, n_shards)
            return {
                "band": bands,
                "keys": to_binary_array(keys, offsets),
                "counts": to_binary_array(counts.astype(np.uint32), offsets),
            }

        def build_shards(
            _band: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            keys, counts = _sum_counts_by_key(batches)
            shards, offsets = group_by_shard(keys, n_shards)
            for shard, (start, stop) in zip(
                shards.tolist(), itertools.pairwise(offsets)
            ):
                words = _build_bloom_bits(
                    keys[start:stop], counts[start:stop], bits_per_entry
                )
                row = {"shard": shard, "size": len(words), "bits": words.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

        texts = docs.select("text")
        partial_counts = map_slices(
            texts, count_slice, "band long, keys binary, counts binary"
        )
        shards = partial_counts.groupBy("band").applyInArrow(
            build_shards, "shard long, size long, bits binary"
        )
        return cls(materialize(shards), n_shards)

    def size_bytes(self) -> int:
        """Return the memory required by `load`, in bytes."""
        return 8 * (
            self.shards.agg(zeroifnull(F.sum("size"))).first()[0] + self.n_shards
        )

    def load(self) -> BloomShards:
        """Collect the whole filter to the driver. Check `size_bytes` first."""
        sizes = np.zeros(self.n_shards, np.int64)
        for shard, size in self.shards.select("shard", "size").collect():
            sizes[shard] = size
        offsets = lengths_to_offsets(sizes)
        words = np.empty(offsets[-1], np.uint64)
        for shard, bits in self.shards.select("shard", "bits").toLocalIterator():
            words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint64)
        return BloomShards(words, offsets)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up `levels` for rows of `block`, `band` and packed `keys`.

        Requests are co-partitioned with the shards by band. Keys from many rows are probed in one
        batch, so the cost depends on the number of keys rather than the number of rows.
        """
        n_shards = self.n_shards

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_band, shard_bits = None, {}
            for band, rows in _split_batches_by_band(batches):
                if band != current_band:
                    current_band, shard_bits = band, {}
                shard_rows = rows.filter(rows["bits"].is_valid())
                shard_bits.update(
                    zip(shard_rows["shard"].to_pylist(), shard_rows["bits"].to_pylist())
                )
                if len(request_rows := rows[len(shard_rows) :]):
                    keys, offsets = from_binary_array(request_rows["keys"], np.uint64)
                    chunks = np.array_split(keys, len(keys) // _KEYS_PER_PROBE + 1)
                    levels = np.concatenate(
                        list(map(BloomShards.of(shard_bits, n_shards).levels, chunks))
                    )
                    packed = to_binary_array(levels, offsets)
                    yield request_rows.select(["block", "band"]).append_column(
                        "levels", packed
                    )

        shard_band = floor(col("shard") / _band_width(n_shards)).alias("band")
        return (
            union_all([requests, self.shards.select(shard_band, "shard", "bits")])
            .repartition("band")
            .sortWithinPartitions("band", asc_nulls_first("block"))
            .mapInArrow(probe_partition, "block long, band long, levels binary")
        )


def _band_width(n_shards: int) -> int:
    return min(math.ceil(n_shards / _BANDS), _MAX_SHARDS_PER_BAND)


def _find_band_runs(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(bands, prepend=-1))
    return bands[starts], np.append(starts, len(bands))


def _split_batches_by_band(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        bands, offsets = _find_band_runs(batch["band"].to_numpy())
        for band, (start, stop) in zip(
            bands.tolist(), itertools.pairwise(offsets.tolist())
        ):
            yield band, batch[start:stop]


def _place(
    keys: np.ndarray, levels: np.ndarray, n_words
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each (key, level) entry to a word index and bit mask in a shard of `n_words` words."""
    hashes = mix64(keys + levels)
    mask = np.zeros_like(hashes)
    for hash_idx in range(_NUM_HASHES):
        mask |= np.uint64(1) << ((hashes >> 6 * hash_idx) & 63)
    return scale_to_range(hashes, n_words), mask


def _sum_counts_by_key(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        keys = np.append(keys, from_binary_array(batch["keys"], np.uint64)[0])
        counts = np.append(counts, from_binary_array(batch["counts"], np.uint32)[0])
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return keys, counts


def _build_bloom_bits(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    _, bit_lengths = np.frexp(counts)
    key_idx, levels = ragged_indices(bit_lengths)
    words = np.zeros(math.ceil(len(key_idx) * bits_per_entry / 64), np.uint64)
    np.bitwise_or.at(words, *_place(keys[key_idx], levels.view(np.uint64), len(words)))
    return words
