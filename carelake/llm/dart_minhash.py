"""Weighted shingle sets, DartMinHash signatures and exact weighted Jaccard similarity.

Each element's hash seeds random points ("darts") at unit density in a weight-by-rank plane. A dart
hits a set if it falls below the set's weight for that element. Each dart maps to one signature
slot, which keeps the hit with the lowest rank. Two sets then agree on a slot with a probability
equal to their weighted Jaccard similarity. Only about k log k darts are needed for k slots,
whereas standard MinHash hashes every element k times. See Christiani, "DartMinHash: Fast Sketching
for Weighted Sets" (2020).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    scale_to_range,
    hash_texts,
    mix64,
    lengths_to_offsets,
    row_sums,
    ragged_indices,
)

_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class WeightedSets:
    """Sets of distinct 64-bit `elements` with positive `weights`, flattened with `offsets`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, size: int) -> WeightedSets:
        """Build each text's set of lowercase `size`-word shingles, weighted by occurrence count.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        words = TokenizedTexts.words(texts)
        rows, _ = ragged_indices(words.lengths)
        padded = np.zeros(len(rows) + size * (len(texts) + 1), np.uint64)
        word_hashes = hash_texts(pc.utf8_lower(words.distinct))
        padded[np.arange(len(rows)) + size * rows] = word_hashes[words.codes]
        window_hashes = padded[:-size].copy()
        for step in range(1, size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[step : step - size]

        counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
        rows, positions = ragged_indices(counts)
        shingles = window_hashes[words.offsets[rows] + size * rows + positions]
        offsets = lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split weights into unit strips; return each one's set index, hash and covered fraction."""
        set_idx, _ = ragged_indices(np.diff(self.offsets))
        element_idx, positions = ragged_indices(np.ceil(self.weights).astype(np.int64))
        hashes = mix64(mix64(self.elements)[element_idx] + positions.view(np.uint64))
        return (
            set_idx[element_idx],
            hashes,
            np.minimum(self.weights[element_idx] - positions, 1),
        )

    def signatures(self, length: int) -> np.ndarray:
        """Compute a signature of `length` dart fingerprints per set; all zeros for an empty set."""
        set_idx, strip_hashes, coverage = self.strips()
        total_weights = row_sums(self.weights, self.offsets)
        max_ranks = length * (math.log(length) + 2) / total_weights[set_idx]
        min_ranks = np.full(len(self) * length, np.inf)
        fingerprints = np.zeros(len(min_ranks), np.uint64)
        while len(set_idx):
            for strip_idx, ranks, darts in _generate_darts(
                strip_hashes, coverage, max_ranks
            ):
                slots = set_idx[strip_idx] * length + scale_to_range(darts, length)
                np.minimum.at(min_ranks, slots, ranks)
                is_min_rank = min_ranks[slots] == ranks
                fingerprints[slots[is_min_rank]] = darts[is_min_rank]
            # About one set in eight still has an empty slot; retry those with twice the rank limit.
            needs_retry = np.isinf(min_ranks).reshape(-1, length).any(axis=1)[set_idx]
            set_idx = set_idx[needs_retry]
            strip_hashes = strip_hashes[needs_retry]
            coverage = coverage[needs_retry]
            max_ranks = 2 * max_ranks[needs_retry]
        return fingerprints.reshape(-1, length)

    def similarities(self) -> np.ndarray:
        """Compute the pairwise weighted Jaccard similarity matrix. Weights must be integers."""
        set_idx, strip_hashes, _ = self.strips()
        order = np.argsort(strip_hashes)
        _, set_counts = np.unique(strip_hashes[order], return_counts=True)
        rows = set_idx[order][np.repeat(set_counts > 1, set_counts)]
        columns, _ = ragged_indices(set_counts[set_counts > 1])

        intersections = np.zeros((len(self), len(self)))
        for start in range(0, np.count_nonzero(set_counts > 1), _COLUMNS_PER_CHUNK):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK])
            )
            incidence = np.zeros(
                (len(self), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersections += incidence @ incidence.T
        total_weights = row_sums(self.weights, self.offsets)
        np.fill_diagonal(intersections, total_weights)
        return intersections / np.maximum(
            total_weights[:, None] + total_weights - intersections, 1
        )


def _generate_darts(
    strip_hashes: np.ndarray, coverage: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the strip index, rank and fingerprint of every hit below its strip's rank limit.

    Strips are split into unit-rank cells, in which gaps between darts are exponentially distributed.
    """
    strip_idx, cell_idx = ragged_indices(np.ceil(max_ranks).astype(np.int64))
    states = strip_hashes[strip_idx] + cell_idx.view(np.uint64)
    ranks = cell_idx.astype(float)
    limits = np.minimum(cell_idx + 1, max_ranks[strip_idx])
    while len(strip_idx):
        states = mix64(states)
        ranks -= np.log(1 - (states >> 11).view(np.int64) * 2.0**-53)
        active = np.flatnonzero(ranks < limits)
        strip_idx = strip_idx[active]
        states = states[active]
        ranks = ranks[active]
        limits = limits[active]
        darts = mix64(~states)
        is_hit = darts.astype(np.uint32) < coverage[strip_idx] * 2**32
        yield strip_idx[is_hit], ranks[is_hit], darts[is_hit]
