"""Pack documents into training windows that each hold a target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin: in each cycle a queue is credited
with its share of a window, emits a whole number of tokens, and carries over the remainder. The
number of tokens served after any number of cycles has a closed form, so each partition computes its
initial deficits without waiting for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carelake.llm.arrays import to_binary_array, lengths_to_offsets, ragged_indices
from carelake.llm.batches import map_column, iter_text_slices
from carelake.llm.byte_bpe import broadcast_tokenizer
from carelake.session import materialize

# Target size and maximum count (in bits) of each queue's buckets, which tasks pack independently.
_TOKENS_PER_BUCKET = 2**14
_MAX_BUCKET_BITS = 20

# Larger slices have proportionally fewer distinct pre-tokens to run BPE merges on.
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class WeightedRoundRobin:
    """Schedules queues of length `tokens` by positive `weights`, at `cycle_tokens` per cycle.

    When a queue is exhausted, its share of each cycle is redistributed to the others.
    """

    tokens: np.ndarray
    weights: np.ndarray
    cycle_tokens: int

    def served(self, cycles: np.ndarray, queues: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens served from each queue before each cycle."""
        return self._spent(self._credit(cycles), queues)

    def cycle_of(self, positions: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the cycle that serves the token at each queue position."""
        cycles = np.zeros_like(positions)
        for bit in reversed(
            range(int(self.tokens.sum() // self.cycle_tokens + 1).bit_length())
        ):
            candidates = cycles + (1 << bit)
            cycles = np.where(
                self.served(candidates, queues) <= positions, candidates, cycles
            )
        return cycles

    def turn_start(self, cycles: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the global token offset at which each queue's turn starts in each cycle."""
        start_credit = self._credit(cycles)
        end_credit = self._credit(cycles + 1)
        return sum(
            self._spent(np.where(other < queues, end_credit, start_credit), other)
            for other in range(len(self.tokens))
        )

    def _spent(self, credit: np.ndarray, queues: np.ndarray | int) -> np.ndarray:
        return np.minimum(credit * self.weights[queues], self.tokens[queues]).astype(
            np.int64
        )

    def _credit(self, cycles: np.ndarray) -> np.ndarray:
        """Return the credit per unit weight before each cycle. It grows faster as queues empty."""
        exhausted_at = self.tokens / self.weights
        phases = np.unique([0, *exhausted_at])[:-1]
        served = np.minimum(phases[:, None] * self.weights, self.tokens).sum(axis=1)
        active_weight = np.where(exhausted_at > phases[:, None], self.weights, 0).sum(
            axis=1
        )
        capacity = cycles * self.cycle_tokens
        phase = np.searchsorted(served, capacity, "right") - 1
        return phases[phase] + (capacity - served[phase]) / active_weight[phase]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str, float] | None = None,
    windows_per_cycle: int = 1,
    max_queues: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into segments that fill windows.

    Each segment has a `doc_id` and `source`, a `start` and `length` within the document's
    `doc_tokens` tokens, a `sequence_id` and `offset` in that sequence, and `ids` encoded as
    little-endian uint32. Every token is in exactly one segment, and every sequence but the last is
    full.

    `weights` sets each source's target share of a window. Unlisted sources are weighted by their
    share of the corpus, and every queue gets at least one token per cycle. An upweighted source is
    exhausted early; no data is repeated or dropped. Sources that are neither listed nor among the
    `max_queues` largest share one queue with the null source. Increasing `windows_per_cycle` gives
    longer segments, and meets the targets over that many windows instead of in each one.

    Documents are shuffled by `seed`, independently of partitioning. A null or empty text yields
    only `end_id`, a long text spans multiple windows, and duplicate rows are each packed.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(texts) + 1, pa.int64())

    sort_key = xxhash64(lit(seed), "doc_id", "source", "text").alias("ticket")
    keyed_docs = docs.select("doc_id", col("source").cast("string"), "text", sort_key)
    n_tokens = map_column("text", count_tokens, "long", _SLICE_BYTES).alias("tokens")
    lengths = materialize(keyed_docs.select("source", "ticket", n_tokens))
    queue, scheduler = _build_queues(
        lengths, weights or {}, max_queues, window * windows_per_cycle
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            is_doc = batch["lot_start"].is_null().to_numpy(zero_copy_only=False)
            rows = batch.filter(is_doc)
            encoded = tokenizer.value.encode(rows["text"])
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy().view("<u4"), ends, end_id)
            sizes = np.zeros(len(batch), np.int64)
            sizes[is_doc] = encoded.value_lengths().to_numpy() + 1

            # Positions continue from the most recent bucket header, or from the previous slice.
            starts = lengths_to_offsets(sizes)[:-1]
            bases = np.append(
                position, batch["lot_start"].drop_null().to_numpy() - starts[~is_doc]
            )
            positions = starts + bases[np.cumsum(~is_doc)]
            position = positions[-1] + sizes[-1]
            yield _pieces(
                rows, positions[is_doc], sizes[is_doc], ids, scheduler, window
            )

    id_type = dict(docs.dtypes)["doc_id"]
    return _arrange_in_buckets(
        keyed_docs, lengths, queue, int(scheduler.tokens.sum())
    ).mapInArrow(
        pack_partition,
        f"doc_id {id_type}, source string, start long, length long, doc_tokens long,"
        " sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its `n_tokens` and concatenated `ids`, padded to `window`."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x))
    ids = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )


def _build_queues(
    lengths: DataFrame, weights: Mapping[str, float], max_queues: int, cycle_tokens: int
) -> tuple[Column, WeightedRoundRobin]:
    """Return a column with each row's queue index, and the scheduler for those queues."""
    source = col("source")
    total = lengths.agg(zeroifnull(F.sum("tokens"))).first()[0]
    by_source = (
        lengths.filter(source.isNotNull())
        .groupBy(source)
        .agg(F.sum("tokens").alias("n"))
    )
    ranked = by_source.orderBy(source.isin(list(weights)).desc(), desc("n"), source)
    sizes = dict(ranked.take(len(weights) + max_queues))
    queue_cases = [when(source == name, index) for index, name in enumerate(sizes)]
    queue = coalesce(*queue_cases, lit(len(sizes)))
    if remaining_tokens := total - sum(sizes.values()):
        sizes[None] = remaining_tokens
    shares = np.array(
        [weights.get(name, size / total) for name, size in sizes.items()], float
    )
    shares = np.maximum(shares / (shares.sum() or 1), 1 / cycle_tokens)
    return queue, WeightedRoundRobin(
        np.array(list(sizes.values()), np.int64), shares, cycle_tokens
    )


def _arrange_in_buckets(
    docs: DataFrame, lengths: DataFrame, queue: Column, n_tokens: int
) -> DataFrame:
    """Bucket and sort documents, adding a header row with each bucket's `lot_start` offset."""
    bits = min(max((n_tokens // _TOKENS_PER_BUCKET).bit_length(), 1), _MAX_BUCKET_BITS)
    keys = {"queue": queue, "lot": shiftright("ticket", 64 - bits)}
    buckets = (
        lengths.withColumns(keys).groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    )
    start = F.sum("tokens").over(Window.partitionBy("queue").orderBy("lot")) - col(
        "tokens"
    )
    return (
        docs.withColumns(keys)
        .unionByName(
            buckets.select(*keys, start.alias("lot_start")), allowMissingColumns=True
        )
        .repartition(*keys)
        .sortWithinPartitions("lot", "queue", asc_nulls_first("ticket"), "doc_id")
    )


def _pieces(
    rows: pa.RecordBatch,
    positions: np.ndarray,
    sizes: np.ndarray,
    ids: np.ndarray,
    scheduler: WeightedRoundRobin,
    window: int,
) -> pa.RecordBatch:
    """Split documents into segments at round-robin turn boundaries, then at window boundaries."""
    queues = rows["queue"].to_numpy()
    first_cycle = scheduler.cycle_of(positions, queues)
    doc, step = ragged_indices(
        scheduler.cycle_of(positions + sizes - 1, queues) - first_cycle + 1
    )
    cycle = first_cycle[doc] + step
    queue = queues[doc]
    served = scheduler.served(cycle, queue)
    begin = np.maximum(positions[doc], served)
    length = (
        np.minimum(positions[doc] + sizes[doc], scheduler.served(cycle + 1, queue))
        - begin
    )
    global_offset = scheduler.turn_start(cycle, queue) + begin - served

    n_windows = (global_offset + length - 1) // window - global_offset // window + 1
    turn, step = ragged_indices(np.where(length > 0, n_windows, 0))
    doc = doc[turn]
    sequence_id = global_offset[turn] // window + step
    start = np.maximum(global_offset[turn], sequence_id * window)
    end = np.minimum(global_offset[turn] + length[turn], (sequence_id + 1) * window)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc),
            "source": rows["source"].take(doc),
            "start": begin[turn] - positions[doc] + start - global_offset[turn],
            "length": end - start,
            "doc_tokens": sizes[doc],
            "sequence_id": sequence_id,
            "offset": start % window,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
        }
    )
