"""NumPy and Arrow helpers for processing a batch of texts within a task.

Ragged (variable-length) rows are stored in one flat array. `offsets` holds the start index of each
row, followed by the end index of the last row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def scale_to_range(hashes: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Scale hashes to integers in `[0, limit)`, preserving their order."""
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric row into an Arrow binary value without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `to_binary_array` into flat values and row offsets."""
    data, offsets = text_bytes(pa.chunked_array(packed).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def group_by_shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted hashes by shard, returning the non-empty shard ids and their offsets."""
    shards = scale_to_range(hashes, n_shards)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.append(starts, len(hashes))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is stable across processes."""
    data, offsets = text_bytes(texts)
    _, positions = ragged_indices(np.diff(offsets))
    return mix64(row_sums(mix64((positions << 8 | data).view(np.uint64)), offsets))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. `codes` indexes `distinct`, so repeats are processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build from a flat array of tokens and each text's offset into it."""
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. A null text has no tokens."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values if is_word.all() else parts.values.filter(is_word)
        return cls.of(words, lengths_to_offsets(is_word)[parts.offsets.to_numpy()])

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> TokenizedTexts:
        """Split UTF-8 bytes where `is_boundary` is true. It must be true at all `offsets`."""
        boundaries = np.flatnonzero(is_boundary)
        return cls.of(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def sum(self, values_by_code: np.ndarray) -> np.ndarray:
        """Look up each token's value and sum the values per text."""
        return row_sums(values_by_code[self.codes], self.offsets)

    def concatenate(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Look up each token's list and concatenate the lists per text."""
        token_lists = lists_by_code.take(self.codes)
        return to_list_array(
            token_lists.values, token_lists.offsets.to_numpy()[self.offsets]
        )
