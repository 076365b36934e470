"""A two-stage byte-level BPE tokenizer: pre-tokenization followed by BPE merging.

Separating the stages lets callers merge each distinct pre-token once instead of once per
occurrence. Token ids match those of the `tokenizers` library with `add_special_tokens=False`.
"""

from __future__ import annotations

import itertools
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from carelake import filesystem
from carelake.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    text_bytes,
)

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}

_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Pre-tokens are joined with a Unicode noncharacter and encoded in one call. Those that contain the
# separator, or are too long for tiktoken's quadratic-time merge, are encoded individually.
_SEPARATOR = chr(0xFFFF)
_MAX_VECTORIZED_LENGTH = 256


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[ByteBpe]:
    """Load and broadcast a `tokenizers` JSON file. Its size depends only on the vocabulary."""
    tokenizer = ByteBpe(filesystem.read_text(spark, path))
    if not tokenizer.is_supported():
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer)


class ByteBpe:
    """A byte-level BPE tokenizer built from a `tokenizers` JSON definition."""

    def __init__(self, definition: str):
        self._definition = definition
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = self._library.get_added_tokens_decoder()
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def __reduce__(self):
        return ByteBpe, (self._definition,)

    def is_supported(self) -> bool:
        """Check that text is split only by the standard regex and token ids follow merge order."""
        spec = json.loads(self._definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        if spec["normalizer"] or (pre_tokenizer.get("type"), model.get("type")) != (
            "ByteLevel",
            "BPE",
        ):
            return False
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        ids = [model["vocab"][token] for token in merged_tokens]
        return (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in self._added.values()
            )
            and ids == sorted(ids)
            and len(self._pieces) == 256 + len(ids)
            and all(
                len(self._library.model.tokenize(token)) == 1 for token in merged_tokens
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields no tokens."""
        tokenized = self.pre_tokens(texts)
        return tokenized.concatenate(self.pieces(tokenized.distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        tokenized = self.pre_tokens(texts)
        return tokenized.sum(self.pieces(tokenized.distinct).value_lengths().to_numpy())

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into added tokens, contractions and runs of a single character class."""
        data, offsets = text_bytes(texts)
        raw = bytearray(data)
        added_spans = [
            match.span()
            for start, end in itertools.pairwise(offsets.tolist())
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, int)] = True

        char_classes = self._kinds_of_bytes(raw, data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run that precedes other text. If it is a
        # space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (char_classes == _SPACE) & is_split[1:] & ~is_boundary[1:]
        )
        is_space = data[last_whitespace] == ord(" ")
        spaces = last_whitespace[is_space]
        other_whitespace = last_whitespace[~is_space]
        while (is_continuation_byte := data[other_whitespace] >> 6 == 2).any():
            other_whitespace -= is_continuation_byte
        is_split[spaces + 1] = False
        is_split[spaces] = is_split[other_whitespace] = True

        contraction_spans = np.array(
            [match.span() for match in _CONTRACTION.finditer(raw)], int
        )
        starts, ends = contraction_spans.reshape(-1, 2).T
        is_contraction = (
            is_split[starts] & ~is_boundary[starts + 1] & ~is_boundary[ends - 1]
        )
        is_split[starts[is_contraction] + 1] = False
        is_split[ends[is_contraction]] = True

        for start, end in added_spans:
            is_split[start + 1 : end] = False
        return TokenizedTexts.cut(data, offsets, is_split)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        sizes = pc.binary_length(pre_tokens).to_numpy()
        has_separator = pc.match_substring(pre_tokens, _SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        is_batchable = (sizes <= _MAX_VECTORIZED_LENGTH) & ~has_separator

        batch = pre_tokens.filter(is_batchable).cast(pa.string())
        joined = pc.binary_join(
            to_list_array(batch, np.array([0, len(batch)])), _SEPARATOR
        )[0].as_py()
        ids = self._merger.encode_to_numpy(joined, allowed_special="all").view(np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._sizes[ids]),
            lengths_to_offsets(sizes[is_batchable]),
        )
        if is_batchable.all():
            return to_list_array(ids, offsets)

        fallback_texts = pre_tokens.filter(~is_batchable).to_pylist()
        fallback_ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in fallback_texts
        ]
        all_ids = pa.concat_arrays(
            [to_list_array(ids, offsets), pa.array(fallback_ids, pa.list_(pa.int32()))]
        )
        return all_ids.take(np.argsort(np.argsort(~is_batchable, kind="stable")))

    def _kinds_of_bytes(self, raw: bytearray, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            raw.translate(self._kinds_of(np.arange(256)).tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points via `tokenizers`, as Unicode versions disagree on what is a letter."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        contents = sorted(
            (token.content.encode() for token in self._added.values()), key=len
        )
        return re.compile(b"|".join(map(re.escape, reversed(contents))) or b"(?!)")

    @cached_property
    def _pieces(self) -> dict[bytes, int]:
        """Map token bytes to ids. The vocabulary encodes unprintable bytes as U+0100 and up."""
        unprintable = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        return {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in self._library.get_vocab().items()
            if token_id not in self._added
        }

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces",
            pat_str=f"[^{_SEPARATOR}]+",
            mergeable_ranks=self._pieces,
            special_tokens={
                token.content: token_id for token_id, token in self._added.items()
            },
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        token_ids = [*self._pieces.values(), *self._added]
        sizes = np.zeros(max(token_ids) + 1, np.int32)
        sizes[token_ids] = [
            len(token) for token in self._merger.decode_tokens_bytes(token_ids)
        ]
        return sizes
