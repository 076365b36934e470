"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log10,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from carelake.llm import arrays
from carelake.llm.arrays import TokenizedTexts
from carelake.llm.batches import SLICE_BYTES, map_column
from carelake.llm.bloom_counts import (
    KEYS_PER_SHARD,
    BloomCounts,
    group_by_band,
    dequantise_counts,
)
from carelake.llm.vocabulary import sum_over_terms, term_counts, text_key
from carelake.session import materialize

BROADCAST_BYTES = 128 * 2**20

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

# Additive smoothing, applied to every token's count and to a single unknown token.
_PSEUDO_COUNT = 0.5


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


@dataclass(frozen=True)
class Smoothing:
    """Interpolation of relative frequencies, from unigrams up to n-grams of length `order`.

    A history seen h times gets weight `most_weight` * h / (h + `half_weight_at`), and the
    lower-order estimate gets the rest. `mass` is the sum of all token counts and pseudo-counts.
    """

    order: int
    mass: float
    most_weight: float = 0.5
    half_weight_at: float = 10.0

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram keys, a validity mask by length and last token, and the text offsets.

        The first token's history is an end token, and no n-gram extends further back.
        """
        tokens = _tokenize(texts)
        keys = [arrays.hash_texts(tokens.distinct)[tokens.codes]]
        for _ in range(1, self.order):
            keys.append(
                arrays.mix64(np.roll(keys[-1], 1) * arrays.GOLDEN_RATIO_64 + keys[0])
            )
        _, positions = arrays.ragged_indices(tokens.lengths)
        is_valid = positions >= np.arange(self.order)[:, None] - 1
        return np.stack(keys)[is_valid], is_valid, tokens.offsets

    def score(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return the log10 probability of each text.

        `lookup_levels` maps sorted, distinct n-gram keys to their quantised count levels.
        """
        keys, is_valid, offsets = self.ngrams(texts)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels = np.zeros(is_valid.shape, np.uint8)
        levels[is_valid] = lookup_levels(unique_keys)[inverse]

        counts = dequantise_counts(levels[0])
        probs = np.minimum((counts + _PSEUDO_COUNT) / self.mass, 1)
        for length in range(1, self.order):
            history = np.roll(counts, 1) * is_valid[length]
            # An n-gram's count cannot exceed its sub-grams'. Clamping removes many false positives.
            counts = np.minimum(
                dequantise_counts(levels[length]), np.minimum(history, counts)
            )
            weight = self.most_weight * history / (history + self.half_weight_at)
            probs += weight * (counts / np.maximum(history, 1) - probs)
        return pa.array(arrays.row_sums(np.log10(probs), offsets))


@dataclass(frozen=True)
class NgramModel:
    """Language model with exact unigram counts and a Bloom filter of quantised n-gram counts.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    """

    vocabulary: DataFrame
    train_tokens: int
    counts: BloomCounts
    smoothing: Smoothing

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 2, bits_per_entry: int = 10
    ) -> NgramModel:
        """Count all n-grams in `text`. Ten bits per entry gives a 2% false positive rate."""
        log_count = log10(col("count") + _PSEUDO_COUNT)
        vocabulary = materialize(
            term_counts(docs, _tokenize).withColumn("value", log_count)
        )
        n_tokens, vocab_size = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        smoothing = Smoothing(order, n_tokens + _PSEUDO_COUNT * (vocab_size + 1))
        n_shards = n_tokens * order // KEYS_PER_SHARD + 1
        counts = BloomCounts.count(
            docs, lambda t: smoothing.ngrams(t)[0], n_shards, bits_per_entry
        )
        return cls(vocabulary, n_tokens, counts, smoothing)

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Score the full text of every row, including duplicate rows.

        Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities:
        `base_score` from exact unigram counts, and `score` from the full model. A null or empty
        text is scored as just the end token. A model fitted on an empty corpus assigns every text
        probability 1.

        A filter of up to `broadcast_bytes` is broadcast. For a larger filter, the n-grams are
        shuffled to its shards instead. Both strategies produce the same scores.
        """
        texts = docs.select("doc_id", text_key(), "text")
        can_broadcast = self.counts.size_bytes() <= broadcast_bytes
        scores = (
            self._score_in_place(texts)
            if can_broadcast
            else self._score_at_shards(texts)
        )
        join_key = struct("doc_id", "text_key").alias("row")
        scores = scores.groupBy(join_key).agg(F.max("score").alias("score"))
        base_score = col("total") - col("n_tokens") * math.log10(self.smoothing.mass)
        base_score += (col("n_tokens") - col("n_known")) * math.log10(_PSEUDO_COUNT)
        return (
            sum_over_terms(docs, _tokenize, self.vocabulary)
            .select("*", join_key, col("n_terms").alias("n_tokens"))
            .join(scores, "row")
            .select(
                "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
            )
        )

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        bloom = texts.sparkSession.sparkContext.broadcast(self.counts.load())
        score = map_column(
            "text", lambda t: smoothing.score(t, bloom.value.levels), "double"
        )
        return texts.select("doc_id", "text_key", score.alias("score"))

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        """Score texts with sharded lookups, deduplicating n-grams per block to avoid hot keys."""
        smoothing = self.smoothing
        n_shards = self.counts.n_shards

        def build_requests(block: pa.Table) -> pa.Table:
            keys, _, _ = smoothing.ngrams(block["text"].combine_chunks())
            keys, _ = np.unique(keys, return_counts=True)
            bands, offsets = group_by_band(keys, n_shards)
            packed_keys = arrays.to_binary_array(keys, offsets)
            block_ids = pa.repeat(block["block"][0], len(bands))
            return pa.table({"block": block_ids, "band": bands, "keys": packed_keys})

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            levels, _ = arrays.from_binary_array(
                responses.sort_by("band")["levels"], np.uint8
            )
            scores = smoothing.score(block["text"].combine_chunks(), lambda _: levels)
            return block.select(["doc_id", "text_key"]).append_column("score", scores)

        n_bytes = texts.agg(
            zeroifnull(F.sum(octet_length("text"))) + count("*")
        ).first()[0]
        block_id = pmod(xxhash64("doc_id", "text_key"), lit(n_bytes // SLICE_BYTES + 1))
        blocks = texts.withColumn("block", block_id).groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, "block long, band long, keys binary"
        )
        responses = self.counts.answer(requests).groupBy("block")
        schema = texts.select(
            "doc_id", "text_key", lit(0.0).alias("score")
        ).schema.toNullable()
        return blocks.cogroup(responses).applyInArrow(score_block, schema)
