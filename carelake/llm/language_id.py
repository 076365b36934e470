"""Language identification with support for multilingual documents.

Each language is a distribution over the byte n-grams of its words. A document is modelled as a
mixture that draws each word from one language, with weights fitted by expectation-maximisation.
Languages are added greedily while the log-likelihood gain exceeds a penalty. See Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from carelake.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    text_bytes,
)
from carelake.llm.batches import (
    SLICE_BYTES,
    map_column,
    add_library_to_worker_path,
    iter_text_slices,
)

UNDETERMINED = "und"

# N-grams are hashed to a fixed number of features, so each language's model takes 1 MiB.
_FEATURE_BITS = 18
_MAX_LANGUAGES = 256
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Smoothing weight of the background distribution, the mean over all languages.
_BACKGROUND_SHARE = 0.001

_EM_STEPS = 8

_RESULT_SCHEMA = "struct<lang string, score double, mixture array<struct<lang string, share double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages`, each with a log prior and a column of feature log-likelihoods."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Fit on the n-grams of each `text` with a non-null `lang`. Raise if over 256 languages."""
        labelled = labelled.select(col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        doc_counts = dict(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
        if len(doc_counts) > _MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
        languages = sorted(doc_counts)

        add_library_to_worker_path(labelled.sparkSession)
        partial_counts = labelled.mapInArrow(
            lambda batches: _count_features(batches, languages),
            "lang int, feature int, n double",
        )
        totals = partial_counts.groupBy("feature", "lang").sum("n").toArrow()
        features, lang_ids, occurrences = (
            column.to_numpy() for column in totals.columns
        )
        counts = np.zeros((2**_FEATURE_BITS, len(languages)), np.float32)
        counts[features, lang_ids] = occurrences

        probs = counts / np.maximum(counts.sum(axis=0, dtype=float), 1).astype(
            np.float32
        )
        background = probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        smoothed = np.where(background > 0, probs + _BACKGROUND_SHARE * background, 1)
        # Each byte appears in n-grams of every length, so scale down to avoid overcounting it.
        tempered = np.log(smoothed) / _MAX_NGRAM_LENGTH
        return cls(
            languages, np.log([doc_counts[lang] for lang in languages]), tempered
        )

    def identify(self, text: Column | str, penalty: float = 4.0) -> Column:
        """Return a struct of the text's primary `lang`, a `score` from 0 to 1, and its `mixture`.

        The mixture lists the selected languages with their share of the words. Each additional
        language must raise the log-likelihood of n words by `penalty` times log(1 + n). The score
        is the primary language's share times the posterior probability of the selected languages,
        so it is low for mixed texts and for those too short to classify. Ties go to the first entry
        in `languages`. A text that is null or has no letters is `und` with score 0, as are all
        texts if the model is empty. Texts are not truncated, and results are deterministic.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        max_bytes = SLICE_BYTES // max(len(self.languages) // 8, 1)
        return map_column(
            text,
            lambda texts: model.value._identify(texts, penalty),
            _RESULT_SCHEMA,
            max_bytes,
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        tokenized = TokenizedTexts.words(texts)
        word_chars = _WordCharacters(tokenized.distinct)
        lengths = tokenized.sum(word_chars.has_letter)
        is_scorable = (lengths > 0) & bool(self.languages)
        weights = np.zeros((len(texts), len(self.languages)))
        primary_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            byte_scores = sum(
                self.log_likelihoods.take(f, axis=0) for f in word_chars.features()
            )
            vocab_scores = row_sums(byte_scores, word_chars.offsets)
            vocab_scores -= vocab_scores.max(axis=1, keepdims=True)
            word_scores = vocab_scores.take(
                tokenized.codes[word_chars.has_letter[tokenized.codes]], axis=0
            )
            weights[is_scorable], posterior = _select_languages(
                word_scores, lengths[is_scorable], self.log_priors, penalty
            )
            primary_ids[is_scorable] = weights[is_scorable].argmax(axis=1)
            scores[is_scorable] = np.minimum(
                weights[is_scorable].max(axis=1) * posterior, 1
            )

        labels = pa.array([*self.languages, UNDETERMINED])
        rows, selected_ids = np.nonzero(weights)
        mixture_fields = [
            labels.take(selected_ids),
            pa.array(weights[rows, selected_ids]),
        ]
        mixture = to_list_array(
            pa.StructArray.from_arrays(mixture_fields, ["lang", "share"]),
            lengths_to_offsets(np.count_nonzero(weights, axis=1)),
        )
        fields = [labels.take(primary_ids), pa.array(scores), mixture]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "mixture"])


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.identify` fields for every row, keeping duplicates."""
    identified = docs.select("doc_id", model.identify("text", penalty).alias("found"))
    return identified.select("doc_id", "found.*")


class _WordCharacters:
    """The bytes of lowercased words with non-letters removed, each word followed by a space."""

    def __init__(self, words: pa.Array):
        letters = pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")
        self.data, self.offsets = text_bytes(
            pc.binary_join_element_wise(letters, "", " ")
        )
        self.has_letter = np.diff(self.offsets) > 1

    def features(self) -> Iterator[np.ndarray]:
        """For each length, yield the hashed n-gram ending at each byte. N-grams never span words."""
        ngrams = self.data.astype(np.uint32)
        for length in range(_MAX_NGRAM_LENGTH):
            yield (ngrams + (length << 29)) * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
            prefixes = np.roll(ngrams, 1)
            prefixes[self.offsets[:-1]] = ord(" ")
            ngrams = prefixes << 8 | self.data


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**_FEATURE_BITS))
    for batch in iter_text_slices(batches):
        for lang in batch["lang"].unique():
            tokenized = TokenizedTexts.words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_chars = _WordCharacters(tokenized.distinct)
            word_counts = np.bincount(tokenized.codes) * word_chars.has_letter
            weights = np.repeat(word_counts.astype(float), np.diff(word_chars.offsets))
            for features in word_chars.features():
                np.add.at(counts[languages.index(lang.as_py())], features, weights)
    for lang_id, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts).astype(np.int32)
        lang_ids = np.full_like(features, lang_id)
        yield pa.record_batch(
            {"lang": lang_ids, "feature": features, "n": feature_counts[features]}
        )


def _select_languages(
    words: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each document's languages from the per-word log-likelihoods in `words`.

    Return the mixture weights and the total posterior probability of the selected languages.
    """
    doc_idx = np.arange(len(lengths))
    log_joint = row_sums(words.astype(float), lengths_to_offsets(lengths)) + log_priors
    best_lang = log_joint.argmax(axis=1)
    weights = np.zeros(log_joint.shape)
    weights[doc_idx, best_lang] = 1

    # Clip log-likelihoods so that a single outlier word cannot rule out a language.
    likelihoods = np.exp(np.maximum(words, -20)).T.copy()
    log_lik = _log_likelihood(likelihoods, lengths, weights)
    candidate_scores = _fit_mixture_weights(
        likelihoods, lengths, np.ones(log_joint.shape, bool)
    )
    candidate_scores[doc_idx, best_lang] = -1
    min_gain = penalty * np.log1p(lengths)
    for candidate in np.argsort(-candidate_scores, axis=1, kind="stable").T[:-1]:
        allowed = weights[doc_idx] > 0
        allowed[np.arange(len(doc_idx)), candidate[doc_idx]] = True
        new_weights = _fit_mixture_weights(likelihoods, lengths[doc_idx], allowed)
        new_log_lik = _log_likelihood(likelihoods, lengths[doc_idx], new_weights)
        is_accepted = new_log_lik - log_lik[doc_idx] > min_gain[doc_idx]
        likelihoods = likelihoods[:, np.repeat(is_accepted, lengths[doc_idx])]
        doc_idx = doc_idx[is_accepted]
        weights[doc_idx], log_lik[doc_idx] = (
            new_weights[is_accepted],
            new_log_lik[is_accepted],
        )
        if not len(doc_idx):
            break

    odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return weights, (odds * (weights > 0)).sum(axis=1) / odds.sum(axis=1)


def _weight_likelihoods(
    likelihoods: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.repeat(weights.T.astype(np.float32), lengths, axis=1) * likelihoods


def _log_likelihood(
    likelihoods: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    word_log_lik = np.log(
        _weight_likelihoods(likelihoods, lengths, weights).sum(axis=0), dtype=float
    )
    return row_sums(word_log_lik, lengths_to_offsets(lengths))


def _fit_mixture_weights(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM, initialised uniformly over each document's allowed languages."""
    weights = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        responsibilities = _weight_likelihoods(likelihoods, lengths, weights)
        responsibilities /= responsibilities.sum(axis=0)
        expected_counts = np.add.reduceat(
            responsibilities, lengths_to_offsets(lengths)[:-1], axis=1
        ).T
        # Add a small pseudocount for each allowed language to prevent underflow in the products.
        expected_counts = expected_counts.astype(float) + 1e-6 * allowed
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    return weights
