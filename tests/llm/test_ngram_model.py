"""Tests that n-gram scores from a broadcast or sharded Bloom filter agree with exact counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from carelake.llm import ngram_model, queries
from carelake.llm.arrays import mix64
from carelake.llm.bloom_counts import BloomCounts
from carelake.llm.ngram_model import NgramModel
from tests.llm.corpus import make_dataframe, edge_case_documents, generate_text, stored
from tests.support import assert_same_rows, assert_same_table, rows

END_TOKEN = None


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def ngrams_per_token(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    padded = [END_TOKEN, *tokens(text)]
    return [
        [tuple(padded[end - length : end]) for length in range(1, min(order, end) + 1)]
        for end in range(2, len(padded) + 1)
    ]


def score_with_exact_counts(
    train_texts: list[str], text: str | None, order: int
) -> float:
    exact_counts = Counter(
        ngram
        for doc in train_texts
        for ngrams in ngrams_per_token(doc, order)
        for ngram in ngrams
    )
    quantised_counts = Counter(
        {ngram: 0.75 * 2 ** n.bit_length() - 0.5 for ngram, n in exact_counts.items()}
    )
    unigram_counts = [n for ngram, n in exact_counts.items() if len(ngram) == 1]
    score = 0.0
    for unigram, *higher_order_ngrams in ngrams_per_token(text, order):
        probability = (quantised_counts[unigram] + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for ngram in higher_order_ngrams:
            if context_count := quantised_counts[ngram[:-1]]:
                weight = 0.5 * context_count / (context_count + 10)
                probability = (
                    weight * quantised_counts[ngram] / context_count
                    + (1 - weight) * probability
                )
        score += math.log10(probability)
    return score


def test_base_scores_match_exact_training_counts(spark, corpus):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1,
            tokens(text),
        )
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in docs
        if not held_out
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            base_score,
        )
        for doc_id, held_out, doc_tokens in docs
        for base_score in [
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            )
        ]
    ]
    scores = queries.language_model_scores(spark, corpus).toArrow()
    assert_same_rows(scores.drop(["score", "perplexity"]), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


@pytest.mark.parametrize("order", [1, 2, 4])
def test_large_filter_scores_match_exact_quantised_counts(spark, order):
    train_texts = [generate_text(seed % 7, 10 + seed) for seed in range(30)] + [
        "",
        None,
    ]
    texts = [*train_texts[-4:], generate_text(50, 40), "unseen words only"]
    model = NgramModel.fit(
        make_dataframe(spark, list(enumerate(train_texts))), order, bits_per_entry=4096
    )
    scores = model.score(make_dataframe(spark, list(enumerate(texts)))).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores,
        enumerate(score_with_exact_counts(train_texts, text, order) for text in texts),
    )


def test_ranks_seen_text_above_reordered_text_above_other_language(spark):
    model = NgramModel.fit(
        make_dataframe(spark, [(n, generate_text(n % 20, 50)) for n in range(200)])
    )
    texts = [
        generate_text(3, 50),
        " ".join(sorted(generate_text(3, 50).split())),
        generate_text(3, 50, "de"),
    ]
    scores = rows(
        model.score(make_dataframe(spark, list(enumerate(texts)))).select(
            "doc_id", "score"
        )
    )
    assert scores[0][1] > scores[1][1] + 20 > scores[2][1] + 40


def test_sharded_scores_match_broadcast_scores(spark, any_size):
    docs = make_dataframe(spark, edge_case_documents())
    model = NgramModel.fit(docs.filter("doc_id % 2 = 1"), order=3)
    assert model.counts.n_shards > 1
    assert_same_table(model.score(docs, broadcast_bytes=0), model.score(docs))


def test_request_count_is_bounded_with_thousands_of_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "KEYS_PER_SHARD", 2)
    texts = [" ".join(f"w{n * step}" for n in range(100)) for step in range(1, 41)]
    docs = make_dataframe(spark, list(enumerate(texts)))
    model = NgramModel.fit(docs.filter("doc_id % 2 = 1"))
    assert model.counts.n_shards > 2000

    original_answer = BloomCounts.answer
    with mock.patch.object(
        BloomCounts, "answer", autospec=True, side_effect=original_answer
    ) as answer_spy:
        assert_same_table(model.score(docs, broadcast_bytes=0), model.score(docs))
    assert answer_spy.call_args.args[1].count() <= 256


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_empty_model_assigns_probability_one(spark, broadcast_bytes):
    scores = NgramModel.fit(make_dataframe(spark, [])).score(
        make_dataframe(spark, [(1, "a b")]), broadcast_bytes
    )
    assert_same_rows(scores, [(1, 3, 0, 0.0, 0.0)])


def test_levels_are_never_underestimated_and_rarely_overestimated(spark):
    def extract_keys(texts):
        return mix64(
            np.concatenate([np.arange(int(n.as_py()), dtype=np.uint64) for n in texts])
        )

    sizes = [40_000 // n for n in range(1, 200)]
    docs = make_dataframe(spark, [(n, str(size)) for n, size in enumerate(sizes)])
    bloom_filter = BloomCounts.count(
        docs, extract_keys, n_shards=5, bits_per_entry=10
    ).load()
    keys = np.arange(80_000, dtype=np.uint64)
    _, expected = np.frexp((keys[:, None] < sizes).sum(axis=1))
    errors = bloom_filter.levels(mix64(keys)) - expected
    assert errors.min() == 0 and (errors > 0).mean() < 0.025
    assert bloom_filter.words.nbytes == pytest.approx(expected.sum() * 10 / 8, rel=0.01)
