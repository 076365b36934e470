"""Tests that near-duplicate clusters match a brute-force comparison, regardless of partitioning."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from carelake.llm import queries
from carelake.llm.dart_minhash import WeightedSets
from carelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    generate_text,
    stored,
    table,
)
from tests.support import assert_same_rows, assert_same_table


def shingles(text: str) -> Counter:
    words = [word.decode().lower() for word in text.encode().split()]
    starts = range(max(len(words) - 4, bool(words)))
    return Counter(tuple(words[start : start + 5]) for start in starts)


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    texts = {doc_id: text for doc_id, text in docs if None not in (doc_id, text)}
    shingle_counts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id, _ in docs}
    for left, right in itertools.combinations(texts, 2):
        if (
            texts[left] == texts[right]
            or jaccard(shingle_counts[left], shingle_counts[right]) >= 0.8
        ):
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = {
                doc_id: low if old_id == high else old_id
                for doc_id, old_id in cluster_ids.items()
            }
    return [(doc_id, cluster_ids[doc_id]) for doc_id, _ in docs]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def near_duplicate_corpus() -> list[tuple]:
    """Build variants above and below the threshold, a chain of edits and texts sharing a passage."""
    original = generate_text(1, 200)
    passage = generate_text(2, 150)
    variant = apply_random_edits(original, 1000, 7)
    texts = [
        *[original] * 30,
        *[apply_random_edits(original, seed, 1 + seed % 7) for seed in range(70)],
        *[apply_random_edits(variant, seed, 1 + seed % 3) for seed in range(100, 130)],
        *itertools.accumulate(
            range(200, 240),
            lambda text, seed: apply_random_edits(text, seed, 3),
            initial=generate_text(3, 200),
        ),
        *[
            f"{passage} {generate_text(seed, 10 + seed % 30)}"
            for seed in range(300, 380)
        ],
        *[generate_text(seed, 100) for seed in range(400, 420)],
        *["Two words", "two\nWORDS", "words two"],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, corpus):
    expected = brute_force_clusters(stored(corpus, "documents", "doc_id", "text"))
    result_df = queries.near_duplicate_classes(spark, corpus)
    assert_same_rows(
        result_df,
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected],
    )


@pytest.mark.parametrize(
    "division",
    [
        SimilarityConfig(crowded_above=1, chunk_bytes=20_000),
        SimilarityConfig(crowded_above=8),
        SimilarityConfig(crowded_above=1000, chunk_bytes=50_000),
    ],
)
def test_oversized_buckets_do_not_lose_matches(spark, division):
    docs = near_duplicate_corpus()
    assert_same_rows(
        find_duplicate_clusters(make_dataframe(spark, docs), division),
        brute_force_clusters(docs),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"word{i}" for i in range(104)]
    docs = list(enumerate(" ".join(part) for part in (words, words[:84], words[21:])))
    assert_same_rows(
        find_duplicate_clusters(make_dataframe(spark, docs)), [(0, 0), (1, 0), (2, 2)]
    )


def test_keeps_one_full_row_per_cluster(spark):
    docs = edge_case_documents()
    expected = [row for row in dict.fromkeys(docs) if row[0] not in (100, 104)]
    assert_same_table(
        drop_near_duplicates(make_dataframe(spark, docs)), table(expected)
    )


def test_dissimilar_texts_with_same_id_are_deduplicated_independently(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    docs = [
        (1, text_a),
        (5, apply_random_edits(text_a, 1, 1)),
        (5, text_b),
        (7, text_b),
        (5, generate_text(3, 200)),
    ]
    clusters_df = find_duplicate_clusters(make_dataframe(spark, docs))
    assert_same_rows(clusters_df, [(1, 1), (5, 1), (5, 5), (7, 5), (5, 5)])
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, docs))
    assert_same_rows(deduplicated_df.select("doc_id", "text"), docs[::2])


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(1, 60)
    docs = make_dataframe(spark, [(1, f"{text} more"), (2, text)])
    num_copies = when(col("doc_id") == 2, 100_000).otherwise(1)
    duplicated_df = docs.withColumn(
        "copy", explode(sequence(lit(1), num_copies))
    ).repartition(8)
    counts_df = (
        find_duplicate_clusters(duplicated_df).groupBy("doc_id", "class_id").count()
    )
    assert_same_rows(counts_df, [(1, 1, 1), (2, 1, 100_000)])


def test_exact_similarity_is_weighted_by_shingle_frequency():
    texts = [
        "a b c d e " * 3,
        "a b c d e " * 9,
        generate_text(1, 9000),
        apply_random_edits(generate_text(1, 9000), 1, 99),
        "a",
    ]
    similarities = WeightedSets.of_shingles(pa.array(texts), 5).similarities()
    shingle_counts = list(map(shingles, texts))
    assert similarities.tolist() == [
        [jaccard(left, right) for right in shingle_counts] for left in shingle_counts
    ]


@pytest.mark.parametrize("size", [1, 5, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    weights = np.random.default_rng(size).uniform(0.05, 3, (2, size))
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    sets = WeightedSets(elements, weights.ravel(), np.array([0, size, 2 * size]))
    left, right = sets.signatures(4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(seed, 3**seed) for seed in range(8)] + [None, ""])
    batched = WeightedSets.of_shingles(texts, 5).signatures(125)
    unbatched = [
        WeightedSets.of_shingles(texts[n : n + 1], 5).signatures(125) for n in range(10)
    ]
    assert (batched == np.vstack(unbatched)).all()
    assert batched[:8].all() and not batched[8:].any()
