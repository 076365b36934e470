"""Tests that packing places each token once, fills windows and follows the target source mixture."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from carelake.llm import queries
from carelake.llm.packing import WeightedRoundRobin, assemble_sequences, pack_documents
from tests.llm.corpus import (
    byte_bpe_path,
    make_dataframe,
    library_ids,
    generate_text,
    stored,
)
from tests.support import assert_same_table, records, rows


def assert_packed(segments: list[dict], texts: list[tuple], window: int = 1024) -> None:
    """Assert that segments exactly cover the documents and sequences, with the expected token ids."""
    doc_counts = Counter((doc_id, (*library_ids(text), 0)) for doc_id, text in texts)
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in doc_counts}
    coverage = {key: np.zeros(key[1], int) for key in ids_by_doc}
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        key = segment["doc_id"], segment["doc_tokens"]
        span = slice(segment["start"], segment["start"] + segment["length"])
        assert segment["ids_crc32"] == zlib.crc32(
            np.array(ids_by_doc[key][span], "<u4").tobytes()
        )
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, window)
        assert 0 < segment["length"] <= window - segment["offset"]
        coverage[key][span] += 1
        position += segment["length"]
    assert all(
        (coverage[doc_id, len(ids)] == n).all()
        for (doc_id, ids), n in doc_counts.items()
    )


def mixed_documents() -> list[tuple]:
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return [
        (n, generate_text(n, 20 + n % 200), None, sources[n % 10]) for n in range(400)
    ]


def window_mixtures(segments_df) -> list[Counter]:
    windows = defaultdict(Counter)
    for sequence_id, source, length in rows(
        segments_df.select("sequence_id", "source", "length")
    ):
        windows[sequence_id][source] += length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_packs_every_token_exactly_once_without_gaps(spark, corpus):
    segments = records(queries.packing_manifest(spark, corpus))
    assert_packed(segments, stored(corpus, "documents", "doc_id", "text"))


def test_window_mixture_defaults_to_corpus_proportions(spark):
    windows = window_mixtures(
        pack_documents(
            make_dataframe(spark, mixed_documents()), byte_bpe_path(), window=256
        )
    )
    corpus_counts = sum(windows, Counter())
    for window in windows[:-1]:
        assert all(
            abs(window[source] - 256 * n / corpus_counts.total()) < 3
            for source, n in corpus_counts.items()
        )


def test_follows_weights_and_renormalises_when_source_is_exhausted(spark):
    docs = mixed_documents()
    weights = {"code": 5, "web": 2, "books": 3, "absent": 7}
    segments_df = pack_documents(
        make_dataframe(spark, docs), byte_bpe_path(), window=100, weights=weights
    )
    assert_packed(
        records(queries.with_checksums(segments_df)),
        [row[:2] for row in docs],
        window=100,
    )
    windows = window_mixtures(segments_df)
    for num_sources, expected in ((3, 20), (2, 40), (1, 100)):
        web_counts = [window["web"] for window in windows if len(window) == num_sources]
        assert len(web_counts) > 50 and all(
            abs(count - expected) <= 2 for count in web_counts[1:-2]
        )


def test_packing_is_independent_of_partitioning(spark, any_size):
    docs = make_dataframe(spark, mixed_documents())
    options = {"window": 64, "windows_per_cycle": 5, "max_queues": 1}
    segments_df = pack_documents(docs.repartition(7), byte_bpe_path(), **options)
    assert_same_table(
        segments_df, pack_documents(docs.coalesce(1), byte_bpe_path(), **options)
    )
    texts = [row[:2] for row in mixed_documents()]
    assert_packed(records(queries.with_checksums(segments_df)), texts, window=64)


def test_sequences_are_assembled_in_order_and_padded(spark):
    text = generate_text(1, 30)
    segments_df = pack_documents(
        make_dataframe(spark, [(1, text)]), byte_bpe_path(), window=16, end_id=50_256
    )
    sequences = sorted(rows(assemble_sequences(segments_df, window=16, pad_id=7)))
    ids = np.frombuffer(b"".join(ids for _, _, ids in sequences), "<u4").tolist()
    expected = [*library_ids(text), 50_256]
    assert ids == expected + [7] * (-len(expected) % 16)
    assert sum(num_tokens for _, num_tokens, _ in sequences) == len(expected)


@pytest.mark.parametrize("weights", [(1, 1, 2), (5, 2, 9), (29, 2, 1)])
def test_closed_form_matches_sequential_deficit_round_robin(weights):
    scheduler = WeightedRoundRobin(
        np.full(3, 10**6), np.array(weights, float), cycle_tokens=10
    )
    deficits = [Fraction(0)] * 3
    served = [0] * 3
    position = 0
    for cycle in np.arange(100)[:, None]:
        for queue, weight in enumerate(weights):
            assert scheduler.served(cycle, queue) == served[queue]
            assert scheduler.turn_start(cycle, np.array([queue])) == position
            deficits[queue] += Fraction(10 * weight, sum(weights))
            num_tokens, deficits[queue] = divmod(deficits[queue], 1)
            served[queue] += num_tokens
            position += num_tokens
