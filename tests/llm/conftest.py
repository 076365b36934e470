"""Corpus directory fixtures shared by the LLM tests."""

from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import edge_case_documents, write_corpus

# Synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://example.org",
    "https://example.org?next=/es/",
    "HTTPS://WWW.Example.ORG/es/Página#/en/",
    "https://example.org/en/19",
    "https://example.org/en/2",
    "https://notexample.org/es/1",
    "https://example.org:8080/es/1",
    "https://ÉCOLE.example.com/fr/a?u=http://example.com/de/",
    "https://com/de/",
    "https://example.com/DE/",
    "https://example.com/de/" + "a/" * 50_000,
    "https://example.net/line\nbreak",
]


def edge_case_embeddings() -> list[tuple]:
    rng = random.Random(0)
    vectors = {
        vec_id: rng.choices([-0.5, -0.01, 0, 0.26], k=4) for vec_id in range(-20, 130)
    }
    vectors |= {
        20: None,
        21: [1, None, 1, 1],
        40: [math.nan] * 4,
        41: [9, 9, 9, math.inf],
    }
    return [*vectors.items(), (None, [1.0] * 4)]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[8]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        edge_case_documents(),
        edge_case_embeddings(),
        pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-rows"))


@pytest.fixture(params=["supplied_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Run a test against typical, edge-case (with conflicting column names) and empty tables."""
    return request.getfixturevalue(request.param)
