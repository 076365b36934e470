"""Tests that token counts computed from distinct pre-tokens match full-text encoding."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit, spark_partition_id

from carelake.llm import queries
from carelake.llm.byte_bpe import ByteBpe
from carelake.llm.token_counts import count_tokens
from tests.llm import corpus as made_up
from tests.llm.corpus import byte_bpe_path, make_dataframe, library_ids
from tests.support import assert_same_rows, spark_settings


@cache
def tokenizer() -> ByteBpe:
    return ByteBpe(Path(byte_bpe_path()).read_text("utf-8"))


def test_counts_match_reference_tokenizer(spark, corpus):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 1024,
        )
        for doc_id, text in made_up.stored(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.document_token_counts(spark, corpus).drop("n_pre_tokens"), expected
    )


def test_counts_are_independent_of_broadcast_term_limit(spark, any_size):
    docs = made_up.edge_case_documents()
    counts = count_tokens(make_dataframe(spark, docs), byte_bpe_path(), common_terms=3)
    expected = [(doc_id, len(library_ids(text))) for doc_id, text, *_ in docs]
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected)


def test_duplicate_rows_are_distributed_across_partitions(spark):
    text = made_up.generate_text(1, 20)
    docs = (
        spark.range(4000, numPartitions=16)
        .select(lit(7), lit(text))
        .toDF("doc_id", "text")
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts = count_tokens(docs, byte_bpe_path(), common_terms=3)
        partition_counts = (
            counts.groupBy(spark_partition_id(), "n_tokens").count().collect()
        )
    assert {row["n_tokens"] for row in partition_counts} == {len(library_ids(text))}
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 4000
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(made_up.edge_case_texts)
def test_encoding_matches_reference_tokenizer(texts):
    assert tokenizer().encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_tokens_do_not_cross_document_boundaries():
    texts = ["it'", "s <|endof", "text|> ", "we'r", "e", None, " ", "x" * 300, "y"]
    assert tokenizer().encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_dataframe(spark, []), queries.get_tokenizer_path("word_bpe_49k.json")
        )
