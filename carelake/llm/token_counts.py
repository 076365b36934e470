"""Count tokens per document without materialising its token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carelake.llm.arrays import TokenizedTexts
from carelake.llm.batches import map_column
from carelake.llm.byte_bpe import broadcast_tokenizer
from carelake.llm.vocabulary import COMMON_TERMS, sum_over_terms, term_counts
from carelake.session import materialize


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_terms: int = COMMON_TERMS
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_pre_tokens` per row, including duplicates.

    Tokens are counted once per distinct pre-token in the corpus, and `sum_over_terms` joins those
    counts to each document's pre-token frequencies. Null text is treated as empty, and long texts
    are not truncated. An added token that appears in the text counts as one token; no special
    tokens are prepended or appended.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pre_tokenize(texts: pa.Array) -> TokenizedTexts:
        return tokenizer.value.pre_tokens(texts)

    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer.value.pieces(pre_tokens).value_lengths().cast(pa.int64())

    n_subwords = map_column("term", count_subwords, "long")
    vocabulary = materialize(
        term_counts(docs, pre_tokenize).withColumn("value", n_subwords)
    )
    return sum_over_terms(docs, pre_tokenize, vocabulary, common_terms).select(
        "doc_id",
        "n_bytes",
        col("total").alias("n_tokens"),
        col("n_terms").alias("n_pre_tokens"),
    )
