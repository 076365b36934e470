"""Corpus term counts and per-document sums of term values."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carelake.llm.arrays import TokenizedTexts, to_list_array, ragged_indices
from carelake.llm.batches import map_slices
from carelake.operators.joins import lookup_join

Splitter = Callable[[pa.Array], TokenizedTexts]

COMMON_TERMS = 2**18
_LONGEST_COMMON_TERM = 64


def text_key() -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return F.hash("text").alias("text_key")


def term_counts(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return each distinct `term` in the corpus with its `count`."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        terms = tokenize(batch["text"])
        counts = np.bincount(terms.codes, minlength=len(terms.distinct))
        return {"term": terms.distinct, "count": counts}

    partial_counts = map_slices(
        docs.select("text"), count_terms, "term string, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def sum_over_terms(
    docs: DataFrame,
    tokenize: Splitter,
    vocabulary: DataFrame,
    broadcast_limit: int = COMMON_TERMS,
) -> DataFrame:
    """Join each row's term frequencies to a stored `vocabulary` of `term`, `count` and `value`.

    Returns one row per input row with `doc_id`, `text_key`, `n_bytes`, `n_terms`, `n_known` (the
    number of in-vocabulary terms) and `total` (the sum of their values).

    At most `broadcast_limit` of the most frequent terms, each up to 64 bytes, are broadcast for a
    map-side join. They cover most of any corpus and all of its hot keys. The remaining terms are
    shuffle-joined to the full vocabulary, so the limit never affects the result.
    """
    common = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_terms(vocabulary, broadcast_limit)
    )

    def aggregate_batch(batch: pa.RecordBatch) -> dict:
        terms = tokenize(batch["text"])
        indices = pc.index_in(terms.distinct, common.value["term"])
        is_common = indices.is_valid().to_numpy(zero_copy_only=False)
        values = common.value["value"].take(indices).fill_null(0).to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64()),
            "n_terms": terms.lengths,
            "n_known": terms.sum(is_common),
            "total": terms.sum(values),
            "rare": _term_frequencies(terms, ~is_common),
        }

    id_type = dict(docs.dtypes)["doc_id"]
    value_type = dict(vocabulary.dtypes)["value"]
    partials = map_slices(
        docs.select("doc_id", text_key(), "text"),
        aggregate_batch,
        f"doc_id {id_type}, text_key int, n_bytes long, n_terms long, n_known long,"
        f" total {value_type}, rare array<struct<term string, frequency long>>",
    )

    # Aggregate and re-expand duplicate rows per partition so no single task receives them all.
    partials = partials.withColumn("part", spark_partition_id())
    keys = ["doc_id", "text_key", "part"]

    # Shuffle each row's partial sums with its rare terms, under a hashed dummy term to avoid skew.
    dummy = struct(F.hex(xxhash64(*keys)).alias("term"), lit(None).alias("frequency"))
    entries = partials.select("*", inline(concat("rare", array(dummy))))
    doc_stats = when(
        isnull("frequency"), struct("n_bytes", "n_terms", "n_known", "total")
    )
    entries = entries.select(*keys, "term", "frequency", doc_stats.alias("own"))

    known_frequency = when(isnotnull("value"), col("frequency"))
    sums = (
        lookup_join(entries, vocabulary.select("term", "value"), "term")
        .groupBy(*keys)
        .agg(
            count("own").alias("copies"),
            F.max("own.n_bytes").alias("n_bytes"),
            F.max("own.n_terms").alias("n_terms"),
            F.sum(coalesce("own.n_known", known_frequency)).alias("n_known"),
            F.sum(coalesce("own.total", col("frequency") * col("value"))).alias(
                "total"
            ),
        )
    )
    return sums.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "text_key",
        "n_bytes",
        "n_terms",
        (col("n_known") / col("copies")).cast("long").alias("n_known"),
        (col("total") / col("copies")).cast(value_type).alias("total"),
    )


def _most_frequent_terms(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` top terms, using a histogram cutoff to avoid a large one-task sort."""
    eligible = vocabulary.filter(octet_length("term") <= _LONGEST_COMMON_TERM)
    log_bucket = floor(8 * log2("count"))
    histogram = sorted(eligible.groupBy(log_bucket).count().collect(), reverse=True)
    totals = itertools.accumulate(num_terms for _, num_terms in histogram)
    cutoff = next(
        (bucket for (bucket, _), total in zip(histogram, totals) if total > limit), -1
    )
    return (
        eligible.filter(log_bucket > cutoff)
        .select("term", "value")
        .toArrow()
        .combine_chunks()
    )


def _term_frequencies(terms: TokenizedTexts, term_mask: np.ndarray) -> pa.ListArray:
    """Return per-document frequencies of the terms selected by `term_mask`."""
    row_ids, _ = ragged_indices(terms.lengths)
    selected = term_mask[terms.codes]
    pairs, counts = np.unique(
        row_ids[selected] << 32 | terms.codes[selected], return_counts=True
    )
    decoded = terms.distinct.take(pairs & 0xFFFFFFFF)
    entries = pa.StructArray.from_arrays(
        [decoded, pa.array(counts)], ["term", "frequency"]
    )
    return to_list_array(
        entries, np.searchsorted(pairs >> 32, np.arange(len(terms.offsets)))
    )
