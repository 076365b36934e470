"""A blocked Bloom filter stored as a DataFrame, so no single node has to build or hold all of it.

Each key sets a few bits in one 64-bit word. Building the filter therefore takes one aggregation,
and probing it takes one equi-join: a broadcast join up to a size threshold, a shuffle join above it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from carelake.operators.dedup import find_duplicate_keys

# Two bytes per key gives a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# Covers 32 million keys and takes a few hundred megabytes as a broadcast hash table.
_MAX_BROADCAST_WORDS = 8_000_000


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, pos) for pos in positions],
    )


def build_bloom_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for up to `capacity` keys.

    Returns one row per non-zero word: its index (`word`), its `bits` and the filter size (`words`).
    """
    num_words = max(1, math.ceil(capacity / KEYS_PER_WORD))
    return df.groupBy(_word_index(key, num_words).alias("word")).agg(
        bit_or(_bit_mask(key)).alias("bits"), lit(num_words).cast("long").alias("words")
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter.

    A few absent keys are missed because of false positives.
    """
    first_row = bloom_filter.first()
    if first_row is None:
        return df
    return (
        _probe_bloom_filter(df, key, bloom_filter, first_row.words)
        .filter("_absent")
        .drop("_absent")
    )


def split_duplicate_candidates(
    df: DataFrame, key: str, num_words: int = 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and duplicate candidates.

    Null is treated as a regular key value. Only key hashes are shuffled, and the Bloom filter of
    duplicate hashes has at most `num_words` rows. An undersized filter yields more candidates.
    `df` is scanned three times, so it should be materialized first.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_filter = build_bloom_filter(
        find_duplicate_keys(hashed, "_hash"), "_hash", num_words * KEYS_PER_WORD
    )
    probed = _probe_bloom_filter(hashed, "_hash", duplicate_filter, num_words)
    is_unique = col("_absent")
    return probed.filter(is_unique).select(*df.columns), probed.filter(
        ~is_unique
    ).select(*df.columns)


def _probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    if num_words <= _MAX_BROADCAST_WORDS:
        bloom_filter = broadcast(bloom_filter)
    probed = df.withColumn("word", _word_index(key, num_words)).join(
        bloom_filter, "word", "left"
    )
    missing_bits = _bit_mask(key).bitwiseAND(bitwise_not(zeroifnull("bits")))
    return probed.select(*df.columns, (missing_bits != 0).alias("_absent"))
