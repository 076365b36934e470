"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

# Session config for the row count above which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.carelake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Keys outside the top N by row count hold too small a share of the rows to cause straggler tasks.
_MAX_HOT_KEYS = 4096


def hot_key_filter(key_counts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching hot keys from each key's row `count`; None if no key is hot.

    Keys are compared by hash. Collisions are harmless because the predicate only selects between
    two execution paths that produce the same result.
    """
    threshold = int(
        key_counts.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(*keys)
    hot_key_counts = key_counts.filter(col("count") > threshold).select(
        key_hash, "count"
    )
    hot_hashes = [
        row[0] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
