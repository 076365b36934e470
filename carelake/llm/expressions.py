"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, crc32, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions across lambdas, and duplicates expressions during
    predicate pushdown. An array referenced inside a lambda would otherwise be recomputed for each
    of its elements.
    """
    return transform(array(value), func)[0]


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` is `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
