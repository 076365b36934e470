"""Split a change feed into batches and update only the affected partitions of aggregate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from carelake.operators.joins import anti_join
from carelake.session import cached
from carelake.sinks.stored_table import StoredTable

INITIAL_BATCH = "initial"
_BATCH_NAME = re.compile(r"up_to_(-?\d+)_changes_(\d+)")

Combine = Callable[[DataFrame], DataFrame]


def split_feed_into_batches(
    feed: DataFrame, num_batches: int, applied_batches: Iterable[str] = ()
) -> Iterator[tuple[str, DataFrame]]:
    """Split unprocessed changes into at most `num_batches` named ID ranges.

    `applied_batches` must be ordered newest first. Each name encodes the batch's high-water mark
    (its last `id_cambio`) and the cumulative change count. If that count no longer matches, a
    change with an older ID has arrived late, and the entire feed is split again.
    """
    change_id = col("id_cambio")
    ids = feed.select(change_id).distinct()
    if latest_match := next(
        filter(None, map(_BATCH_NAME.fullmatch, applied_batches)), None
    ):
        high_water_mark, expected_count = map(int, latest_match.groups())
        if ids.filter(change_id <= high_water_mark).count() == expected_count:
            feed = feed.filter(change_id > high_water_mark)

    min_id, max_id = feed.agg(F.min(change_id), F.max(change_id)).first()
    if min_id is None:
        return
    width = (max_id - min_id) // num_batches + 1
    ranges = [
        (low, min(low + width - 1, max_id)) for low in range(min_id, max_id + 1, width)
    ]
    cumulative_counts = ids.agg(
        *[count_if(change_id <= high) for _, high in ranges]
    ).first()
    for (low, high), count in zip(ranges, cumulative_counts):
        yield f"up_to_{high}_changes_{count}", feed.filter(change_id.between(low, high))


def merge_totals(
    table: StoredTable, totals: DataFrame, combine: Combine, batch_id: str
) -> None:
    """Merge partial aggregates into an aggregate table, using `combine` to sum each group."""
    if table.has_applied(batch_id):
        return
    affected_partitions = table.partitions_of(totals)
    existing = table.read(affected_partitions, if_new=totals.schema)
    table.replace(combine(totals.unionByName(existing)), batch_id, affected_partitions)


def pending_batches(source: StoredTable, derived: StoredTable) -> list[str]:
    """Return batches applied to `source` but not `derived`, e.g. after a crash between commits."""
    newest_first = takewhile(
        lambda batch_id: not derived.has_applied(batch_id), source.applied_batches()
    )
    return list(newest_first)[::-1]


def replace_rows_by_key(
    table: StoredTable, updates: DataFrame, key: str, batch_id: str
) -> None:
    """Upsert `updates` by key. The rows they replace must be in the same partitions."""
    with cached(updates):
        affected_partitions = table.partitions_of(updates)
        unchanged = anti_join(
            table.read(affected_partitions, if_new=updates.schema), updates, key
        )
        table.replace(updates.unionByName(unchanged), batch_id, affected_partitions)
