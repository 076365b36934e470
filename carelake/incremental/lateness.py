"""Profile late-arriving app events to size the lookback window for incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from carelake.functions.numbers import percentage
from carelake.functions.times import DAY, HOUR, MINUTE, WEEK, seconds_between
from carelake.operators.running import max_before, with_running_aggregates

# Inclusive upper bound of each bucket, in seconds. Anything later goes in `longer`.
LATENESS_BUCKETS = {
    "on_time": 0,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}


def lateness_profile(app_logs: DataFrame) -> DataFrame:
    """Bucket events by their lag behind the maximum preceding timestamp in `id_log` order."""
    events = app_logs.select("id_log", "timestamp")
    with_running_max = with_running_aggregates(
        events, [], ["id_log"], newest=max_before(col("timestamp"))
    )
    lateness = greatest(seconds_between("timestamp", "newest"), lit(0))
    bucket_matches = [
        when(lateness <= limit, name) for name, limit in LATENESS_BUCKETS.items()
    ]
    buckets = with_running_max.groupBy(
        coalesce(*bucket_matches, lit("longer")).alias("bucket")
    ).agg(count("*").alias("events"), F.max(lateness).alias("max_seconds"))
    global_window = Window.partitionBy()
    cumulative_count = F.sum("events").over(global_window.orderBy("max_seconds"))
    total = F.sum("events").over(global_window)
    return buckets.withColumn("cumulative_pct", percentage(cumulative_count, total))
