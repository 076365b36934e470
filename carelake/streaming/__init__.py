"""Structured Streaming jobs that incrementally update stored tables.

Records can be months late, duplicated, or affected by years of clock skew, so any watermark would
drop data. The jobs therefore keep their state in tables partitioned by event time instead of
Spark's state store. Each micro-batch reads the affected partitions and recomputes only the results
that its rows can change. Commits are keyed by batch ID, so replaying a micro-batch after a restart
is idempotent.
"""
