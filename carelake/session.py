"""Session configuration, shared scratch storage and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carelake import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correctness: source timestamps are UTC with no explicit time zone, and JSON objects
# with duplicate keys must still parse, keeping the last value for each key.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JVM case mapping works as well as ICU's and avoids seconds of initialization per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Files, directories and small tasks have far less overhead in local mode than on a cluster.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Static configuration that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to keep generated code cached between micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    app_name: str = "carelake", settings: dict | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from the launcher or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's required settings and any unset defaults to a session."""
    defaults = dict(DEFAULT_SETTINGS)
    if is_local_mode(spark):
        defaults |= SINGLE_MACHINE_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in a single local process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage as Parquet and read it back.

    The checkpoint truncates lineage and survives executor loss. Parquet also gives downstream
    steps column pruning and accurate sizes for join planning. The files are kept until the
    application ends or the enclosing `scratch_space` exits.
    """
    spark = df.sparkSession
    if scratch_dir := _scratch_folder.get():
        df.write.parquet(path := f"{scratch_dir}/step-{uuid.uuid4().hex}")
    else:
        path = filesystem.write_session_folder(
            spark, shared_folder(spark), df.write.parquet
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope `materialize` checkpoints to a temporary directory that is deleted on exit."""
    with filesystem.temporary_folder(spark, shared_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse by actions inside the block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use all cores for costly per-row work; leave large scans as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
