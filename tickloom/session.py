"""Spark session configuration, checkpointing and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import tickloom

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Hours, dates and timestamp strings without a time zone are all UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 carries no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the last value of a duplicate JSON key instead of failing to parse the whole response.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by a high-volume coin, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a high-volume coin's ticks into sessions before they are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A batch of long strings takes many times more memory once Python has tokenized it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets streams, which each run in a session of their own, share compiled query code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # Streams keep one state store per shuffle partition; the default 200 overload one machine.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    # Serialize the few NumPy helpers with their tasks, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(tickloom)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tickloom/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, so all downstream steps read identical rows."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as compressed Parquet, so the query planner knows its actual size.

    A checkpoint inherits the size estimate of its plan, and a join multiplies estimates. In a loop
    even their digit count grows exponentially, so iterative joins must truncate lineage this way.
    """
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce by size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, waiting for all of them before raising any failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
