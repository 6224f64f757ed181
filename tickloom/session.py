"""SparkSession setup, scoped configuration overrides and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Approximate compressed shuffle size of a row with a few string, timestamp and numeric columns.
SHUFFLED_ROW_BYTES = 32

# Headroom for rows that expand from a Parquet file or a shuffle of few columns into full records.
RECORD_EXPANSION_FACTOR = 4

# These do not affect results; they speed up jobs, make output easier to read and clean up checkpoints.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the launcher's value."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    return _get_conf_bytes(spark, TASK_BYTES_SETTING)


def estimate_rows_per_task(spark: SparkSession) -> int:
    """Estimate the number of rows per task after a rebalance."""
    return max(get_target_task_bytes(spark) // SHUFFLED_ROW_BYTES, 1)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce scan and shuffle partition sizes so that each task can sort and store its own records."""
    task_bytes = get_target_task_bytes(spark) // RECORD_EXPANSION_FACTOR
    split_bytes = min(task_bytes, _get_conf_bytes(spark, SPLIT_BYTES_SETTING))
    return scoped_settings(
        spark,
        {TASK_BYTES_SETTING: str(task_bytes), SPLIT_BYTES_SETTING: str(split_bytes)},
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, below the one named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. On a cluster, a local temporary
    folder would disappear with its executor, so that case is refused.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
