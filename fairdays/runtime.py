"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fairdays import filesystem

DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SESSION_DEFAULTS = {
    DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Thresholds that a session can override: the maximum size in bytes of a broadcast lookup table,
# and the row count above which a group counts as skewed and may be split across tasks.
BROADCAST_BYTES_CONF = "spark.fairdays.broadcastBytes"
SKEW_THRESHOLD_ROWS_CONF = "spark.fairdays.hotGroupRows"
_DEFAULT_LIMITS = {BROADCAST_BYTES_CONF: 32 << 20, SKEW_THRESHOLD_ROWS_CONF: 50_000}

_MAX_CONCURRENT_JOBS = 16

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_MAX_PARTITION_BYTES = 16 << 20

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("fairdays")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def limit_input_split_size(spark: SparkSession) -> None:
    """Cap input splits at 16 MB, unless the session sets its own limit.

    Tasks sort their input before deduplicating or writing monthly partitions, and observations
    take about 15 times their Parquet size in memory. Spark's 128 MB default would need 2 GB.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, _MAX_PARTITION_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors must be able to access.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session may leave it unset and
    falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by all executors"
                )
            shared_dir = tempfile.mkdtemp(prefix="fairdays-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet, for results that are large or benefit from column pruning.

    Iterative self-joins also need this. A checkpoint retains Spark's size estimate, which each
    iteration multiplies until query planning stalls; reading back from files resets it.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``stage``, for rows that are only needed inside the block."""
    spark = rows.sparkSession
    with filesystem.staging_folder(
        spark, f"{get_shared_dir(spark)}/stage"
    ) as staging_dir:
        yield _materialize_to_parquet(rows, staging_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_configured_limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for ``BROADCAST_BYTES_CONF`` or ``SKEW_THRESHOLD_ROWS_CONF``."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def _materialize_to_parquet(rows: DataFrame, new_dir: str) -> DataFrame:
    rows.write.mode("append").parquet(new_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(new_dir)
