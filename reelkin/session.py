"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

# Maximum tasks per stage. If there are more groups than this, each task processes several.
MAX_TASKS = 100_000

_STREAMING = "org.apache.spark.sql.execution.streaming"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text compresses well and is expensive to process, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Capturing call sites adds about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow generated code to be reused across micro-batches and training runs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CLUSTER_SETTINGS = {
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Deduplication state covers every message seen, so it does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without its native library, Hadoop spawns a process for each local file that it creates or
# renames. These settings avoid checksum sidecar files and the extra lookups on each rename.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def cluster_session(app_name: str = "reelkin") -> SparkSession.Builder:
    """Configure a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(
        map=SETTINGS | CLUSTER_SETTINGS
    )


def local_session(cores: int, app_name: str = "reelkin") -> SparkSession.Builder:
    """Configure a session that runs in local mode."""
    settings = SETTINGS | LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
    return (
        SparkSession.builder.appName(app_name)
        .master(f"local[{cores}]")
        .config(map=settings)
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reelkin-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Parquet so the optimizer has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. An iterative self-join would
    square that estimate on every iteration, eventually stalling query planning.
    """
    spark = df.sparkSession
    path = work_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to improve core utilization.

    Waits for all steps to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Rebalance a scan with too few splits to keep cores busy during expensive per-row work."""
    has_few_splits = df.rdd.getNumPartitions() <= splits_per_core * core_count(
        df.sparkSession
    )
    return df.hint("rebalance") if has_few_splits else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return a partition count for stages that are expensive relative to their input size.

    Adaptive query execution coalesces partitions by size, which would limit their parallelism.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    cores = core_count(spark)
    return max(cores, min(int(shuffle_partitions), 4 * cores))
