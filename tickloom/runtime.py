"""SparkSession setup and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48
SMALL_SHARE_BYTES = 16 * 1024 * 1024

# Performance tuning only: these settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Small shuffles still produce many output files, so let them use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Without this cap, listing staged files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Nightly jobs run many short queries. These three settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tickloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result is reused and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reread(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`materialize` for iterative self-joins.

    A checkpoint retains Spark's size estimate, which each self-join squares until query planning hangs. Reading
    Parquet from the shared directory resets the estimate to the actual size.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before an expensive per-row transformation.

    A small, well-compressed input may be a single row group, which only one task can read. An input large enough
    to use all cores is returned unchanged, so there is no extra shuffle at scale.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if estimate_size_bytes(df) < num_cores * SMALL_SHARE_BYTES
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's measured size is within the broadcast threshold."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    return (
        df.agg(F.sum(octet_length(row_text) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size fits. Otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
