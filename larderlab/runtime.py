"""Spark session helpers for scratch storage, checkpointing, partitioning and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import dirname, normpath
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Defaults for sessions created by this package. Job correctness does not depend on them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one row per food, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Maximum rows per task for compute-intensive stages.
ROWS_PER_TASK = 500_000

# In this range of rows per core, a table could use every core, but Spark would not split it.
_FEW_ROWS, _ENOUGH_ROWS = 10_000, 50_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of the package defaults."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("larderlab").config(map=options).getOrCreate()


def _is_direct_child(uri: str | None, directory: str) -> bool:
    """Check if ``uri`` is directly under ``directory``, ignoring the scheme and host Spark adds."""
    parent = dirname(urlsplit(uri or "").path)
    return bool(uri) and parent.endswith(normpath(urlsplit(directory).path or "/"))


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not _is_direct_child(current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="larderlab-"))
        elif not current_dir:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path in the shared scratch directory."""
    return str(output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}").rstrip(
        "/"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return it with its row count, used to size the next stage."""
    checkpointed_df = materialize(frame)
    return checkpointed_df, checkpointed_df.count()


def materialize_partitioned(frame: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``frame`` as partitioned Parquet to enable partition pruning."""
    path = resolve_output_dir(frame.sparkSession, None)
    frame.write.partitionBy(partition_col).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_deterministic(
    frame: DataFrame, unique_key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Materialize ``frame`` with partitioning and row order determined only by ``unique_key``."""
    return materialize(
        frame.repartition(num_partitions, *unique_key).sortWithinPartitions(*unique_key)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for an iterative computation and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows_per_task: int
) -> int:
    """Choose a partition count for compute-intensive work.

    Spark sizes partitions by bytes, which yields too few for such work. Use every core once there
    are ``min_rows_per_task`` rows for each, and cap tasks at ``ROWS_PER_TASK`` rows.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(num_rows / ROWS_PER_TASK))


def repartition_for_parallelism(frame: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition ``frame`` if Spark's size-based partitioning would leave cores idle."""
    num_tasks = choose_num_partitions(frame.sparkSession, estimated_rows, _FEW_ROWS)
    return (
        frame.repartition(num_tasks)
        if 1 < num_tasks and estimated_rows < _ENOUGH_ROWS * num_tasks
        else frame
    )


def repartition_by_keys(
    frame: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition up to ``max_rows`` rows by ``keys`` to bound task size in joins and aggregations.

    Narrow rows compress so well that size-based partitioning puts many millions in a single task.
    """
    return frame.repartition(
        choose_num_partitions(frame.sparkSession, max_rows, _ENOUGH_ROWS), *keys
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
