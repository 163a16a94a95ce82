"""SparkSession setup and helpers for checkpointing, scratch directories and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SPARK_CONF = {
    # Generated code for fifty columns exceeds the JVM's JIT size limit and would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every ID seen. Use RocksDB so it does not have to fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STEP_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch_of_step")


def build_session(
    app_name: str = "doorstep", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with `SPARK_CONF` and `extra_conf`; spark-submit sets master and memory."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SPARK_CONF | dict(extra_conf or {})
    )
    return builder.getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, the shared directory accessible to every cluster node.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="doorstep-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory to use as a default output location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate results, which are deleted on application exit."""
    path = f"{_create_scratch_root(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"
    _STEP_SCRATCH_DIRS.get([]).append(path)
    return path


@cache
def _create_scratch_root(context: SparkContext, shared: str) -> str:
    """Create a per-application scratch root so cleanup never deletes other applications' files."""
    root = f"{shared}/scratch-{uuid.uuid4().hex}"
    path = context._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return root


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_wide(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet so downstream reads benefit from column pruning."""
    path = create_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_with_scratch_cleanup(
    step: Callable[[], DataFrame],
    materialiser: Callable[[DataFrame], DataFrame] = materialise_wide,
) -> DataFrame:
    """Run `step`, save its result with `materialiser`, then delete the step's scratch data."""
    token = _STEP_SCRATCH_DIRS.set(scratch_dirs := [])
    try:
        df = step()
    finally:
        _STEP_SCRATCH_DIRS.reset(token)
    result_df = materialiser(df)
    context = df.sparkSession.sparkContext
    for path in map(context._jvm.org.apache.hadoop.fs.Path, scratch_dirs):
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result_df


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` by its first column (an ID) if it has too few partitions.

    Inputs that already have enough partitions are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = 2 * df.rdd.getNumPartitions() <= parallelism
    return df.repartition(parallelism, df.columns[0]) if needs_repartition else df


def repartition_fixed(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data to a fixed count that AQE will not coalesce."""
    spark = rows.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *columns
    )
