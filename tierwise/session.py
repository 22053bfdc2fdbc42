"""Spark session helpers, and the shared checkpoint directory where intermediate results survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def build_session(
    app_name: str = "tierwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Master, memory and partition settings come from the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state holds every visit id, so use RocksDB to keep it off the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Cross-validation reuses a few hundred generated classes in every fold.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of every column makes wide projections several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    The config is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            checkpoint_dir = files.TemporaryFolder(
                spark, tempfile.gettempdir(), "tierwise"
            ).path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return files.TemporaryFolder(spark, get_checkpoint_dir(spark), prefix).path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _round_trip_parquet(frame: DataFrame, directory: str) -> DataFrame:
    path = files.join(directory, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which enables column pruning and size statistics."""
    return _round_trip_parquet(frame, create_scratch_dir(frame.sparkSession, "table"))


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but clean up after the block so long-running streams do not leak files."""
    with files.TemporaryFolder(
        frame.sparkSession, get_checkpoint_dir(frame.sparkSession), "batch"
    ) as temp_dir:
        yield _round_trip_parquet(frame, temp_dir)


def repartition_small_table(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table with few input files across all cores, ahead of expensive per-row work.

    Such a table may be a single row group, which only one task can read. Larger tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= 2 * parallelism
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, id_col) if is_small else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so their Spark jobs overlap. Results keep the input order.

    Model fitting is a long sequence of short jobs, so fitting one model at a time leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
