"""Helpers for materializing intermediate tables and running Python code on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tierwise.session import create_scratch_dir, setting, get_checkpoint_dir
from tierwise.sources import files

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Its shuffle files are cleaned up immediately."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage for the lifetime of the application."""
    return materialize_to_parquet(
        df, files.join(create_scratch_dir(df.sparkSession, "result"), "rows")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to shared storage. The tables are deleted on exit.

    Each call truncates the lineage, so losing an executor only requires recomputing its part of the current step.
    """
    table_ids = count()
    with files.TemporaryFolder(spark, get_checkpoint_dir(spark), "work") as folder:
        yield lambda df: materialize_to_parquet(
            df, files.join(folder, str(next(table_ids)))
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors, and limit Arrow batches to 4 MB unless the session sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    package_dir = Path(__file__).parents[1]
    # A library imported from an archive was submitted with --py-files and is already on the executors.
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = files.join(create_scratch_dir(spark, "library"), "tierwise-sources.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def make_batched_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap a per-document ``function`` in an Arrow UDF that applies it to each row of a batch."""
    prepare_executors(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(apply, result_type)
