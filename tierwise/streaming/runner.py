"""Helpers for reading file streams and processing them in micro-batches.

After a restart, Spark replays an uncommitted batch with the same batch ID. Every job in this package
writes its output idempotently under that ID, which gives end-to-end exactly-once semantics.
No job sets a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierwise.session import setting
from tierwise.sources import files

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late the duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not cause skew.
    """

    def deduplicate_within_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger, batch size and partition settings for a streaming query.

    By default, the query processes all available files and stops, resuming from its checkpoint on the next
    call. Set ``every`` to an interval such as ``"30 seconds"`` to keep polling for new files.

    Every state store partition is checkpointed after each batch, so ``partitions`` should usually be lower
    than the session's shuffle partition count: about one per core. The count is fixed on the first run.
    """

    files_per_batch: int = 1000
    every: str | None = None
    partitions: int | None = None

    def _reader(self, spark: SparkSession, source_dir: str) -> DataStreamReader:
        if not files.exists(spark, source_dir):
            raise FileNotFoundError(f"There is no folder {source_dir} to follow.")
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def arrivals(
        self, spark: SparkSession, source_dir: str, schema: StructType
    ) -> DataFrame:
        """Read the Parquet files in ``source_dir`` as a stream."""
        return self._reader(spark, source_dir).schema(schema).parquet(source_dir)

    def arriving_text(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the text files in ``source_dir`` as a stream of lines."""
        return self._reader(spark, source_dir).text(source_dir)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``output_dir``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        spark = stream.sparkSession
        with setting(
            spark,
            _SHUFFLE_PARTITIONS_KEY,
            self.partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        ):
            query = writer.option(
                "checkpointLocation", files.join(output_dir, "progress")
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
