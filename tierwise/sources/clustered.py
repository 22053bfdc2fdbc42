"""Hash-bucketed copies of large tables, so that a small batch reads only the buckets it needs."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tierwise.functions.columns import named
from tierwise.operators.joins import filter_by_incoming_keys
from tierwise.session import create_small_dataframe
from tierwise.sources import files
from tierwise.sources.versioned import VersionedFolders

ROWS_PER_CLUSTER = 50_000
MAX_BUCKETS = 100_000

_LAYOUT_FILE = "_layout.json"


def _compute_bucket_id(key: str, n_clusters: int) -> Column:
    return pmod(xxhash64(named(key)), lit(n_clusters))


class BucketedCopy(VersionedFolders):
    """A copy of the table returned by ``read``, deduplicated on ``key`` and partitioned by its hash bucket.

    The copy persists across restarts. It is rebuilt only when the files matching ``source_pattern`` change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        source_pattern: str,
        read: Callable[[], DataFrame],
    ):
        super().__init__(spark, folder)
        self.key = key
        self._source_pattern = source_pattern
        self._read = read

    def _layout(self, version: int) -> dict:
        return files.read_json(self.spark, files.join(self.path(version), _LAYOUT_FILE))

    def _write(self, version: int, fingerprint: str) -> None:
        keyed_df = self._read().select(
            named(self.key).alias("key"), struct("*").alias("row")
        )
        n_clusters = min(
            max(1, math.ceil(keyed_df.count() / ROWS_PER_CLUSTER)), MAX_BUCKETS
        )
        bucketed_df = keyed_df.dropDuplicates(["key"]).select(
            "row", _compute_bucket_id("key", n_clusters).alias("cluster")
        )
        bucketed_df.repartition("cluster").write.mode("overwrite").partitionBy(
            "cluster"
        ).parquet(self.path(version))
        layout = {
            "source": fingerprint,
            "n_clusters": n_clusters,
            "schema": bucketed_df.select("row").schema.jsonValue(),
        }
        files.write_json(
            self.spark, files.join(self.path(version), _LAYOUT_FILE), layout
        )
        self.finish(version)
        self.retire(before=version)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Look up the row for each key in a materialized batch, reading only the buckets for those keys."""
        version, fingerprint = max(
            self.versions(), default=-1
        ), files.compute_fingerprint(self.spark, self._source_pattern)
        if version < 0 or self._layout(version)["source"] != fingerprint:
            version += 1
            self._write(version, fingerprint)
        layout = self._layout(version)
        keys = batch_df.select(named(self.key))
        bucket_ids = (
            keys.select(_compute_bucket_id(self.key, layout["n_clusters"]))
            .distinct()
            .collect()
        )
        bucket_dirs = (
            files.join(self.path(version), f"cluster={bucket_id}")
            for (bucket_id,) in bucket_ids
        )
        paths = [path for path in bucket_dirs if files.exists(self.spark, path)]
        schema = StructType.fromJson(layout["schema"])
        bucketed_df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )
        return filter_by_incoming_keys(
            bucketed_df.select("row.*"), keys.distinct(), self.key
        )
