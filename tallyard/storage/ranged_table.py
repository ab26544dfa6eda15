"""A batch table that tracks each file's min and max key so updates can skip unaffected files."""

from bisect import bisect_right
from collections.abc import Callable
from math import inf, nextafter
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions import ColumnOrName
from tallyard.runtime import collect_distinct_labels
from tallyard.storage.batch_table import PARTITION, BatchTable, PartitionManifest

ROWS_PER_FILE = 500_000


class RangePartitionedTable(BatchTable):
    """Stores rows sorted by a numeric ``key``, in files of at most ``rows_per_file`` rows.

    If ``end_key`` is given, each row covers the inclusive range from ``key`` to ``end_key``.
    """

    part_is_file = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: ColumnOrName,
        end_key: ColumnOrName | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._key = key
        self._last_key = key if end_key is None else end_key
        self._rows_per_file = rows_per_file

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the files whose key range contains any key in the single-column ``keys_df``."""
        return self._read(self._candidates(keys_df))

    def rewrite_around(
        self,
        keys_df: DataFrame,
        rewrite: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Replace the rows that ``read_around`` returns with the result of ``rewrite`` on them."""
        if not self.has_batch(batch_id):
            affected_parts = self._candidates(keys_df)
            self._commit(rewrite(self._read(affected_parts)), affected_parts, batch_id)

    def _write(self, df: DataFrame, write_id: str) -> PartitionManifest:
        ranged_df = df.repartitionByRange(PARTITION, self._key)
        writer = ranged_df.sortWithinPartitions(PARTITION, self._key).write.partitionBy(
            PARTITION
        )
        writer.option("maxRecordsPerFile", self._rows_per_file).parquet(
            self._path_of(write_id)
        )
        if not (partition_dirs := self._folders_of(write_id)):
            return {}
        grouped_by_file = self._read(partition_dirs).groupBy(self._part_of_row())
        key_ranges = grouped_by_file.agg(
            F.min(self._key), F.max(self._last_key)
        ).collect()
        return {unquote(uri): [low, high] for uri, low, high in key_ranges}

    def _candidates(self, keys_df: DataFrame) -> list[str]:
        """Prune files by bucketing keys on the file bounds, collecting only non-empty buckets."""
        key_ranges = {
            part: list(map(float, bounds)) for part, bounds in self._parts().items()
        }
        if not key_ranges:
            return []
        bounds = {
            edge
            for low, high in key_ranges.values()
            for edge in (low, nextafter(high, inf))
        }
        splits = [-inf, *sorted(bounds), inf]
        bucketizer = Bucketizer(splits=splits, inputCol="key", outputCol="stretch")
        bucketed_df = bucketizer.transform(keys_df.toDF("key").dropna())
        bucket_starts = [
            splits[int(i)]
            for i in collect_distinct_labels(bucketed_df, "stretch", len(splits))
        ]
        return [
            part
            for part, (low, high) in key_ranges.items()
            if (index := bisect_right(bucket_starts, high))
            and bucket_starts[index - 1] >= low
        ]
