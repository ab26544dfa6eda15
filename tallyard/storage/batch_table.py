"""A Parquet table with atomic batch updates.

Spark cannot overwrite a directory that it is reading, and a partial write must not corrupt the
table. Each update therefore writes to new directories and becomes visible once a small commit file
lists the table's current parts. Only one writer at a time is supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions import ColumnOrName, as_column
from tallyard.runtime import collect_distinct_labels, small_table
from tallyard.schema import as_schema, require_columns
from tallyard.storage.folder import HadoopDirectory

PARTITION = "partition"
_DEFAULT_PARTITION = "all"

# Maps each part (a directory or file) of a table to its min and max key, if recorded.
PartitionManifest = dict[str, list[int] | None]


class BatchTable:
    """A table stored as one directory per update and ``partition`` value.

    Updates may specify a batch ID. An update whose ID is already committed is skipped, which makes
    replays and restarts idempotent.

    No data is deleted unless ``tidy`` is set. In that case, parts written by this instance are
    deleted as soon as it replaces them, which breaks any reads still in progress.
    """

    part_is_file = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: ColumnOrName | None = None,
        tidy: bool = False,
    ):
        self._spark = spark
        self._tidy = tidy
        self._own_parts: set[str] = set()
        self._schema = as_schema(schema).toNullable()
        self._data = HadoopDirectory(spark, f"{path}/data")
        self._commits = HadoopDirectory(spark, f"{path}/commits")
        self._label = F.lit(_DEFAULT_PARTITION)
        if partition is not None:
            value = as_column(partition).cast("string")
            self._label = F.when(value != "", value).otherwise(self._label)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        return self._read(self._parts(partitions))

    def has_batch(self, batch_id: str | None) -> bool:
        """Return whether an update with this batch ID has been committed."""
        if not batch_id:
            return False
        return any(
            unquote(name.partition("-")[2]) == batch_id
            for name in self._commits.names()
        )

    def last_batch(self) -> str:
        """Return the latest commit's batch ID, or "" if it has none or there are no commits."""
        commits = self._commits.names()
        return unquote(commits[-1].partition("-")[2]) if commits else ""

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return collect_distinct_labels(df, self._label)

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows to the table."""
        if not self.has_batch(batch_id):
            self._commit(df, [], batch_id)

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table or the given partitions. ``df`` may read from the replaced data."""
        if not self.has_batch(batch_id):
            self._commit(df, self._parts(partitions), batch_id)

    def merge(
        self,
        keys_df: DataFrame,
        rewrite: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Apply ``rewrite`` to the parts containing any of the keys and replace only those."""
        if not self.has_batch(batch_id):
            affected_parts = self._parts_holding(keys_df)
            self._commit(rewrite(self._read(affected_parts)), affected_parts, batch_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Insert or replace rows, matching on the non-null key columns ``keys``."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.join(df, list(keys), "left_anti")
                .unionByName(df)
                .hint("rebalance")
            )

        self.merge(df.select(*keys), apply_upsert, batch_id)

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or uncommitted updates.

        A retention job can delete them while the table is idle.
        """
        all_dirs = {
            path
            for write_id in self._data.names()
            for path in self._folders_of(write_id)
        }
        referenced_dirs = {"/".join(part.split("/")[:2]) for part in self._parts()}
        return [self._path_of(path) for path in sorted(all_dirs - referenced_dirs)]

    def _commit(
        self, df: DataFrame, removed: Collection[str], batch_id: str | None
    ) -> None:
        require_columns(df, self._schema.names, f"rows for {self._data.path}")
        version, removed = len(self._commits.names()), set(removed)
        retained = {
            part: bounds
            for part, bounds in self._parts().items()
            if part not in removed
        }
        added = self._write(
            df.to(self._schema).withColumn(PARTITION, self._label), uuid4().hex
        )
        if len(self._commits.names()) != version:
            raise RuntimeError(f"{self._commits.path} was changed by another run")
        commit_name = f"{version:010d}-{quote(batch_id or '', '')}"
        self._commits.create_text(
            commit_name, json.dumps(retained | added, sort_keys=True)
        )
        if self._tidy:
            for part in self._own_parts & removed:
                self._data.remove(part)
            self._own_parts = (self._own_parts - removed).union(added)

    def _write(self, df: DataFrame, write_id: str) -> PartitionManifest:
        df.write.parquet(self._path_of(write_id), partitionBy=PARTITION)
        return dict.fromkeys(self._folders_of(write_id))

    def _read(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return small_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*map(self._path_of, parts))

    def _parts(self, partitions: Collection[str] | None = None) -> PartitionManifest:
        """Return the latest commit's manifest, optionally limited to the given partitions."""
        commits = self._commits.names()
        manifest = json.loads(self._commits.read_text(commits[-1])) if commits else {}
        return {
            part: bounds
            for part, bounds in manifest.items()
            if partitions is None
            or unquote(part.split("/")[1].partition("=")[2]) in partitions
        }

    def _candidates(self, keys_df: DataFrame) -> list[str]:
        """Return the parts that may contain any of the keys."""
        return list(self._parts())

    def _parts_holding(self, keys_df: DataFrame) -> list[str]:
        if not (parts := self._candidates(keys_df)):
            return []
        existing_df = self._read(parts).select(
            *keys_df.columns, self._part_of_row().alias("_part")
        )
        matched_df = existing_df.join(keys_df, keys_df.columns, "left_semi")
        return [
            unquote(uri)
            for uri in collect_distinct_labels(matched_df, "_part", bound=len(parts))
        ]

    def _part_of_row(self) -> Column:
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        return (
            relative_path
            if self.part_is_file
            else F.substring_index(relative_path, "/", 2)
        )

    def _folders_of(self, write_id: str) -> list[str]:
        names = self._data.names(write_id)
        return [
            f"{write_id}/{name}" for name in names if name.startswith(f"{PARTITION}=")
        ]

    def _path_of(self, part: str) -> str:
        return f"{self._data.path}/{part}"
