"""A persistent table holding the current version of each work item."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.work_items import get_latest_rows, is_open
from tallyard.runtime import run_concurrently
from tallyard.schema import INCIDENTS, require_columns
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.ranged_table import ROWS_PER_FILE, RangePartitionedTable

log = logging.getLogger(__name__)


class WorkItemStore:
    """Upserts extracts by id. Merges are idempotent and independent of batching and order.

    Finished items are partitioned by month, and open items have their own partition. Each file
    covers a range of ids. A merge scans only the files whose range covers an incoming id, and
    rewrites only those that actually contain one.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self._spark = spark
        self._items = RangePartitionedTable(
            spark,
            f"{path}/items",
            INCIDENTS,
            key="id",
            rows_per_file=rows_per_file,
            partition=F.when(is_open(), "open").otherwise(F.col("report_month")),
        )
        self._without_id = BatchTable(
            spark, f"{path}/without_id", INCIDENTS, "report_month"
        )

    def merge(self, incidents: DataFrame, batch: str = "a batch") -> None:
        """Upsert rows by id and quarantine rows with a null id.

        Both steps deduplicate by content, so a batch can be replayed, even with additional rows or
        different boundaries. The ``batch`` name is used only for logging.
        """
        require_columns(incidents, INCIDENTS.names, "incidents")
        incoming = incidents.select(*INCIDENTS.names)

        def merge_latest(existing: DataFrame) -> DataFrame:
            return get_latest_rows(existing.unionByName(incoming))

        steps = {
            "items": partial(
                self._items.merge, incoming.select("id").distinct(), merge_latest
            ),
            "without_id": partial(
                self._set_aside, incoming.filter(F.col("id").isNull())
            ),
        }
        run_concurrently(self._spark, steps)
        log.info("merged %s", batch)

    def reset(self, ids: DataFrame, versions: DataFrame, batch: str) -> None:
        """Overwrite each id with its latest row in ``versions``, even if the stored row is newer.

        Ids with no row in ``versions`` are deleted. A batch whose name has already been applied is
        skipped.
        """

        def replace_versions(existing: DataFrame) -> DataFrame:
            latest_versions = get_latest_rows(versions.select(*INCIDENTS.names))
            return existing.join(ids, "id", "left_anti").unionByName(latest_versions)

        self._items.merge(ids, replace_versions, batch)

    def has_batch(self, batch: str) -> bool:
        """Return whether a ``reset`` with this batch name has been applied."""
        return self._items.has_batch(batch)

    def read(self) -> DataFrame:
        """Return the current row for each id."""
        return self._items.read()

    def rows_without_id(self) -> DataFrame:
        """Return the quarantined null-id rows.

        Each row is repeated as many times as its highest count in any single batch.
        """
        return self._without_id.read()

    def _set_aside(self, rows: DataFrame) -> None:
        if months := self._without_id.partitions_of(rows):
            self._without_id.append(rows.exceptAll(self._without_id.read(months)))
