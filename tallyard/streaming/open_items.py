"""Maintain a live backlog of open work items per agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import usable_serial
from tallyard.functions.text import is_lock_message
from tallyard.operators.enrichment import Taxonomy, categorize
from tallyard.operators.work_items import is_open, version_order_columns
from tallyard.rules import TAXONOMY
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from tallyard.streaming.job import MergingStreamJob

_ITEMS_SCHEMA = "id bigint, agent string, task_text string, start_date double"
_BACKLOG_SCHEMA = (
    "agent string, category string, open_items bigint, oldest_start double"
)


class OpenItemStream(MergingStreamJob):
    """Tracks items as later extracts close or reassign them, ignoring stale versions that arrive late.

    The state store holds the latest row per ID. The target table holds only open items, and a
    batch rewrites only the files that contain one of its IDs. With ``tidy``, a run deletes its
    own files once it has replaced them.
    """

    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        taxonomy: Taxonomy = TAXONOMY,
        rows_per_file: int = ROWS_PER_FILE,
        tidy: bool = False,
    ):
        super().__init__(spark, path)
        self._taxonomy = taxonomy
        self._items = RangePartitionedTable(
            spark,
            f"{path}/items",
            _ITEMS_SCHEMA,
            key="id",
            rows_per_file=rows_per_file,
            tidy=tidy,
        )
        self._board = BatchTable(spark, f"{path}/board", _BACKLOG_SCHEMA, tidy=tidy)

    def changes(self, stream: DataFrame) -> DataFrame:
        is_open_item = is_open() & ~is_lock_message("work_item_text")
        return (
            stream.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max(F.struct(*version_order_columns(stream))).alias("current"))
            .select("current.*")
            .select(
                "id", "agent", "task_text", "start_date", is_open_item.alias("is_open")
            )
        )

    def apply(self, changes: DataFrame, batch: str) -> None:
        ids = changes.select("id")
        open_items = changes.filter("is_open").drop("is_open")
        self._items.merge(
            ids,
            lambda existing: existing.join(ids, "id", "left_anti").unionByName(
                open_items
            ),
            batch,
        )
        backlog = (
            categorize(self._items.read(), self._taxonomy)
            .groupBy("agent", "category")
            .agg(
                F.count("*").alias("open_items"),
                F.min(usable_serial("start_date")).alias("oldest_start"),
            )
        )
        self._board.replace(backlog, batch)

    def read(self) -> DataFrame:
        return self._board.read()
