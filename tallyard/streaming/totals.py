"""Streaming counts and sums. State holds one entry per output group, not per incident."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import serial_to_date
from tallyard.operators.cleaning import without_lock_messages
from tallyard.operators.detail import (
    DETAIL_REQUIRED_COLUMNS,
    ReportScope,
    build_report_detail,
)
from tallyard.operators.enrichment import Taxonomy, categorize, is_completed
from tallyard.operators.inventory import filter_inventory_rows, aggregate_unit_totals
from tallyard.operators.summaries import count_incidents, compute_mix_from_counts
from tallyard.rules import MIX_CATEGORIES, TAXONOMY
from tallyard.schema import INCIDENTS, select_fields
from tallyard.storage.batch_table import BatchTable
from tallyard.streaming.job import MergingStreamJob

_DAILY_COUNTS_SCHEMA = "start_day date, category string, row_count bigint, completed_rows bigint, late_rows bigint"
_INVENTORY_TOTALS_SCHEMA = (
    "region string, plant bigint, unit string, task_text string, agent string, "
    "row_count bigint, quantity double"
)
_ISSUE_MIX_SCHEMA = ", ".join(
    f"{name.lower()} string" for name in ("agent", *MIX_CATEGORIES, "total")
)


class DailyCountStream(MergingStreamJob):
    """Counts incidents per start day and category, updating past days when late data arrives."""

    input_schema = select_fields(
        INCIDENTS,
        "task_text",
        "work_item_text",
        "start_date",
        "object_type",
        "extracted_at",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        taxonomy: Taxonomy = TAXONOMY,
        late_days: int = 45,
    ):
        super().__init__(spark, path)
        self._taxonomy = taxonomy
        self._late_days = late_days
        self._counts = BatchTable(
            spark, f"{path}/counts", _DAILY_COUNTS_SCHEMA, F.year("start_day")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.col("extracted_at").cast("date"), "start_day")
            > self._late_days
        )
        return (
            categorize(without_lock_messages(stream), self._taxonomy)
            .withColumn("start_day", serial_to_date("start_date"))
            .filter(F.col("start_day").isNotNull())
            .groupBy("start_day", "category")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_completed()).alias("completed_rows"),
                F.count_if(is_late).alias("late_rows"),
            )
        )

    def apply(self, changes: DataFrame, batch: str) -> None:
        self._counts.upsert(changes, ["start_day", "category"], batch)

    def read(self) -> DataFrame:
        return self._counts.read()


class InventoryStream(MergingStreamJob):
    """Sums the quantity not goods-issued per region, plant, unit, task and agent."""

    input_schema = select_fields(
        INCIDENTS, *DETAIL_REQUIRED_COLUMNS, "delivery_quantity", "unit"
    )

    def __init__(self, spark: SparkSession, path: str, scope: ReportScope):
        super().__init__(spark, path)
        self._scope = scope
        self._totals = BatchTable(spark, f"{path}/totals", _INVENTORY_TOTALS_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_unit_totals(
            filter_inventory_rows(build_report_detail(stream, self._scope))
        )

    def apply(self, changes: DataFrame, batch: str) -> None:
        self._totals.upsert(
            changes, ["region", "plant", "unit", "task_text", "agent"], batch
        )

    def read(self) -> DataFrame:
        return self._totals.read()


class IssueMixStream(MergingStreamJob):
    """Publishes each agent's category percentages after every micro-batch."""

    input_schema = select_fields(INCIDENTS, *DETAIL_REQUIRED_COLUMNS, "id")

    # One new incident changes all of an agent's percentages, so unchanged counts are needed too.
    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, scope: ReportScope):
        super().__init__(spark, path)
        self._scope = scope
        self._mix = BatchTable(spark, f"{path}/mix", _ISSUE_MIX_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return count_incidents(
            build_report_detail(stream, self._scope), ["agent", "category"]
        )

    def apply(self, changes: DataFrame, batch: str) -> None:
        self._mix.replace(compute_mix_from_counts(changes), batch)

    def read(self) -> DataFrame:
        return self._mix.read()
