"""Backfill queries that replay a stored table through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.queries.inputs import Inputs
from tallyard.storage.scratch import create_scratch_dir
from tallyard.streaming.arrivals import backfill
from tallyard.streaming.lock_bursts import LockBurstStream
from tallyard.streaming.open_items import OpenItemStream
from tallyard.streaming.rows import DetailStream, DistinctRowStream
from tallyard.streaming.totals import DailyCountStream, InventoryStream, IssueMixStream
from tallyard.streaming.workbook_intake import WorkbookStream


def stream_report_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the detail table incrementally, appending incidents as they arrive."""
    inputs = Inputs(spark, data_dir)
    job = DetailStream(
        spark, output or create_scratch_dir(spark, "detail"), inputs.scope()
    )
    return backfill(job, inputs.path("incidents"))


def stream_dedup_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the incident stream, emitting the first occurrence of each row."""
    job = DistinctRowStream(spark, output or create_scratch_dir(spark, "distinct-rows"))
    return backfill(job, Inputs(spark, data_dir).path("incidents"))


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incidents by start day and category, updating the counts when late data arrives."""
    inputs = Inputs(spark, data_dir)
    job = DailyCountStream(
        spark, output or create_scratch_dir(spark, "daily"), inputs.taxonomy()
    )
    return backfill(job, inputs.path("incidents"))


def stream_inventory_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals of the quantity not goods-issued."""
    inputs = Inputs(spark, data_dir)
    job = InventoryStream(
        spark, output or create_scratch_dir(spark, "inventory"), inputs.scope()
    )
    return backfill(job, inputs.path("incidents"))


def stream_issue_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each agent's category percentages after every micro-batch."""
    inputs = Inputs(spark, data_dir)
    job = IssueMixStream(
        spark, output or create_scratch_dir(spark, "issue-mix"), inputs.scope()
    )
    return backfill(job, inputs.path("incidents"))


def stream_open_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each agent's open work items as later extracts close or reassign them."""
    inputs = Inputs(spark, data_dir)
    job = OpenItemStream(
        spark, output or create_scratch_dir(spark, "open-items"), inputs.taxonomy()
    )
    return backfill(job, inputs.path("incidents"))


def stream_lock_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise lock messages into bursts per plant, merging bursts bridged by late messages."""
    job = LockBurstStream(spark, output or create_scratch_dir(spark, "lock-bursts"))
    return backfill(job, Inputs(spark, data_dir).path("incidents"))


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives and return the monthly counts."""
    job = WorkbookStream(spark, output or create_scratch_dir(spark, "workbook-intake"))
    return backfill(job, Inputs(spark, data_dir).path("incident_workbooks"))
