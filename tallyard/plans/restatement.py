"""Restate published monthly reports after a plant lookup correction, and log the changes.

A month's published row counts are checkpointed before it is overwritten. After an interrupted run,
the retry compares against the checkpoint rather than the partially overwritten tables, and
replaces the interrupted run's change log rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.lookup_versions import effective_snapshot_month
from tallyard.plans.monthly_reports import get_complete_months, publish_months
from tallyard.plans.monthly_tables import MonthlyTables
from tallyard.plans.report_tables import DETAIL
from tallyard.runtime import collect_distinct_labels, small_table
from tallyard.schema import require_columns
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.scratch import Workspace
from tallyard.storage.tables import read_if_present, overwrite_partitions

log = logging.getLogger(__name__)

_SNAPSHOTS_TABLE = "lookup_copies"
_SNAPSHOTS_SCHEMA = "report_month string, saved_month string"
_GROUP_KEYS = (
    "report_month",
    "plant",
    "coordinator",
    "region",
    "market_name",
    "stronghold_coord",
)
_GROUP_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'plant' else 'string'}" for name in _GROUP_KEYS
)
_UNFINISHED_SCHEMA = f"restatement int, {_GROUP_SCHEMA}, published_rows bigint"
_CHANGES_SCHEMA = (
    f"restatement int, {_GROUP_SCHEMA}, saved_month string, change_kind string,"
    " published_rows bigint, restated_rows bigint"
)


def publish_as_saved(
    incidents: DataFrame, scope: ReportScope, output: str, **layout
) -> DataFrame:
    """Publish each incomplete month using the lookup snapshot in effect for that month.

    ``scope.plants`` must hold the lookup snapshots, identified by ``saved_month``. Months before
    the first snapshot use an empty lookup. Returns the full manifest.
    """
    spark = incidents.sparkSession
    require_columns(scope.plants, ["saved_month", "plant"], "plant snapshots")
    pending_months = sorted(
        set(collect_distinct_labels(incidents, "report_month"))
        - get_complete_months(spark, output)
    )
    months = small_table(spark, zip(pending_months), "report_month string")
    snapshot_months = months.withColumn(
        "saved_month", effective_snapshot_month(scope.plants)
    )
    if pending_months:
        overwrite_partitions(
            snapshot_months, f"{output}/{_SNAPSHOTS_TABLE}", pending_months
        )
    snapshot_scope = replace(
        scope,
        plants=scope.plants.join(snapshot_months, "saved_month").drop("saved_month"),
    )
    return publish_months(
        incidents,
        snapshot_scope,
        output,
        pending_months,
        plants_by_month=True,
        **layout,
    )


def restate_months(incidents: DataFrame, scope: ReportScope, output: str) -> DataFrame:
    """Republish only the months affected by the scope's lookup, and return the change log.

    A month is affected if its detail row counts by plant and lookup attributes change. Months that
    were never published, or are missing from ``incidents``, are skipped.
    """
    spark = incidents.sparkSession
    detail = build_report_detail(incidents, scope)
    require_columns(detail, _GROUP_KEYS, "detail")
    tables = MonthlyTables.published_in(spark, output)
    checkpoint = BatchTable(
        spark, f"{output}/restatements/unfinished", _UNFINISHED_SCHEMA
    )
    input_months = set(collect_distinct_labels(incidents, "report_month"))
    interrupted_months = collect_distinct_labels(checkpoint.read(), "report_month")
    if missing_months := sorted(set(interrupted_months) - input_months):
        raise ValueError(
            f"a stopped restatement of {output} needs the incidents of {missing_months}"
        )
    complete_months = sorted(
        get_complete_months(spark, output)
        .intersection(input_months)
        .difference(interrupted_months)
    )
    published_counts = [
        checkpoint.read(),
        small_table(spark, zip(complete_months), "report_month string"),
    ]
    if complete_months:
        published_counts.append(
            _count_rows_by_group(
                tables.read(DETAIL, detail, complete_months), "published_rows"
            )
        )
    restated_detail = detail.filter(
        F.col("report_month").isin(complete_months + interrupted_months)
    )

    with Workspace() as workspace:
        comparison = workspace.store(
            _compare_group_counts(
                [
                    *published_counts,
                    _count_rows_by_group(restated_detail, "restated_rows"),
                ]
            )
        )
        changes = comparison.filter("published_rows != restated_rows")
        affected_months = sorted(
            {*interrupted_months, *collect_distinct_labels(changes, "report_month")}
        )
        if affected_months:
            restatement_number = (
                _latest_restatement_number(checkpoint.read())
                or _latest_restatement_number(read_change_log(spark, output)) + 1
            )
            baseline_counts = comparison.filter(
                F.col("report_month").isin(affected_months)
            )
            checkpoint.replace(
                baseline_counts.withColumn("restatement", F.lit(restatement_number))
            )
            _log_changes(changes, restatement_number, output)
            publish_months(incidents, scope, output, affected_months, **tables.layout)
            checkpoint.replace(small_table(spark, [], _UNFINISHED_SCHEMA))
    log.info(
        "restated %d of %d months: %s",
        len(affected_months),
        len(complete_months + interrupted_months),
        affected_months,
    )
    return read_change_log(spark, output)


def read_change_log(spark: SparkSession, output: str) -> DataFrame:
    """Return the detail groups whose row count changed in each ``restatement``, numbered from 1.

    ``change_kind`` is 'added' if the plant had no rows in that month before the restatement,
    'removed' if it has none afterwards, and 'changed' otherwise. ``saved_month`` identifies the
    lookup snapshot that ``publish_as_saved`` used.
    """
    return _change_log_table(spark, output).read()


def _change_log_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark, f"{output}/restatements/changes", _CHANGES_SCHEMA, "restatement"
    )


def _log_changes(changes: DataFrame, restatement_number: int, output: str) -> None:
    spark = changes.sparkSession
    snapshot_months = read_if_present(
        spark, f"{output}/{_SNAPSHOTS_TABLE}", _SNAPSHOTS_SCHEMA
    )
    entries = changes.join(snapshot_months, "report_month", "left").withColumn(
        "restatement", F.lit(restatement_number)
    )
    _change_log_table(spark, output).replace(
        entries, partitions=[str(restatement_number)]
    )


def _latest_restatement_number(entries: DataFrame) -> int:
    return entries.agg(F.max("restatement")).first()[0] or 0


def _count_rows_by_group(detail: DataFrame, name: str) -> DataFrame:
    return detail.groupBy(*_GROUP_KEYS).agg(F.count("*").alias(name))


def _compare_group_counts(sizes: Sequence[DataFrame]) -> DataFrame:
    """Compare the published and restated row counts of each group.

    Each window partition holds only one row per lookup entry of a plant.
    """
    count_columns = ("published_rows", "restated_rows")
    published_total, restated_total = (
        F.sum(column).over(Window.partitionBy(*_GROUP_KEYS[:2]))
        for column in count_columns
    )
    change_kind = (
        F.when(published_total == 0, "added")
        .when(restated_total == 0, "removed")
        .otherwise("changed")
    )
    return (
        union_by_name(sizes)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in count_columns
            )
        )
        .withColumn("change_kind", change_kind)
    )
