"""Incrementally update the cumulative agent scorecard without rereading earlier extracts."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.scorecard import (
    build_cumulative_scorecard,
    compute_partial_aggregates,
)
from tallyard.runtime import collect_distinct_labels
from tallyard.storage.folder import HadoopDirectory
from tallyard.storage.tables import (
    partition_dir_name,
    read_if_present,
    read_table,
    overwrite_partitions,
)

_SCORECARDS_SCHEMA = (
    "through_month string, agent string, avg_days_spent double, tickets_processed bigint, "
    "associated_plants bigint, main_category string, category_count bigint, category_pct string, "
    "issue string, occurrences bigint"
)


class ScorecardStore:
    """Stores monthly partial aggregates and the cumulative scorecard through each month.

    A month's completion marker is written last. Until it exists, the month's aggregates are
    ignored, and a retry overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tallies = f"{path}/tallies"
        self._scorecards = f"{path}/scorecards"
        self._finished = HadoopDirectory(spark, f"{path}/finished")

    def add_months(
        self,
        incidents: DataFrame,
        scope: ReportScope,
        months: Sequence[str] | None = None,
    ) -> None:
        """Add the given months (by default, all in ``incidents``), skipping completed ones.

        Adding a month out of order also recomputes the scorecards of later months.
        """
        completed_months = set(self.finished_months())
        requested_months = (
            collect_distinct_labels(incidents, "report_month")
            if months is None
            else months
        )
        pending_months = sorted(set(requested_months) - completed_months)
        if not pending_months:
            return
        detail = build_report_detail(
            incidents.filter(F.col("report_month").isin(pending_months)), scope
        )
        aggregates = compute_partial_aggregates(detail, ["report_month", "agent"])
        overwrite_partitions(aggregates, self._tallies, pending_months)

        all_months = sorted(completed_months.union(pending_months))
        stored_aggregates = read_table(self._spark, self._tallies, aggregates.schema)
        affected_months = [month for month in all_months if month >= pending_months[0]]
        scorecards = build_cumulative_scorecard(
            stored_aggregates.filter(F.col("report_month").isin(all_months)),
            affected_months,
        )
        overwrite_partitions(
            scorecards, self._scorecards, affected_months, "through_month"
        )
        for month in pending_months:
            self._finished.create_text(partition_dir_name("report_month", month))

    def finished_months(self) -> list[str]:
        """Return the months that have a completion marker."""
        return [unquote(name.partition("=")[2]) for name in self._finished.names()]

    def read(self) -> DataFrame:
        """Return the cumulative scorecard through each completed month."""
        scorecards = read_if_present(self._spark, self._scorecards, _SCORECARDS_SCHEMA)
        return scorecards.filter(F.col("through_month").isin(self.finished_months()))
