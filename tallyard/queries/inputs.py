"""Shared inputs for the queries."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.cleaning import clean_incidents
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.enrichment import categorize
from tallyard.operators.work_items import prepare_items, get_current_items
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.runtime import collect_distinct_labels
from tallyard.sources.tables import DataFolder
from tallyard.storage.folder import HadoopDirectory


class Inputs(DataFolder):
    """A ``DataFolder`` with accessors for each data preparation stage."""

    def taxonomy(self) -> DataFrame:
        """Return the mapping of task texts to categories."""
        return self.read("task_categories")

    def scope(self) -> ReportScope:
        """Return the current plant lookup, team agents and taxonomy."""
        return ReportScope(
            self.read("plants"), self.read("team_agents"), self.taxonomy()
        )

    def cleaned(self) -> DataFrame:
        """Return incidents for all agents, with text normalised and lock messages removed."""
        return clean_incidents(self.read("incidents"))

    def categorized(self) -> DataFrame:
        """Return the cleaned incidents with their category."""
        return categorize(self.cleaned(), self.taxonomy())

    def detail(self) -> DataFrame:
        """Return the report's detail table."""
        return build_report_detail(self.read("incidents"), self.scope())

    def items(self, store: str | None = None) -> DataFrame:
        """Return the current version of each work item, excluding lock messages.

        If ``store`` is given, read from the ``WorkItemStore`` at that path, which avoids a sort.
        """
        if store is None:
            return get_current_items(self.read("incidents"), self.taxonomy())
        if not HadoopDirectory(self.spark, store).exists("items"):
            raise FileNotFoundError(f"{store} holds no stored work items")
        return prepare_items(WorkItemStore(self.spark, store).read(), self.taxonomy())

    def month_batches(self, table_name: str, num_batches: int) -> dict[str, DataFrame]:
        """Split a table into batches of consecutive months, oldest first, keyed by month range."""
        table = self.read(table_name)
        return {
            f"{first}..{last}": table.filter(F.col("report_month").between(first, last))
            for first, last in _split_into_ranges(
                collect_distinct_labels(table, "report_month"), num_batches
            )
        }

    def arrival_batches(
        self, table_names: Sequence[str], num_batches: int
    ) -> Iterator[list[DataFrame]]:
        """Yield batches of consecutive arrival months, with one DataFrame per delivery table."""
        tables = [self.read(name) for name in table_names]
        arrival_month = F.trunc(F.col("received_at").cast("date"), "month")
        arrivals = union_by_name(table.select("received_at") for table in tables)
        for first, last in _split_into_ranges(
            collect_distinct_labels(arrivals, arrival_month), num_batches
        ):
            yield [table.filter(arrival_month.between(first, last)) for table in tables]


def _split_into_ranges(labels: list, num_ranges: int) -> list[tuple]:
    """Split labels into up to ``num_ranges`` inclusive (first, last) ranges of similar size."""
    boundaries = [len(labels) * i // num_ranges for i in range(num_ranges + 1)]
    return [
        (labels[start], labels[end - 1])
        for start, end in pairwise(boundaries)
        if start < end
    ]
