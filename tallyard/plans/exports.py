"""Single-table exports for dashboards, category owners and data stewards."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyard.operators.cleaning import clean_incidents
from tallyard.operators.detail import (
    ReportScope,
    get_dropped_rows,
    count_rows_by_category,
)
from tallyard.operators.enrichment import Agents, Taxonomy, filter_agents
from tallyard.plans.report_tables import DETAIL_HEADERS
from tallyard.rules import TAXONOMY
from tallyard.storage.tables import write_table

log = logging.getLogger(__name__)


def export_dashboard_csv(detail: DataFrame, output: str) -> DataFrame:
    """Write the detail table as CSV with display headers, and return it as read back."""
    return write_table(detail, output, file_format="csv", headers=DETAIL_HEADERS)


def split_by_category(
    detail: DataFrame, output: str, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Write a ``subset=<category>`` partition per category in one pass, and return the row counts.

    The files keep their ``category`` column, so each partition can be read independently.
    """
    subsets = detail.withColumn("subset", F.col("category"))
    return count_rows_by_category(
        write_table(subsets, output, partition_by=["subset"]), taxonomy
    )


def quarantine_dropped_rows(
    incidents: DataFrame, scope: ReportScope, output: str
) -> DataFrame:
    """Write the excluded incidents, partitioned by reason, and return them as read back."""
    return write_table(
        get_dropped_rows(incidents, scope), output, partition_by=["reason"]
    )


def export_cleaned(
    incidents: DataFrame, output: str, agents: Agents | None = None
) -> dict[str, dict[str, int]]:
    """Write the cleaned incidents, optionally filtered to the given agents.

    Logs and returns each step's input, kept and removed row counts, observed during the write.
    """
    observations = {"cleaning": Observation()}
    cleaned_df = clean_incidents(incidents, counts=observations["cleaning"])
    if agents is not None:
        observations["agent filter"] = Observation()
        cleaned_df = filter_agents(
            cleaned_df, agents, counts=observations["agent filter"]
        )
    write_table(cleaned_df, output)
    counts = {step: observation.get for step, observation in observations.items()}
    log.info("rows at each step: %s", counts)
    return counts
