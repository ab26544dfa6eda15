"""Work item lifecycle queries: backlog, handoffs, rework and linked cases.

Queries that take a ``store`` can read the table maintained by ``upsert`` instead of the extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import backlog, tickets, work_items
from tallyard.queries.inputs import Inputs


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, carried-over, resolved, vanished and open work items."""
    return work_items.summarize_extract_changes(
        Inputs(spark, data_dir).read("incidents")
    )


def agent_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise agent-to-agent handoffs of open work items between monthly extracts."""
    inputs = Inputs(spark, data_dir)
    return work_items.compute_agent_handoffs(
        inputs.read("incidents"), inputs.read("team_agents")
    )


def open_backlog_daily(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the items opened, closed and still open per plant and calendar day."""
    return backlog.open_backlog_daily(Inputs(spark, data_dir).items(store))


def backlog_aging(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Bucket open items by age per agent and category, as of the latest start date in the data."""
    inputs = Inputs(spark, data_dir)
    as_of_day = backlog.latest_start_day(inputs.read("incidents"))
    return backlog.backlog_aging(inputs.items(store), as_of_day)


def resolution_percentiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute exact median and tail percentiles of resolution time per agent and category."""
    return backlog.resolution_percentiles(Inputs(spark, data_dir).items(store))


def unposted_stock(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sum the quantity on open inventory items per plant, product and unit."""
    return backlog.unposted_stock(Inputs(spark, data_dir).items(store))


def plant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a plant's daily volume of new work items, such as during an outage."""
    return backlog.detect_plant_spikes(Inputs(spark, data_dir).read("incidents"))


def ticket_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery tickets that needed more than one work item."""
    return tickets.find_reworked_tickets(Inputs(spark, data_dir).categorized())


def category_transitions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute category transitions within tickets, to find fixes that cause further errors."""
    return tickets.compute_category_transitions(Inputs(spark, data_dir).items(store))


def linked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each work item to a case, linking items that share tickets or documents."""
    return tickets.group_linked_cases(Inputs(spark, data_dir).read("incidents"))
