"""Track work items across the monthly extracts in which they appear."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import usable_serial
from tallyard.operators.cleaning import normalize_column, without_lock_messages
from tallyard.operators.enrichment import Agents, Taxonomy, categorize, flag_team
from tallyard.operators.grouped import drop_null_keys, top_k_per_group
from tallyard.rules import TAXONOMY
from tallyard.schema import quoted

_RECENCY_COLUMNS = ("report_month", "extracted_at")


def version_order_columns(incidents: DataFrame) -> list[str]:
    """Return the columns that order a work item's versions, with the latest version sorting last.

    After the month and the export time, the remaining columns act as tie-breakers, so that the
    result does not depend on how rows are ordered or batched.
    """
    return [
        *_RECENCY_COLUMNS,
        *(quoted(name) for name in incidents.columns if name not in _RECENCY_COLUMNS),
    ]


def get_latest_rows(incidents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest full row for each id in each ``within`` group.

    Each task shuffles at most one row per key.
    """
    valid_df = drop_null_keys(incidents, ["id"], _RECENCY_COLUMNS)
    newest_first = [F.desc(name) for name in version_order_columns(valid_df)]
    return top_k_per_group(valid_df, [*within, "id"], newest_first, 1).drop("place")


def get_current_items(incidents: DataFrame, taxonomy: Taxonomy = TAXONOMY) -> DataFrame:
    """Take the latest row for each id, then drop lock messages, categorise and normalise the text."""
    return prepare_items(get_latest_rows(incidents), taxonomy)


def prepare_items(latest_rows: DataFrame, taxonomy: Taxonomy = TAXONOMY) -> DataFrame:
    """Prepare already deduplicated rows as ``get_current_items`` does, avoiding its shuffle."""
    return normalize_column(categorize(without_lock_messages(latest_rows), taxonomy))


def is_open() -> Column:
    """Return whether the row's end date is missing or a placeholder."""
    return usable_serial("end_date").isNull()


def summarize_extract_changes(incidents: DataFrame) -> DataFrame:
    """Count the work items that are new, carried over, resolved, vanished and still open per month."""
    item_months = (
        drop_null_keys(incidents, ["id", "report_month"], ["end_date"])
        .groupBy("id", "report_month")
        .agg(F.bool_and(is_open()).alias("is_open"))
    )
    history_window = Window.partitionBy("id").orderBy("report_month")
    transition_counts = (
        item_months.withColumns(
            {
                "seen_in": F.lag("report_month").over(history_window),
                "was_open": F.lag("is_open").over(history_window),
            }
        )
        .groupBy("report_month", "seen_in")
        .agg(
            F.count("*").alias("items"),
            F.count_if("is_open").alias("open"),
            F.count_if("was_open").alias("carried"),
            F.count_if(F.col("was_open") & ~F.col("is_open")).alias("resolved"),
        )
    )
    monthly_counts = transition_counts.groupBy("report_month").agg(
        F.sum("items").alias("work_items"),
        F.sum(F.when(F.col("seen_in").isNull(), F.col("items")).otherwise(0)).alias(
            "new_items"
        ),
        F.sum("open").alias("open_items"),
        F.max(F.struct("seen_in", "carried", "resolved")).alias("latest"),
    )
    # The unpartitioned window is safe because it holds only one row per month.
    # An item missing from the previous extract does not count as carried over.
    month_window = Window.orderBy("report_month")
    from_previous_extract = F.when(
        F.col("latest.seen_in") == F.lag("report_month").over(month_window),
        F.col("latest"),
    )
    carried_items = F.coalesce(from_previous_extract["carried"], F.lit(0))
    return monthly_counts.select(
        "report_month",
        "work_items",
        "new_items",
        carried_items.alias("carried_items"),
        F.coalesce(from_previous_extract["resolved"], F.lit(0)).alias("resolved_items"),
        (F.lag("open_items", 1, 0).over(month_window) - carried_items).alias(
            "vanished_items"
        ),
        "open_items",
    )


def compute_agent_handoffs(incidents: DataFrame, agents: Agents) -> DataFrame:
    """Count handoffs between extracts for each pair of agents, flagging those that leave the team.

    An item's assignee in a month is the agent on its latest export. Ties go to the smallest code.
    """
    valid_df = drop_null_keys(incidents, ["id", "agent"], _RECENCY_COLUMNS).select(
        "id", "agent", *_RECENCY_COLUMNS
    )
    assignees = top_k_per_group(
        valid_df, ["id", "report_month"], [F.desc("extracted_at"), "agent"], 1
    )
    history_window = Window.partitionBy("id").orderBy("report_month")
    return (
        assignees.withColumn("from_agent", F.lag("agent").over(history_window))
        .filter(F.col("from_agent") != F.col("agent"))
        .groupBy("from_agent", F.col("agent").alias("to_agent"))
        .agg(F.count("*").alias("handoffs"), F.count_distinct("id").alias("work_items"))
        .transform(flag_team, agents, "from_agent", "from_team")
        .transform(flag_team, agents, "to_agent", "to_team")
        .withColumn("leaves_team", F.col("from_team") & ~F.col("to_team"))
        .drop("from_team", "to_team")
    )
