"""Data quality checks that list input errors which silently affect the report, for data stewards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import serial_to_date, usable_serial
from tallyard.functions.text import canonical_whitespace
from tallyard.operators.grouped import drop_null_keys
from tallyard.storage.scratch import materialize


def find_misspelt_agents(incidents: DataFrame, agents: DataFrame) -> DataFrame:
    """Find unmatched agent codes that differ from a team agent's only in case or whitespace.

    The agent filter matches exactly, so these rows are missing from that agent's scorecard.
    """
    team_agents = agents.select(F.col("agent").alias("team_agent")).distinct()
    return (
        incidents.groupBy("agent")
        .agg(F.count("*").alias("row_count"))
        .join(agents, "agent", "left_anti")
        .join(
            team_agents,
            canonical_whitespace("agent") == canonical_whitespace("team_agent"),
        )
        .select("agent", "team_agent", "row_count")
    )


def find_quantity_outliers(detail: DataFrame, factor: float = 100) -> DataFrame:
    """Find rows whose quantity exceeds ``factor`` times the baseline for their product and unit.

    One load entered in kilograms instead of tons dominates a plant's inventory total. The baseline
    is the geometric mean of the positive quantities, which is robust to such outliers.
    """
    keys = ["product_code", "unit"]
    quantity = F.col("delivery_quantity")
    valid_df = drop_null_keys(detail, keys).filter(
        (quantity > 0) & (quantity < float("inf"))
    )
    baselines = valid_df.groupBy(*keys).agg(
        F.exp(F.avg(F.log(quantity))).alias("usual_quantity")
    )
    return (
        valid_df.join(materialize(baselines), keys)
        .filter(quantity > F.col("usual_quantity") * factor)
        .select(
            "report_month", "id", "plant", "agent", *keys, quantity, "usual_quantity"
        )
    )


def find_stronghold_conflicts(detail: DataFrame) -> DataFrame:
    """Count the rows per plant whose trading area (``stronghold``) differs from the lookup's."""
    return (
        detail.filter(F.col("stronghold") != F.col("stronghold_coord"))
        .groupBy("plant", "stronghold", "stronghold_coord")
        .agg(F.count("*").alias("row_count"))
    )


def find_late_reported_items(incidents: DataFrame) -> DataFrame:
    """Count late-arriving work items by start month and the month of the first extract with them.

    They were missing from the report for their start month when it was published.
    """
    start_month = F.date_format(serial_to_date("start_date"), "yyyy-MM")
    return (
        drop_null_keys(incidents, ["id"], ["start_date", "report_month"])
        .groupBy("id")
        .agg(
            F.min(usable_serial("start_date")).alias("start_date"),
            F.min("report_month").alias("first_report_month"),
        )
        .withColumn("start_month", start_month)
        .filter(F.col("start_month") < F.col("first_report_month"))
        .groupBy("start_month", "first_report_month")
        .agg(F.count("*").alias("work_items"))
    )
