"""Queries for the performance report, its intermediate tables and other detail aggregations."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import inventory, scorecard, summaries
from tallyard.operators.detail import filter_by_source_system
from tallyard.queries.inputs import Inputs
from tallyard.rules import APEX, COMMAND, SOURCE_UNITS


def report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's cleaned incidents, enriched with plant attributes and a category."""
    return Inputs(spark, data_dir).detail()


def report_apex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for tasks from the APEX source system."""
    return filter_by_source_system(report_detail(spark, data_dir), APEX)


def report_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for tasks from the COMMAND source system."""
    return filter_by_source_system(report_detail(spark, data_dir), COMMAND)


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent scorecard: days spent, workload, main category and most frequent issue."""
    return scorecard.build_scorecard(report_detail(spark, data_dir))


def coordinator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard grouped by plant coordinator."""
    return scorecard.build_scorecard(report_detail(spark, data_dir), by=["coordinator"])


def monthly_agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard per agent and month, with a speed rank and the previous mean."""
    return scorecard.build_monthly_scorecard(report_detail(spark, data_dir))


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's mean days spent and distinct counts of work items and plants."""
    return scorecard.compute_workload(report_detail(spark, data_dir))


def main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's most frequent category, excluding Inventory."""
    return scorecard.find_main_issue(report_detail(spark, data_dir)).select(
        "agent", "main_category"
    )


def main_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each agent's main category and its share of the agent's total."""
    main_issues = scorecard.find_main_issue(report_detail(spark, data_dir))
    return main_issues.select(
        "agent", "main_category", "category_count", "category_pct"
    )


def top_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent issue in each agent's main category, with its count."""
    main_issues = scorecard.find_main_issue(report_detail(spark, data_dir))
    return main_issues.select("agent", "main_category", "issue", "occurrences")


def plant_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by agent, plant and category."""
    return summaries.count_incidents(
        report_detail(spark, data_dir), ["agent", "plant", "category"]
    )


def share_of_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of each agent's incidents."""
    return summaries.compute_incident_shares(
        report_detail(spark, data_dir), ["category"]
    )


def percent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's percentage of each agent's incidents, to the report's two decimals."""
    return summaries.compute_incident_shares(report_detail(spark, data_dir), ["plant"])


def top_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's top three (plant, category) pairs by incident count."""
    return summaries.get_top_plants(report_detail(spark, data_dir))


def issue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage breakdown of each agent's incidents across the six named categories."""
    return summaries.compute_issue_mix(report_detail(spark, data_dir))


def inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the detail to tickets that were not goods-issued and use a reported unit."""
    return inventory.filter_inventory_rows(report_detail(spark, data_dir))


def inventory_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity not goods-issued by region, plant, unit, task and agent."""
    return inventory.aggregate_unit_totals(inventory_rows(spark, data_dir))


def inventory_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity not goods-issued per region, plant and agent, pivoted by unit."""
    return inventory.pivot_units(inventory_unit_totals(spark, data_dir))


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity not goods-issued by unit, with each row's share of the agent's total."""
    return inventory.build_inventory_report(report_detail(spark, data_dir))


def unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's share of each agent's quantity, per unit."""
    return inventory_report(spark, data_dir).drop("qty_ton", "qty_to", "qty_yd3")


def inventory_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantities in each source system's own units, with shares of the overall total."""
    return inventory.build_inventory_report(
        report_detail(spark, data_dir),
        source_units=SOURCE_UNITS,
        combine="sum",
        share_scope="global",
    )


def coordinator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident count, quantity and completion rate per coordinator and category."""
    return summaries.build_coordinator_summary(report_detail(spark, data_dir))


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by coordinator and plant, pivoted by category."""
    return summaries.build_category_crosstab(report_detail(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plant metrics, with market and region subtotals and a grand total."""
    return summaries.build_region_rollup(report_detail(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-on-month change in new work items per plant and category."""
    return summaries.compute_category_trend(report_detail(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by work item count in each category."""
    return summaries.get_top_customers(report_detail(spark, data_dir))
