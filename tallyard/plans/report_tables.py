"""Definitions and display headers for the seven performance report tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.detail import filter_by_source_system
from tallyard.operators.inventory import build_inventory_report
from tallyard.operators.scorecard import build_scorecard
from tallyard.operators.summaries import compute_issue_mix, get_top_plants
from tallyard.rules import APEX, COMMAND, MIX_CATEGORIES
from tallyard.schema import INCIDENT_SHEET, PLANT_SHEET

DETAIL = "Resumen"
SCORECARD = "Billing Coordinators"
PLANTS = "Plants"
ISSUES = "Issues"
INVENTORY = "Inventory"

DETAIL_TABLES = (DETAIL, APEX, COMMAND)

DETAIL_HEADERS = {
    **{column.name: column.header for column in (*PLANT_SHEET, *INCIDENT_SHEET)},
    "stronghold_coord": "STRONGHOLD_coord",
    "category": "Category",
}

# The column headers that readers and dashboards expect in each table.
DISPLAY_HEADERS = {
    DETAIL: DETAIL_HEADERS,
    APEX: DETAIL_HEADERS,
    COMMAND: DETAIL_HEADERS,
    SCORECARD: {
        "agent": "Billing_Coordinator",
        "avg_days_spent": "Average_Days_Spent",
        "tickets_processed": "Tickets_Processed",
        "associated_plants": "Associated_Plants",
        "main_category": "Main_Category",
        "category_count": "Category_Count",
        "category_pct": "Category_Percentage",
        "issue": "Issue",
        "occurrences": "Occurrences",
    },
    PLANTS: {
        "agent": "Biller",
        "plant": "Plants",
        "category": "Category",
        "pct": "Porcentaje",
        "incidents": "N-veces",
    },
    ISSUES: {
        "agent": "Biller",
        **{category.lower(): category for category in MIX_CATEGORIES},
        "total": "Total",
    },
    INVENTORY: {
        "region": "Region",
        "plant": "Plant",
        "agent": "Biller",
        "qty_ton": "Ton",
        "qty_to": "To",
        "qty_yd3": "YD3",
        "pct_ton": "Ton%",
        "pct_to": "To%",
        "pct_yd3": "YD3%",
    },
}


def derived_tables(
    detail: DataFrame, within: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the six tables derived from the detail table, with the summaries sorted for display.

    Pass ``within=["report_month"]`` to build several months at once, each aggregated separately.
    """
    group_keys = [*within, "agent"]
    return {
        APEX: filter_by_source_system(detail, APEX),
        COMMAND: filter_by_source_system(detail, COMMAND),
        SCORECARD: build_scorecard(detail, group_keys).orderBy(*group_keys),
        PLANTS: get_top_plants(detail, group_keys).orderBy(
            *group_keys, F.desc("incidents"), "plant", "category"
        ),
        ISSUES: compute_issue_mix(detail, group_keys).orderBy(*group_keys),
        INVENTORY: build_inventory_report(detail, group_keys).orderBy(
            *within, "region", "plant", "agent"
        ),
    }


def build_agent_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the scorecard with each agent's row counts in the other tables and 'Issues' total."""
    table_names = (*DETAIL_TABLES, PLANTS, INVENTORY)
    tagged_dfs = (
        tables[name].select("agent", F.lit(name).alias("found_in"))
        for name in table_names
    )
    issue_totals = tables[ISSUES].select("agent", "total")
    count_exprs = [
        F.count_if(F.col("found_in") == name).alias(f"rows_in_{name.lower()}")
        for name in table_names
    ]
    grouped_by_agent = union_by_name([*tagged_dfs, issue_totals]).groupBy("agent")
    agent_metrics = grouped_by_agent.agg(
        *count_exprs, F.max("total").alias("issues_total")
    )
    return tables[SCORECARD].join(agent_metrics, "agent")
