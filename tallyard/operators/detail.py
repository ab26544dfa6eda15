"""Build the detail table that all reports derive from, its subsets, and its dropped rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import normalize_plant_number
from tallyard.functions.text import is_lock_message, contains_token
from tallyard.operators.cleaning import normalize_column, without_lock_messages
from tallyard.operators.enrichment import (
    Agents,
    Taxonomy,
    categorize,
    enrich_with_plants,
    filter_agents,
    flag_team,
    build_taxonomy_table,
)
from tallyard.operators.lookups import flag_listed
from tallyard.rules import LOCK_PHRASE, OTHER, TAXONOMY
from tallyard.runtime import collect_distinct_labels
from tallyard.schema import require_columns

DETAIL_REQUIRED_COLUMNS = ("task_text", "plant", "work_item_text", "agent")


@dataclass(frozen=True)
class ReportScope:
    """Lookups and settings used to filter and categorise the incidents in a report."""

    plants: DataFrame
    agents: Agents
    taxonomy: Taxonomy = field(default_factory=TAXONOMY.copy)
    lock_phrase: str = LOCK_PHRASE


def build_report_detail(
    incidents: DataFrame, scope: ReportScope, within: Sequence[str] = ()
) -> DataFrame:
    """Return the team's cleaned incidents, enriched with plant attributes and a category.

    Supports streaming DataFrames. Text is normalised last, so that step runs only on the remaining
    rows and only for reports that use the column. For ``within``, see ``enrich_with_plants``.
    """
    require_columns(incidents, DETAIL_REQUIRED_COLUMNS, "incidents")
    return (
        incidents.transform(without_lock_messages, scope.lock_phrase)
        .transform(filter_agents, scope.agents)
        .transform(enrich_with_plants, scope.plants, within=within)
        .transform(categorize, scope.taxonomy)
        .transform(normalize_column)
    )


def filter_by_source_system(detail: DataFrame, source: str) -> DataFrame:
    """Keep rows whose task text mentions ``source``. A row may mention several systems, or none."""
    require_columns(detail, ["task_text"], "detail")
    return detail.filter(contains_token("task_text", source))


def get_dropped_rows(incidents: DataFrame, scope: ReportScope) -> DataFrame:
    """Return raw incidents excluded from the detail table, with the first matching ``reason``."""
    require_columns(incidents, ["work_item_text", "plant", "agent"], "incidents")
    plant_number = normalize_plant_number().alias("_plant")
    known_plants = scope.plants.select(plant_number)
    reason = (
        F.when(is_lock_message("work_item_text", scope.lock_phrase), "lock_message")
        .when(F.col("_plant").isNull(), "bad_plant")
        .when(~F.col("_is_listed"), "unknown_plant")
        .when(~F.col("_in_team"), "agent_not_listed")
    )
    return (
        incidents.select("*", plant_number)
        .transform(flag_listed, "_plant", known_plants, "_is_listed")
        .transform(flag_team, scope.agents, flag="_in_team")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_plant", "_is_listed", "_in_team")
    )


def count_rows_by_category(
    detail: DataFrame, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Count rows per non-empty category, numbering categories in taxonomy order, 'Other' last."""
    category_order = (
        build_taxonomy_table(detail.sparkSession, taxonomy)
        .groupBy("category")
        .agg(F.min("entry_no").alias("entry_no"))
    )
    # An unpartitioned window is safe here: there is only one row per category.
    order_window = Window.orderBy(
        F.col("category") == OTHER, F.asc_nulls_last("entry_no"), "category"
    )
    return (
        detail.groupBy("category")
        .agg(F.count("*").alias("row_count"))
        .join(category_order, "category", "left")
        .select(
            "category",
            F.row_number().over(order_window).alias("subset_no"),
            "row_count",
        )
    )


def build_category_subsets(
    detail: DataFrame, taxonomy: Taxonomy = TAXONOMY
) -> dict[str, DataFrame]:
    """Return one lazy DataFrame per non-empty category, in taxonomy order with 'Other' last."""
    subsets = collect_distinct_labels(
        count_rows_by_category(detail, taxonomy), F.struct("subset_no", "category")
    )
    return {
        category: detail.filter(F.col("category") == category)
        for _, category in subsets
    }
