"""Audit metrics for a report run, as one long-format table that can be stored with the report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.enrichment import Taxonomy, build_taxonomy_table
from tallyard.operators.lookups import flag_listed
from tallyard.operators.quality import source_count_aggregates
from tallyard.operators.reconciliation import (
    build_join_audit,
    build_stage_funnel,
    find_unmatched_plants,
)

UNLISTED_PLANT = "unlisted_plant"


def compute_audit_metrics(
    plant_counts: DataFrame,
    detail: DataFrame,
    taxonomy: Taxonomy,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute one ``figure`` per ``section`` and ``item`` from ``count_rows_by_plant`` and the detail.

    - 'rows_out' and 'rows_removed': the number of rows that each stage output and removed.
    - 'match': the plant join metrics. Only 'match_rate' can be null or fractional.
    - 'source' and 'coverage': detail row counts by source system, and with and without a mapped task.
    - 'category', 'agent' and 'unlisted_plant': the row count of each value that occurs.

    All but the last three sections are emitted for every ``within`` group in ``plant_counts``,
    with counts of 0 if the group has no rows.
    """
    detail_counts = detail.groupBy(*within, "agent", "category", "task_text").count()
    taxonomy_df = build_taxonomy_table(detail.sparkSession, taxonomy)
    zero_counts = plant_counts.select(*within, F.lit(0).alias("count"))
    task_counts = union_by_name(
        [flag_listed(detail_counts, "task_text", taxonomy_df, "is_listed"), zero_counts]
    )
    categorized_rows = F.sum(F.when(F.col("is_listed"), F.col("count")).otherwise(0))
    coverage_aggs = {
        "categorized_rows": categorized_rows,
        "uncategorized_rows": F.sum("count") - categorized_rows,
    }
    source_aggs = source_count_aggregates()
    totals = task_counts.groupBy(*within).agg(
        *(total.alias(name) for name, total in (source_aggs | coverage_aggs).items())
    )
    join_audit = build_join_audit(plant_counts, within)

    def build_count_section(column: str) -> tuple[DataFrame, list[Column]]:
        counts = detail_counts.groupBy(*within, column).agg(
            F.sum("count").alias("row_count")
        )
        return counts, [_metric_struct(column, F.col(column), "row_count")]

    stage_metrics = [
        _metric_struct(name, F.col("stage"), name)
        for name in ("rows_out", "rows_removed")
    ]
    sections = [
        (build_stage_funnel(plant_counts, within), stage_metrics),
        (join_audit, _metrics_from_columns("match", join_audit.columns[len(within) :])),
        (
            totals,
            _metrics_from_columns("source", list(source_aggs))
            + _metrics_from_columns("coverage", list(coverage_aggs)),
        ),
        build_count_section("category"),
        build_count_section("agent"),
        (
            find_unmatched_plants(plant_counts, within),
            [_metric_struct(UNLISTED_PLANT, F.col("plant"), "row_count")],
        ),
    ]
    return union_by_name(
        df.select(*within, F.inline(F.array(*metrics))) for df, metrics in sections
    )


def _metrics_from_columns(section: str, columns: Sequence[str]) -> list[Column]:
    return [_metric_struct(section, F.lit(name), name) for name in columns]


def _metric_struct(section: str, item: Column, value_column: str) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        F.col(value_column).cast("double").alias("figure"),
    )
