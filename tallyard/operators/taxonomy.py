"""Measure the task taxonomy's coverage of the incidents and find unmapped tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.enrichment import Taxonomy, categorize, build_taxonomy_table
from tallyard.rules import OTHER, TAXONOMY

ENTRIES_PER_PAGE = 1_000


def compute_category_coverage(
    incidents: DataFrame, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Return a single row counting the rows with and without a task text in the taxonomy."""
    counts = _category_counts(incidents, taxonomy)
    count_columns = ("categorized_rows", "uncategorized_rows")
    return counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )


def compute_category_distribution(
    incidents: DataFrame, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Rank categories by descending row count, with the overall coverage totals on each row."""
    # The unpartitioned window is safe because it holds only one row per category.
    rank_window = Window.orderBy(F.desc("row_count"), "category")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _category_counts(incidents, taxonomy).select(
        "category",
        "row_count",
        F.row_number().over(rank_window).alias("place"),
        F.sum("categorized_rows").over(total_window).alias("categorized_rows"),
        F.sum("uncategorized_rows").over(total_window).alias("uncategorized_rows"),
    )


def find_unmapped_tasks(
    incidents: DataFrame,
    taxonomy: Taxonomy = TAXONOMY,
    page_size: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Find task texts missing from the taxonomy, each with its nearest entry by edit distance.

    The distance is case-insensitive, and ties go to the later entry. Only distinct texts are
    compared. The taxonomy is hash-bucketed into pages, so that no row has to hold all of a large one.
    """
    taxonomy_df = build_taxonomy_table(incidents.sparkSession, taxonomy)
    page_count = taxonomy_df.count() // page_size + 1
    pages = taxonomy_df.groupBy(
        F.pmod(F.hash("entry_no"), F.lit(page_count)).alias("page")
    ).agg(
        F.collect_list(F.struct("entry_no", "task_text", "category")).alias("entries")
    )
    unmapped = (
        incidents.filter(F.col("task_text").isNotNull())
        .groupBy("task_text", "report_month")
        .count()
        .join(taxonomy_df, "task_text", "left_anti")
        .groupBy("task_text")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
        )
    )
    candidates = F.transform(
        "entries",
        lambda entry: F.struct(
            (-F.levenshtein(F.lower("task_text"), F.lower(entry.task_text))).alias(
                "closeness"
            ),
            entry.alias("entry"),
        ),
    )
    return (
        unmapped.withColumn(
            "page", F.explode(F.sequence(F.lit(0), F.lit(page_count - 1)))
        )
        .join(pages, "page", "left")
        .groupBy(*unmapped.columns)
        .agg(F.max(F.array_max(candidates)).alias("nearest"))
        .select(
            *unmapped.columns,
            F.col("nearest.entry.task_text").alias("nearest_task"),
            F.col("nearest.entry.category").alias("nearest_category"),
            (-F.col("nearest.closeness")).alias("edit_distance"),
        )
    )


def _category_counts(incidents: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    task_counts = categorize(
        incidents.groupBy("task_text").count(), taxonomy, default=None
    )
    row_count = F.sum("count")
    categorized_rows = F.sum(
        F.when(F.col("category").isNotNull(), F.col("count")).otherwise(0)
    )
    return task_counts.groupBy(
        F.coalesce("category", F.lit(OTHER)).alias("category")
    ).agg(
        row_count.alias("row_count"),
        categorized_rows.alias("categorized_rows"),
        (row_count - categorized_rows).alias("uncategorized_rows"),
    )
