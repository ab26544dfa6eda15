"""The scorecard: days spent, workload, main category and most frequent issue per group.

One pass over the detail produces partial aggregates keyed by id, by plant and by issue. This avoids
skew by spreading a high-volume agent's rows across all tasks. Later steps only merge the partials.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import days_spent, column_to_serial
from tallyard.functions.numbers import percent, percent_text
from tallyard.operators.grouped import BY_AGENT, drop_null_keys, most_frequent
from tallyard.rules import INVENTORY, NO_CATEGORY, UNKNOWN_ISSUE

_WORKLOAD_REQUIRED_COLUMNS = ("id", "plant", "start_date", "end_date")
_ISSUE_KEYS = ("category", "work_item_text")
_SUM_COLUMNS = ("row_count", "days", "tickets_processed", "associated_plants")


def build_scorecard(
    detail: DataFrame, by: Sequence[str] = BY_AGENT, excluded_category: str = INVENTORY
) -> DataFrame:
    """Return one row per group with the columns of ``compute_workload``, then ``find_main_issue``."""
    return _scorecard_from_partials(
        _to_additive_counts(compute_partial_aggregates(detail, by)),
        by,
        excluded_category,
    )


def compute_workload(detail: DataFrame, by: Sequence[str] = BY_AGENT) -> DataFrame:
    """Compute mean days spent and distinct work item and plant counts. Open rows count as 0 days."""
    valid_df = drop_null_keys(detail, by, _WORKLOAD_REQUIRED_COLUMNS)
    return valid_df.groupBy(*by).agg(
        F.avg(_days_spent(valid_df)).alias("avg_days_spent"),
        F.count_distinct("id").alias("tickets_processed"),
        F.count_distinct("plant").alias("associated_plants"),
    )


def find_main_issue(
    detail: DataFrame, by: Sequence[str] = BY_AGENT, excluded_category: str = INVENTORY
) -> DataFrame:
    """Return each group's top non-excluded category, its share of all rows and its most frequent text."""
    counts = drop_null_keys(detail, by, _ISSUE_KEYS).groupBy(*by, *_ISSUE_KEYS).count()
    top_issues = _aggregate_top_issue(
        counts.withColumnRenamed("count", "row_count"),
        by,
        excluded_category,
        ["row_count"],
    )
    return top_issues.select(*by, *_issue_columns())


def build_monthly_scorecard(
    detail: DataFrame, by: Sequence[str] = BY_AGENT
) -> DataFrame:
    """Build the scorecard for each month, with a speed rank and the group's previous mean."""
    rank_window = Window.partitionBy("report_month").orderBy("avg_days_spent")
    history_window = Window.partitionBy(*by).orderBy("report_month")
    return build_scorecard(detail, ["report_month", *by]).withColumns(
        {
            "speed_rank": F.rank().over(rank_window),
            "previous_avg_days": F.lag("avg_days_spent").over(history_window),
        }
    )


def compute_partial_aggregates(
    detail: DataFrame, by: Sequence[str] = BY_AGENT
) -> DataFrame:
    """Pre-aggregate the detail into scorecard partials that can be stored and merged.

    Each group has a row per distinct id, per distinct plant, and per category and text. Only the
    last grouping set populates ``row_count`` and ``days``.
    """
    valid_df = drop_null_keys(detail, by, [*_WORKLOAD_REQUIRED_COLUMNS, *_ISSUE_KEYS])
    projected = valid_df.select(
        *by,
        F.col("id").alias("seen_id"),
        F.col("plant").alias("seen_plant"),
        *_ISSUE_KEYS,
        _days_spent(valid_df).alias("days"),
    )
    grouping_sets = [[*by, "seen_id"], [*by, "seen_plant"], [*by, *_ISSUE_KEYS]]
    is_issue_row = F.grouping("category") == 0
    return projected.groupingSets(
        grouping_sets, *by, "seen_id", "seen_plant", *_ISSUE_KEYS
    ).agg(
        F.when(is_issue_row, F.count("*")).alias("row_count"),
        F.when(is_issue_row, F.sum("days")).alias("days"),
    )


def build_cumulative_scorecard(
    partials: DataFrame,
    through_months: Sequence[str],
    by: Sequence[str] = BY_AGENT,
    excluded_category: str = INVENTORY,
) -> DataFrame:
    """Build the scorecard through each given month from partials keyed by ``report_month`` and ``by``."""
    # Count each id or plant once, from the month it first appears; issue counts accumulate monthly.
    issue_month = F.when(F.col("row_count").isNotNull(), F.col("report_month"))
    increments = partials.groupBy(
        *by, "seen_id", "seen_plant", *_ISSUE_KEYS, issue_month
    ).agg(F.min("report_month").alias("since"), *_sum_aggregates(["row_count", "days"]))
    monthly = (
        _to_additive_counts(increments)
        .groupBy("since", *by, *_ISSUE_KEYS)
        .agg(*_sum_aggregates(_SUM_COLUMNS))
    )
    months = F.lit(list(through_months)).cast("array<string>")
    exploded = monthly.withColumn("through_month", F.explode(months)).filter(
        "since <= through_month"
    )
    return _scorecard_from_partials(exploded, ["through_month", *by], excluded_category)


def _days_spent(detail: DataFrame) -> Column:
    return days_spent(
        column_to_serial(detail, "start_date"), column_to_serial(detail, "end_date")
    )


def _sum_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _to_additive_counts(partials: DataFrame) -> DataFrame:
    """Add 0/1 indicators for distinct ids and plants, so that every metric can be summed downstream."""
    return partials.withColumns(
        {
            "tickets_processed": F.col("seen_id").isNotNull().cast("long"),
            "associated_plants": F.col("seen_plant").isNotNull().cast("long"),
        }
    )


def _scorecard_from_partials(
    partials: DataFrame, by: Sequence[str], excluded_category: str
) -> DataFrame:
    counts = partials.groupBy(*by, *_ISSUE_KEYS).agg(*_sum_aggregates(_SUM_COLUMNS))
    return _aggregate_top_issue(counts, by, excluded_category, _SUM_COLUMNS).select(
        *by,
        F.try_divide("days", "row_count").alias("avg_days_spent"),
        "tickets_processed",
        "associated_plants",
        *_issue_columns(),
    )


def _aggregate_top_issue(
    counts: DataFrame,
    by: Sequence[str],
    excluded_category: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Roll up per-text counts to each group, keeping the top category and its most frequent text."""
    totals = _sum_aggregates(sum_columns)
    category_counts = counts.groupBy(*by, "category").agg(
        most_frequent("work_item_text", "row_count").alias("issue"), *totals
    )
    eligible_category = F.when(
        F.col("category") != excluded_category, F.col("category")
    )
    return category_counts.groupBy(*by).agg(
        most_frequent(eligible_category, "row_count", "issue").alias("main"), *totals
    )


def _issue_columns() -> list[Column]:
    category_count = F.coalesce("main.row_count", F.lit(0))
    return [
        F.coalesce("main.value", F.lit(NO_CATEGORY)).alias("main_category"),
        category_count.alias("category_count"),
        percent_text(percent(category_count, "row_count")).alias("category_pct"),
        F.coalesce("main.issue.value", F.lit(UNKNOWN_ISSUE)).alias("issue"),
        F.coalesce("main.issue.row_count", F.lit(0)).alias("occurrences"),
    ]
