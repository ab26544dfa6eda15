"""Reconcile the rows that cleaning, the plant join and the agent filter remove or add.

All metrics come from ``count_rows_by_plant``, which returns one row per plant number, so no audit
joins the incidents themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName
from tallyard.functions.text import is_lock_message
from tallyard.operators.detail import ReportScope
from tallyard.operators.enrichment import flag_team, with_plant_number
from tallyard.schema import require_columns


def count_rows_by_plant(
    incidents: DataFrame, scope: ReportScope, within: Sequence[str] = ()
) -> DataFrame:
    """Count incident and lookup rows per plant number, with a null-plant row for unnumbered incidents.

    ``loaded_rows`` counts all incidents, ``cleaned_rows`` excludes lock messages and ``team_rows``
    counts the team's cleaned rows. ``lookup_rows`` is the number of join matches per incident.
    Counts are also grouped by the ``within`` columns, which both sides of the join must have.
    """
    require_columns(incidents, ["plant", "agent", "work_item_text"], "incidents")
    is_clean = ~is_lock_message("work_item_text", scope.lock_phrase)
    incident_counts = (
        incidents.groupBy(*within, "plant", "agent")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(is_clean).alias("cleaned_rows"),
        )
        .transform(flag_team, scope.agents)
        .withColumn("team_rows", F.when(F.col("in_team"), F.col("cleaned_rows")))
    )
    lookup_counts = _valid_lookup_plants(scope.plants).select(
        *within, "plant", F.lit(1).alias("lookup_rows")
    )
    count_columns = ("loaded_rows", "cleaned_rows", "team_rows", "lookup_rows")
    return (
        with_plant_number(incident_counts)
        .unionByName(lookup_counts, allowMissingColumns=True)
        .groupBy(*within, "plant")
        .agg(*(_sum_or_zero(name).alias(name) for name in count_columns))
    )


def build_stage_funnel(
    plant_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count rows output and removed per stage. Duplicate lookup plants count as negative removals."""
    lookup_rows = F.col("lookup_rows")
    rows_after = {
        "loaded": F.col("loaded_rows"),
        "cleaned": F.col("cleaned_rows"),
        "joined": F.col("cleaned_rows") * lookup_rows,
        "allowed": F.col("team_rows") * lookup_rows,
    }
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("rows_out"),
            (F.col(previous_stage) - F.col(stage)).alias("rows_removed"),
        )
        for stage_no, (stage, previous_stage) in enumerate(
            zip(rows_after, ["loaded", *rows_after]), 1
        )
    ]
    totals = (
        _sum_or_zero(row_count).alias(stage) for stage, row_count in rows_after.items()
    )
    return (
        plant_counts.groupBy(*within)
        .agg(*totals)
        .select(*within, F.inline(F.array(*stages)))
    )


def build_join_audit(plant_counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Reconcile the cleaned row counts before and after the plant join, one row per group."""
    cleaned_rows = F.col("cleaned_rows")
    lookup_rows = F.col("lookup_rows")
    rows_before = _sum_or_zero(cleaned_rows)
    rows_after = _sum_or_zero(cleaned_rows * lookup_rows)
    return plant_counts.groupBy(*within).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_filtered"),
        (F.try_divide(rows_after, rows_before) * 100).alias("match_rate"),
        _sum_or_zero(F.when(lookup_rows == 0, cleaned_rows)).alias("unmatched_rows"),
        _sum_or_zero(F.when(lookup_rows > 1, cleaned_rows * (lookup_rows - 1))).alias(
            "extra_rows"
        ),
        F.count_if(lookup_rows > 1).alias("duplicated_plants"),
    )


def find_unmatched_plants(
    plant_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the plant numbers that have cleaned incidents but no lookup row, with their row counts."""
    return plant_counts.filter(
        "plant IS NOT NULL AND cleaned_rows > 0 AND lookup_rows = 0"
    ).select(*within, "plant", F.col("cleaned_rows").alias("row_count"))


def get_orphan_examples(plant_counts: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return the lowest-numbered unmatched plants as examples for the run log."""
    return find_unmatched_plants(plant_counts).orderBy("plant").limit(max_examples)


def find_orphan_plants(plant_counts: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return all unmatched plants, flagging the lowest-numbered ones with ``is_example``."""
    max_example_plant = (
        get_orphan_examples(plant_counts, max_examples).agg(F.max("plant")).scalar()
    )
    is_example = F.coalesce(F.col("plant") <= max_example_plant, F.lit(False))
    return find_unmatched_plants(plant_counts).withColumn("is_example", is_example)


def find_lookup_conflicts(plant_counts: DataFrame, plants: DataFrame) -> DataFrame:
    """Return plants with duplicate or incomplete lookup rows, with the affected incident counts."""
    require_columns(plants, ["coordinator", "region"], "plants")
    is_incomplete = F.col("coordinator").isNull() | F.col("region").isNull()
    conflicts = (
        _valid_lookup_plants(plants)
        .groupBy("plant")
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct("coordinator").alias("coordinator_count"),
            F.count_distinct("region").alias("region_count"),
            F.bool_or(is_incomplete).alias("is_incomplete"),
        )
        .filter("lookup_rows > 1 OR is_incomplete")
    )
    incident_counts = plant_counts.select(
        "plant", F.col("cleaned_rows").alias("incident_rows")
    )
    return conflicts.join(incident_counts, "plant").withColumn(
        "extra_rows", F.col("incident_rows") * (F.col("lookup_rows") - 1)
    )


def _valid_lookup_plants(plants: DataFrame) -> DataFrame:
    return with_plant_number(plants, "plants").filter(F.col("plant").isNotNull())


def _sum_or_zero(column: ColumnOrName) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
