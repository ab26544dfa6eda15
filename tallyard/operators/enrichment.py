"""Join incidents to the plant lookup, the team list and the task taxonomy.

These joins use no broadcast hints. Spark compares each lookup's size with
``spark.sql.autoBroadcastJoinThreshold``: below it, the lookup is broadcast and the incidents are
not shuffled; above it, adaptive query execution (AQE) splits the sort-merge join partitions that
are skewed by hot plant, agent or task keys.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.dates import (
    calendar_parts,
    days_between,
    column_to_serial,
    serial_to_timestamp,
)
from tallyard.functions.numbers import normalize_plant_number
from tallyard.operators.cleaning import filter_with_metrics
from tallyard.operators.lookups import flag_listed, filter_by_lookup, same_key
from tallyard.rules import COMPLETED, OTHER, TAXONOMY
from tallyard.runtime import small_table
from tallyard.schema import TASK_CATEGORIES, require_columns

Agents = DataFrame | Collection[str]
Taxonomy = DataFrame | Mapping[str, Collection[str]]

LOOKUP_SUFFIX = "_coord"


def with_plant_number(df: DataFrame, table_name: str = "incidents") -> DataFrame:
    """Replace ``plant`` with its normalised plant number, or null if it cannot be parsed."""
    require_columns(df, ["plant"], table_name)
    return df.withColumn("plant", normalize_plant_number())


def enrich_with_plants(
    incidents: DataFrame,
    plants: DataFrame,
    match_null_keys: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Inner join incidents to the plant lookup on plant number.

    Unmatched incidents are dropped, and duplicate lookup keys duplicate the matching incidents.
    Lookup columns with conflicting names get the suffix ``_coord``. Null plant numbers never match
    unless ``match_null_keys`` enables null-safe equality. ``within`` lists additional join keys,
    such as the month of a lookup that changes over time.
    """
    facts, lookup = with_plant_number(incidents), with_plant_number(plants, "plants")
    require_columns(lookup, within, "plants")
    fact_columns = {name.lower() for name in facts.columns}
    renames = {
        name: name + LOOKUP_SUFFIX
        for name in lookup.columns
        if name.lower() in fact_columns
    }
    lookup = lookup.withColumnsRenamed({**renames, "plant": "_listed_plant"})
    keys_equal = F.equal_null if match_null_keys else same_key
    extra_conditions = [F.col(name) == F.col(renames[name]) for name in within]
    joined = facts.join(
        lookup, [keys_equal("plant", "_listed_plant"), *extra_conditions]
    )
    return joined.drop("_listed_plant", *(renames[name] for name in within))


def flag_team(
    rows: DataFrame, agents: Agents, column: str = "agent", flag: str = "in_team"
) -> DataFrame:
    """Add a boolean ``flag``: whether ``column`` exactly matches one of ``agents``; false for null."""
    if isinstance(agents, DataFrame):
        return flag_listed(
            rows, column, agents.select(F.col("agent").alias(column)), flag
        )
    return rows.withColumn(
        flag, F.coalesce(F.col(column).isin(list(agents)), F.lit(False))
    )


def filter_agents(
    incidents: DataFrame, agents: Agents, counts: Observation | str | None = None
) -> DataFrame:
    """Keep incidents last handled by one of ``agents``. An empty list returns no rows.

    ``agents`` is a collection of agent codes or a DataFrame with an ``agent`` column. For
    ``counts``, see ``filter_with_metrics``.
    """
    require_columns(incidents, ["agent"], "incidents")
    if counts is not None:
        flagged = flag_team(incidents, agents, flag="_in_team")
        return filter_with_metrics(flagged, F.col("_in_team"), counts).drop("_in_team")
    if isinstance(agents, DataFrame):
        return filter_by_lookup(incidents, "agent", agents)
    return incidents.filter(F.col("agent").isin(list(agents)))


def build_taxonomy_table(spark: SparkSession, taxonomy: Taxonomy) -> DataFrame:
    """Return the taxonomy as a DataFrame of ``entry_no``, ``category`` and ``task_text``."""
    if isinstance(taxonomy, DataFrame):
        require_columns(taxonomy, TASK_CATEGORIES.names, "taxonomy")
        return taxonomy
    pairs = ((category, task) for category, tasks in taxonomy.items() for task in tasks)
    return small_table(
        spark,
        [(entry_no, *pair) for entry_no, pair in enumerate(pairs, 1)],
        TASK_CATEGORIES,
    )


def categorize(
    incidents: DataFrame, taxonomy: Taxonomy = TAXONOMY, default: str | None = OTHER
) -> DataFrame:
    """Add ``category`` from the last taxonomy entry that exactly matches the task text."""
    require_columns(incidents, ["task_text"], "incidents")
    category_lookup = (
        build_taxonomy_table(incidents.sparkSession, taxonomy)
        .groupBy(F.col("task_text").alias("_listed_task"))
        .agg(F.max_by("category", "entry_no").alias("_listed_category"))
    )
    return (
        incidents.join(category_lookup, same_key("task_text", "_listed_task"), "left")
        .withColumn("category", F.coalesce("_listed_category", F.lit(default)))
        .drop("_listed_task", "_listed_category")
    )


def is_completed() -> Column:
    """Return whether the status in ``object_type`` exactly equals ``COMPLETED``; false for null."""
    return F.col("object_type").eqNullSafe(COMPLETED)


def add_calculated_fields(incidents: DataFrame) -> DataFrame:
    """Add timestamps, calendar parts, ticket age, a completion flag and an incident key.

    Each field is added only if its input columns exist. Date columns may be serials, strings,
    dates or timestamps.
    """
    input_columns, fields = set(incidents.columns), {}
    if "start_date" in input_columns:
        start_serial = column_to_serial(incidents, "start_date")
        fields["start_ts"] = serial_to_timestamp(start_serial)
        fields.update(calendar_parts(fields["start_ts"]))
    if "ticket_date" in input_columns:
        ticket_serial = column_to_serial(incidents, "ticket_date")
        fields["ticket_ts"] = serial_to_timestamp(ticket_serial)
        if "start_date" in input_columns:
            fields["days_since_ticket"] = days_between(ticket_serial, start_serial)
    if "object_type" in input_columns:
        fields["is_completed"] = is_completed().cast("int")
    if {"plant", "ticket"} <= input_columns:
        key_parts = (
            normalize_plant_number().cast("string"),
            F.lit("_"),
            F.col("ticket").cast("string"),
        )
        fields["incident_id"] = F.concat(*key_parts)
    return incidents.withColumns(fields)
