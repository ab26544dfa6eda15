"""Analyse work items that are linked by a shared delivery ticket or document.

Tickets are numbered per plant, so a delivery ticket has the composite key (plant, ticket).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import usable_serial
from tallyard.functions.numbers import normalize_plant_number
from tallyard.operators.components import connected_components
from tallyard.operators.enrichment import with_plant_number
from tallyard.operators.grouped import drop_null_keys
from tallyard.operators.ordering import with_next_row
from tallyard.storage.scratch import materialize

_TICKET_KEY = ("plant", "ticket")


def find_reworked_tickets(categorized: DataFrame) -> DataFrame:
    """Find tickets with multiple work items, with their categories, agent count and date range.

    The distinct id count is distributed across tasks. Only categories and agent codes, which have
    low cardinality, are collected into sets.
    """
    return (
        drop_null_keys(with_plant_number(categorized), ["id", *_TICKET_KEY])
        .groupBy(*_TICKET_KEY)
        .agg(
            F.count_distinct("id").alias("work_items"),
            F.array_join(F.sort_array(F.collect_set("category")), ",").alias(
                "categories"
            ),
            F.size(F.collect_set("agent")).cast("long").alias("agent_count"),
            F.min(usable_serial("start_date")).alias("first_start"),
            F.max(usable_serial("end_date")).alias("last_end"),
        )
        .filter(F.col("work_items") > 1)
    )


def compute_category_transitions(items: DataFrame) -> DataFrame:
    """Count category transitions between a ticket's consecutive work items, with the mean gap in days."""
    ticket_events = (
        drop_null_keys(with_plant_number(items), _TICKET_KEY)
        .filter(usable_serial("start_date").isNotNull())
        .select(*_TICKET_KEY, "start_date", "id", "category")
    )
    transition_counts = (
        with_next_row(ticket_events, _TICKET_KEY, ["start_date", "id"])
        .filter(F.col("next").isNotNull())
        .groupBy(
            F.col("category").alias("from_category"),
            F.col("next.category").alias("to_category"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(F.col("next.start_date") - F.col("start_date")).alias("avg_gap_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return transition_counts.select(
        "from_category",
        "to_category",
        "transitions",
        (F.col("transitions") / outgoing_total).alias("from_share"),
        "avg_gap_days",
    )


def group_linked_cases(incidents: DataFrame) -> DataFrame:
    """Group ids into cases: the connected components formed by shared tickets or documents.

    ``case_id`` is the smallest id in the case. An id without links forms a singleton case.
    """
    valid_df = drop_null_keys(incidents, ["id"], [*_TICKET_KEY, "document_no"])
    labels = connected_components(_build_edges(valid_df)).withColumnRenamed(
        "node", "id"
    )
    cases = materialize(
        labels.groupBy("label").agg(
            F.min("id").alias("case_id"), F.count("*").alias("case_size")
        )
    )
    linked = labels.join(cases, "label").drop("label")
    singletons = valid_df.select(
        "id", F.col("id").alias("case_id"), F.lit(1).alias("case_size")
    )
    return (
        linked.unionByName(singletons)
        .groupBy("id")
        .agg(F.min("case_id").alias("case_id"), F.max("case_size").alias("case_size"))
    )


def _build_edges(incidents: DataFrame) -> DataFrame:
    """Link each id to the smallest id on the same ticket or document: one edge per id, not per pair."""
    document = F.col("document_no")
    ticket = F.col("ticket")
    link_keys = F.array(
        F.when(document != "", F.concat(F.lit("document/"), document)),
        F.when(
            ticket != "",
            F.concat(normalize_plant_number().cast("string"), F.lit("/"), ticket),
        ),
    )
    id_key_pairs = incidents.select("id", F.explode(link_keys).alias("paper")).filter(
        "paper IS NOT NULL"
    )
    shared_keys = materialize(
        id_key_pairs.groupBy("paper")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    return (
        id_key_pairs.join(shared_keys, "paper")
        .filter("first_id < id")
        .selectExpr("first_id AS a", "id AS b")
        .distinct()
    )
