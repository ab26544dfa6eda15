"""Check that AQE splits skewed join partitions when broadcast joins are disabled."""

import re

import pytest

from tallyard.operators.detail import ReportScope, get_dropped_rows
from tallyard.operators.enrichment import categorize, enrich_with_plants, filter_agents
from tallyard.operators.quality import find_id_conflicts
from tallyard.schema import SHEET_COLUMN_NAMES
from tests.support.compare import get_physical_plan

OPERATORS = {
    "plant": (
        lambda df, lookup_df: enrich_with_plants(df, lookup_df)
        .groupBy("plant")
        .count(),
        1,
    ),
    "agent": (
        lambda df, lookup_df: filter_agents(df, lookup_df).groupBy("agent").count(),
        1,
    ),
    "counted agent": (
        lambda df, lookup_df: filter_agents(df, lookup_df, "counts").select("id"),
        1,
    ),
    "task": (
        lambda df, lookup_df: categorize(df, lookup_df)
        .groupBy("task_text", "category")
        .count(),
        1,
    ),
    "dropped rows": (
        lambda df, lookup_df: get_dropped_rows(
            df, ReportScope(lookup_df, lookup_df)
        ).select("reason"),
        2,
    ),
    "repeated ids": (lambda df, _: find_id_conflicts(df), 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_keys_trigger_skew_join(spark, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100b")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100b")
    string_exprs = [
        f"string(id) AS {column}" for column in SHEET_COLUMN_NAMES if column != "id"
    ]
    ids_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 300 = 0, id % 41, 7) AS id"
    )
    skewed_df = ids_df.selectExpr("id", "'2025-08' AS report_month", *string_exprs)
    lookup_df = spark.range(41).selectExpr(
        "id AS entry_no", "string(id) AS category", *string_exprs
    )

    operator, expected_skew_joins = OPERATORS[name]
    result_df = operator(skewed_df, lookup_df)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert len(re.findall(r"Join\(skew=true\)", final_plan)) == expected_skew_joins
