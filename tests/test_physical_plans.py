"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from tallyard.queries import audits, lifecycle, reports
from tallyard.queries.catalog import all_queries
from tests.support.compare import assert_matches_statement, get_physical_plan

REPORTS = [
    query for query in all_queries().values() if query.__module__ == reports.__name__
]


@pytest.mark.parametrize("query", REPORTS)
def test_report_is_lazy_and_scans_once_without_python_udfs(spark, sample_dir, query):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    plan = get_physical_plan(query(spark, sample_dir))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(query.__name__)
    assert plan.count("incidents.parquet") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    scan = get_physical_plan(reports.inventory_report(spark, sample_dir)).partition(
        "incidents.parquet"
    )[2]
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*)", scan
    ).groups()
    assert "In(unit" in pushed_filters and "In(task_text" in pushed_filters
    expected_columns = [
        "task_text",
        "plant",
        "work_item_text",
        "delivery_quantity",
        "unit",
        "agent",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_id_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        lifecycle.unposted_stock(spark, sample_dir)
    )


def test_lookups_above_threshold_are_not_broadcast(spark, configure, odd_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    scorecard_df = reports.agent_performance(spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(scorecard_df)
    assert_matches_statement(scorecard_df, "agent_performance", odd_dir)


def test_quality_profile_shuffles_hashes_instead_of_full_rows(spark, sample_dir):
    plan = get_physical_plan(audits.quality_profile(spark, sample_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "work_item_text" in columns for columns in shuffle_inputs
    )
