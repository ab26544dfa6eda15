"""Test reports against hand-calculated results for a small example dataset and its variations."""

from datetime import date, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyard.operators import quality, reconciliation, summaries
from tallyard.operators.cleaning import clean_incidents, drop_phrase_rows
from tallyard.operators.detail import (
    build_category_subsets,
    get_dropped_rows,
    build_report_detail,
    filter_by_source_system,
)
from tallyard.operators.enrichment import (
    add_calculated_fields,
    categorize,
    enrich_with_plants,
    filter_agents,
)
from tallyard.operators.inventory import build_inventory_report
from tallyard.operators.scorecard import build_scorecard
from tallyard.operators.taxonomy import find_unmapped_tasks
from tallyard.schema import PLANTS
from tests.support import example
from tests.support.compare import assert_rows_equal, rows
from tests.support.example import INCIDENT_ROWS, PLANT_ROWS
from tests.support.tables import make_incident, make_dataframe


@pytest.fixture(scope="module")
def incidents(spark):
    return make_dataframe(spark, INCIDENT_ROWS)


@pytest.fixture(scope="module")
def detail(spark, incidents):
    return build_report_detail(incidents, example.scope(spark))


def collect_row_numbers(df):
    return sorted(int(ticket) for (ticket,) in rows(df, "ticket"))


def test_detail_and_source_tables(detail):
    assert collect_row_numbers(detail) == list(range(1, 14))
    assert collect_row_numbers(filter_by_source_system(detail, "APEX")) == [
        2,
        4,
        5,
        6,
        10,
        11,
    ]
    assert collect_row_numbers(filter_by_source_system(detail, "COMMAND")) == [
        1,
        3,
        6,
        7,
        8,
        9,
        12,
        13,
    ]


def test_reconciliation_accounts_for_dropped_rows(spark, incidents):
    scope = example.scope(spark)
    plant_counts_df = reconciliation.count_rows_by_plant(incidents, scope)
    assert rows(reconciliation.build_stage_funnel(plant_counts_df)) == [
        (1, "loaded", 18, 0),
        (2, "cleaned", 17, 1),
        (3, "joined", 15, 2),
        (4, "allowed", 13, 2),
    ]
    assert rows(reconciliation.find_orphan_plants(plant_counts_df)) == [(999, 1, True)]
    assert rows(get_dropped_rows(incidents, scope), "id", "reason") == [
        (14, "lock_message"),
        (15, "unknown_plant"),
        (16, "bad_plant"),
        (17, "agent_not_listed"),
        (18, "agent_not_listed"),
    ]


def test_scorecard(detail):
    assert_rows_equal(build_scorecard(detail), example.EXPECTED_SCORECARD)


def test_scorecard_ignores_row_order_and_partitioning(spark):
    shuffled_df = make_dataframe(spark, INCIDENT_ROWS[::-1]).repartition(5)
    assert_rows_equal(
        build_scorecard(build_report_detail(shuffled_df, example.scope(spark))),
        example.EXPECTED_SCORECARD,
    )


def test_top_plants(detail):
    assert rows(summaries.get_top_plants(detail)) == [
        ("A", 101, "Contract", "33.33%", 2),
        ("A", 101, "Inventory", "33.33%", 2),
        ("A", 102, "Inventory", "16.67%", 1),
        ("B", 103, "Inventory", "66.67%", 2),
        ("B", 104, "Inventory", "33.33%", 1),
        ("C", 101, "STPO", "33.33%", 1),
        ("C", 102, "Interface", "33.33%", 1),
        ("C", 103, "Pricing", "33.33%", 1),
    ]
    top_plant_df = summaries.get_top_plants(detail, k=1)
    assert rows(top_plant_df, "agent", "plant") == [("A", 101), ("B", 103), ("C", 101)]


def test_issue_mix(detail):
    assert rows(summaries.compute_issue_mix(detail)) == [
        ("A", "33.33%", "0%", "50.0%", "0.0%", "0%", "0%", "83.33%"),
        ("B", "0%", "0%", "100.0%", "0%", "0%", "0%", "100.0%"),
        ("C", "0%", "33.33%", "0%", "33.33%", "33.33%", "0%", "99.99%"),
    ]


def test_inventory_report(detail):
    assert rows(build_inventory_report(detail)) == [
        ("EAST", 103, "B", 0.0, 0.0, 8.0, 0.0, 0.0, 100.0),
        ("WEST", 101, "A", 20.0, 0.0, 0.0, 25.0, 0.0, 0.0),
        ("WEST", 102, "A", 60.0, 0.0, 0.0, 75.0, 0.0, 0.0),
    ]
    summed_df = build_inventory_report(detail, combine="sum").filter("agent = 'A'")
    assert rows(summed_df, "plant", "qty_ton", "pct_ton") == [
        (101, 40.0, 40.0),
        (102, 60.0, 60.0),
    ]


@pytest.mark.parametrize("option", ["combine", "share_scope"])
def test_inventory_report_rejects_unknown_options(detail, option):
    with pytest.raises(ValueError, match=option):
        build_inventory_report(detail, **{option: "median"})


def test_coordinator_summary(detail):
    assert rows(summaries.build_coordinator_summary(detail)) == [
        ("COORD_1", "Contract", 2, 3.0, 2, 100.0),
        ("COORD_1", "Interface", 1, 1.0, 0, 0.0),
        ("COORD_1", "Inventory", 3, 100.0, 1, 33.33),
        ("COORD_1", "Pricing", 0, 4.0, 1, None),
        ("COORD_1", "STPO", 1, 1.0, 1, 100.0),
        ("COORD_2", "Inventory", 3, 20.0, 1, 33.33),
        ("COORD_2", "Other", 1, 0.0, 0, 0.0),
        ("COORD_2", "Pricing", 1, 1.0, 1, 100.0),
    ]


def test_category_crosstab(detail):
    assert rows(summaries.build_category_crosstab(detail)) == [
        ("COORD_1", 101, 2, 0, 0, 2, 0, 0, 1, 5),
        ("COORD_1", 102, 0, 0, 1, 1, 0, 0, 0, 2),
        ("COORD_2", 103, 0, 0, 0, 2, 1, 1, 0, 4),
        ("COORD_2", 104, 0, 0, 0, 1, 0, 0, 0, 1),
    ]
    assert (
        "incomplete"
        not in summaries.build_category_crosstab(detail, categories=None).columns
    )


def test_category_subsets_follow_taxonomy_order_and_partition_detail(detail):
    subsets = build_category_subsets(detail)
    assert list(subsets) == [
        "Contract",
        "Pricing",
        "Interface",
        "STPO",
        "Inventory",
        "Other",
    ]
    row_numbers = [
        row_number
        for subset_df in subsets.values()
        for row_number in collect_row_numbers(subset_df)
    ]
    assert sorted(row_numbers) == list(range(1, 14))


def test_duplicate_plant_key_fans_out_rows_without_masking_orphans(spark, incidents):
    scope = example.scope(spark, plants=[*PLANT_ROWS, PLANT_ROWS[0]])
    plant_counts_df = reconciliation.count_rows_by_plant(incidents, scope)
    audit_df = reconciliation.build_join_audit(plant_counts_df).drop("match_rate")
    assert rows(audit_df) == [(17, 22, -5, 2, 7, 1)]
    assert rows(reconciliation.get_orphan_examples(plant_counts_df), "plant") == [
        (999,)
    ]


def test_null_plant_keys_match_only_when_enabled(spark, incidents):
    plants_df = make_dataframe(spark, [*PLANT_ROWS, {"coordinator": "NOBODY"}], PLANTS)
    assert 16 not in collect_row_numbers(enrich_with_plants(incidents, plants_df))
    assert 16 in collect_row_numbers(
        enrich_with_plants(incidents, plants_df, match_null_keys=True)
    )


def test_lookup_columns_get_suffix_on_case_insensitive_name_collision(spark, incidents):
    plants_df = make_dataframe(spark, PLANT_ROWS, PLANTS).withColumnRenamed(
        "stronghold", "STRONGHOLD"
    )
    assert {"stronghold", "STRONGHOLD_coord"} <= set(
        enrich_with_plants(incidents, plants_df).columns
    )


def test_issue_is_unknown_when_main_category_text_is_all_null(detail):
    null_text_df = detail.withColumn("work_item_text", F.lit(None).cast("string"))
    assert (
        rows(build_scorecard(null_text_df), "issue", "occurrences")
        == [("Unknown", 0)] * 3
    )


def test_percentages_are_null_when_agent_has_only_null_ids(detail):
    null_ids_df = detail.filter("agent = 'C'").withColumn(
        "id", F.lit(None).cast("long")
    )
    assert (
        rows(summaries.get_top_plants(null_ids_df), "pct", "incidents")
        == [(None, 0)] * 3
    )
    assert rows(summaries.compute_issue_mix(null_ids_df)) == [
        ("C", "0%", None, "0%", None, None, "0%", None)
    ]


def test_validation_error_lists_missing_columns(spark, incidents, detail):
    with pytest.raises(ValueError, match=r"plants: .*\['plant'\]"):
        enrich_with_plants(
            incidents, make_dataframe(spark, PLANT_ROWS, PLANTS).drop("plant")
        )
    with pytest.raises(ValueError, match=r"incidents: .*\['agent'\]"):
        build_report_detail(incidents.drop("agent"), example.scope(spark))
    with pytest.raises(ValueError, match=r"detail: .*\['id'\]"):
        build_scorecard(detail.drop("id"))


def test_quality_profile_counts_duplicates_with_nulls_and_tolerates_missing_columns(
    spark,
):
    duplicated_df = make_dataframe(
        spark, [*INCIDENT_ROWS, INCIDENT_ROWS[5], INCIDENT_ROWS[5]]
    )
    assert rows(quality.profile_data_quality(duplicated_df)) == [(20, 2, 8, 8)]
    assert rows(quality.profile_data_quality(duplicated_df.select("ticket"))) == [
        (20, 2, 0, 0)
    ]


def test_filters_record_row_counts_in_single_pass(incidents):
    cleaning_observation = Observation()
    agent_observation = Observation()
    filter_agents(
        clean_incidents(incidents, counts=cleaning_observation),
        ["B", "C"],
        agent_observation,
    ).collect()
    assert cleaning_observation.get == {
        "rows_before": 18,
        "rows_kept": 17,
        "rows_removed": 1,
    }
    assert agent_observation.get == {
        "rows_before": 17,
        "rows_kept": 6,
        "rows_removed": 11,
    }


def test_empty_agent_list_filters_out_all_rows(incidents):
    assert filter_agents(incidents, []).isEmpty()


def test_phrase_filter_falls_back_to_eleventh_column(spark):
    incidents_df = make_dataframe(
        spark,
        [
            make_incident(work_item_text="IS currently being processed"),
            make_incident(id=2),
        ],
    )
    assert rows(
        drop_phrase_rows(incidents_df.withColumnRenamed("work_item_text", "Msg.")), "id"
    ) == [(2,)]
    assert drop_phrase_rows(incidents_df.select("id")).count() == 2


def test_duplicate_taxonomy_task_maps_to_last_category(spark):
    tasks_df = make_dataframe(
        spark, [make_incident(task_text=text) for text in ("x", "y", "X", None)]
    )
    categorized_df = categorize(tasks_df, {"First": ["x", "y"], "Second": ["x"]})
    expected = [(None, "Other"), ("X", "Other"), ("x", "Second"), ("y", "First")]
    assert rows(categorized_df, "task_text", "category") == expected


def test_nearest_task_is_independent_of_page_size(spark):
    tasks_df = make_dataframe(
        spark, [make_incident(task_text=example.STPO.lower() + "é")]
    )
    for page_size in (2, 1000):
        unmapped_df = find_unmapped_tasks(tasks_df, page_size=page_size)
        assert rows(unmapped_df, "nearest_task", "edit_distance") == [(example.STPO, 1)]
    assert rows(find_unmapped_tasks(tasks_df, {}), "nearest_task", "edit_distance") == [
        (None, None)
    ]


def test_calculated_fields(incidents):
    row = add_calculated_fields(incidents).filter("ticket = '2'").first()
    assert (row.year, row.month, row.month_name, row.week) == (2025, 8, "August", 31)
    assert (row.incident_id, row.is_completed, row.days_since_ticket) == (
        "101_2",
        1,
        None,
    )


@pytest.mark.parametrize(
    "start",
    [45656, 45656.0, "12/30/2024", date(2024, 12, 30), datetime(2024, 12, 30, 12)],
)
def test_calculated_fields_accept_any_date_type_and_skip_fields_with_missing_inputs(
    spark, start
):
    calculated_df = add_calculated_fields(
        spark.range(1).select(F.lit(start).alias("start_date"))
    )
    assert calculated_df.columns == [
        "start_date",
        "start_ts",
        "year",
        "month",
        "month_name",
        "week",
    ]
    assert rows(calculated_df, "year", "month_name", "week") == [(2024, "December", 1)]
