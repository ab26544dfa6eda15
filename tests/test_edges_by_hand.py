"""Edge-case tests for each query, using synthetic incidents and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallyard.queries import audits, extracts, insights, lifecycle, preparation, reports
from tests.support.compare import assert_rows_equal, rows
from tests.support.example import LOCK_MESSAGE
from tests.support.tables import make_incident, write_data_dir

AUGUST_1_SERIAL = 45870.0
PRICING, STOCK = "APEX pricing", "COMMAND stock"
LOOKUPS = {
    "plants": [
        {
            "plant": "1",
            "coordinator": "K",
            "region": "R",
            "market_name": "M",
            "stronghold": "S",
        },
        {"plant": "2", "coordinator": "K", "region": "R"},
    ],
    "team_agents": [{"agent": agent} for agent in "ABB"],
    "task_categories": [
        {"entry_no": 1, "category": "Pricing", "task_text": PRICING},
        {"entry_no": 2, "category": "Inventory", "task_text": STOCK},
    ],
}


def item(item_id=None, start=0, days=None, month=8, **overrides):
    """Build an incident starting ``start`` days after 1 August; defaults to open, agent A, plant 1."""
    start_date = None if start is None else AUGUST_1_SERIAL + start
    dates = {
        "start_date": start_date,
        "end_date": None if days is None else start_date + days,
    }
    defaults = {
        "id": item_id,
        "plant": "1",
        "agent": "A",
        "report_month": f"2025-{month:02}",
    }
    return make_incident(**(defaults | dates | overrides))


def make_csv_records(*files):
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for file_id, lines in enumerate(files)
        for record_no, text in enumerate(lines, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *incidents, **tables):
        data_dir = tmp_path / query.__name__
        return query(
            spark,
            write_data_dir(data_dir, LOOKUPS | tables | {"incidents": list(incidents)}),
        )

    return run_query


def test_item_skipping_a_month_is_dropped_and_neither_new_nor_carried_over(run):
    result_df = run(
        lifecycle.extract_changes,
        *(
            item(1, month=5),
            item(2, month=5),
            item(1, month=7),
            item(1, days=1, month=7),
        ),
        *(item(2, month=8), item(3, month=8)),
    )
    assert rows(result_df) == [
        ("2025-05", 2, 2, 0, 0, 0, 2),
        ("2025-07", 1, 0, 1, 1, 1, 0),
        ("2025-08", 2, 1, 0, 0, 0, 2),
    ]


def test_handoffs_use_latest_extract_and_skip_unassigned_months(run):
    agents = ["A", None, "x", "A", "B"]
    assignments = [
        item(1, month=month, agent=agent) for month, agent in enumerate(agents, 1)
    ]
    later_version = item(1, month=5, agent="x", extracted_at=datetime(2025, 9, 2))
    result_df = run(
        lifecycle.agent_handoffs,
        *assignments,
        later_version,
        item(1, month=1, agent="B"),
    )
    assert rows(result_df) == [("A", "x", 2, 1, True), ("x", "A", 1, 1, False)]


def test_backlog_fills_date_gaps_and_closes_negative_durations_on_start_date(run):
    result_df = run(
        lifecycle.open_backlog_daily, item(1, 0.9, 1.2), item(2, 0, -5), item(3, 3)
    )
    assert [(day.day, *counts) for _, day, *counts in rows(result_df)] == [
        (1, 2, 1, 1),
        (2, 0, 0, 1),
        (3, 0, 1, 0),
        (4, 1, 0, 1),
    ]


def test_backlog_aging_bucket_boundaries(run):
    aged_items = [item(age, 0.9 - age) for age in (7, 8, 30, 31, 90)]
    placeholder = item(91, -91, end_date=2958465.0)
    latest = item(0, 0.1, work_item_text=LOCK_MESSAGE)
    result_df = run(lifecycle.backlog_aging, *aged_items, placeholder, latest)
    assert rows(result_df) == [("A", "Other", 6, 1, 2, 2, 1, 91)]


def test_percentiles_use_nearest_rank_method(run):
    durations = [-1, 0, 1, 1, 2, 3, 4.5, 6, 7, 8, 9, 20]
    result_df = run(
        lifecycle.resolution_percentiles,
        *(item(n, 0, d) for n, d in enumerate(durations)),
    )
    assert rows(result_df) == [("A", "Other", 11, 4.5, 9, 20, 20)]


def test_unposted_stock_uses_latest_version_of_each_open_item(run):
    def make_stock_item(item_id, quantity, **overrides):
        return item(
            item_id,
            task_text=STOCK,
            unit="TON",
            delivery_quantity=quantity,
            **overrides,
        )

    result_df = run(
        lifecycle.unposted_stock,
        *(
            make_stock_item(1, 99.0, month=7),
            make_stock_item(1, 10.0, ticket_date=AUGUST_1_SERIAL + 0.9),
            make_stock_item(2, -4.0),
        ),
        *(
            make_stock_item(3, float("nan"), ticket_date=-1.0),
            make_stock_item(4, 5.0, month=7),
            make_stock_item(4, 5.0, days=1),
        ),
    )
    assert rows(result_df) == [(1, None, "TON", 3, 6.0, date(2025, 8, 1))]


def test_spike_must_exceed_three_times_baseline(run):
    days = [
        ("1", 0, 56),
        ("1", 28, 6),
        ("2", 0, 56),
        ("2", 28, 7),
        ("3", 27, 9),
        ("4", 28, 4),
    ]
    incidents = [
        item(n, day, plant=plant) for plant, day, count in days for n in range(count)
    ]
    assert rows(run(lifecycle.plant_spikes, *incidents)) == [
        (2, date(2025, 8, 29), 7, 2.0)
    ]


def test_ticket_rework_requires_distinct_ids_at_same_plant(run):
    result_df = run(
        lifecycle.ticket_rework,
        item(1, 0, 2, ticket="7", task_text=PRICING),
        item(2, 1, ticket="7", plant="01", agent=None, end_date=2958465.0),
        *[item(3, ticket="7", plant="2")] * 2,
    )
    assert rows(result_df) == [
        (1, "7", 2, "Other,Pricing", 1, AUGUST_1_SERIAL, AUGUST_1_SERIAL + 2)
    ]


def test_transitions_break_start_date_ties_by_id(run):
    steps = [(2, 0, STOCK), (1, 0, PRICING), (3, 1.5, PRICING), (4, 2, PRICING)]
    incidents = [
        item(item_id, start, ticket="7", task_text=task)
        for item_id, start, task in steps
    ]
    assert rows(run(lifecycle.category_transitions, *incidents)) == [
        ("Inventory", "Pricing", 1, 1.0, 1.5),
        ("Pricing", "Inventory", 1, 0.5, 0.0),
        ("Pricing", "Pricing", 1, 0.5, 0.5),
    ]


def test_pareto_cutoff_includes_issue_reaching_eighty_percent(run):
    texts = [*"aaaaAAAdcb", "12", None]
    result_df = run(
        insights.issue_pareto, *(item(work_item_text=text) for text in texts)
    )
    assert rows(result_df.drop("category")) == [
        ("a", 7, 1, 0.7, True),
        ("b", 1, 2, 0.8, True),
        ("c", 1, 3, 0.9, False),
        ("d", 1, 4, 1.0, False),
    ]


def test_variants_require_at_least_seventy_percent_trigram_similarity(run):
    texts = ["abcdefghijkl"] * 600 + ["abcdefghi", "abcdefgh"]
    result_df = run(
        insights.issue_variants, *(item(work_item_text=text) for text in texts)
    )
    assert rows(result_df) == [("abcdefghi", "abcdefghijkl", 0.7, 1, 600)]


def test_rollup_distinguishes_null_market_from_subtotal(run):
    result_df = run(
        reports.region_rollup,
        item(1, 0, 3, object_type="COMPLETED"),
        item(1, plant="2"),
    )
    assert rows(result_df) == [
        ("market", "R", None, None, 1, 1, 0, 0.0),
        ("market", "R", "M", None, 1, 1, 1, 3.0),
        ("plant", "R", None, 2, 1, 1, 0, 0.0),
        ("plant", "R", "M", 1, 1, 1, 1, 3.0),
        ("region", "R", None, None, 2, 1, 1, 1.5),
        ("total", None, None, None, 2, 1, 1, 1.5),
    ]


def test_trend_treats_missing_month_as_zero(run):
    starts = [-62, -62, -1, -31, 0, 0, 30.9]
    result_df = run(
        reports.category_trend, *(item(n, start) for n, start in enumerate(starts))
    )
    assert rows(result_df.drop("plant", "category")) == [
        ("2025-05", 2, 0, None, 2),
        ("2025-07", 2, 0, None, 4),
        ("2025-08", 3, 2, 50.0, 5),
    ]


def test_top_ten_customers_break_ties_by_customer_code(run):
    tied_items = [item(1, sold_to_party=code) for code in "jihgfedcbaa"]
    top_customer_items = [
        item(n, sold_to_party="z", customer_name=name) for n, name in enumerate("YX")
    ]
    result_rows = rows(
        run(reports.top_customers, *tied_items, *top_customer_items).drop("category")
    )
    assert result_rows == [
        *((code, rank, None, 1, 1) for rank, code in enumerate("abcdefghi", 2)),
        ("z", 1, "X", 2, 1),
    ]


def test_monthly_performance_ranks_ties_equally_and_lags_across_gaps(run):
    durations = [(6, "A", 4), (6, "B", 4), (7, "B", 1), (8, "A", 2), (8, "B", 0)]
    incidents = [
        item(1, 0, days, month, agent=agent) for month, agent, days in durations
    ]
    result_df = run(reports.monthly_agent_performance, *incidents)
    assert rows(
        result_df, "report_month", "agent", "speed_rank", "previous_avg_days"
    ) == [
        ("2025-06", "A", 1, None),
        ("2025-06", "B", 1, None),
        ("2025-07", "B", 1, 4.0),
        ("2025-08", "A", 2, 4.0),
        ("2025-08", "B", 1, 1.0),
    ]


def test_inventory_filters_units_by_source_and_computes_share_of_grand_total(run):
    loads = [("A", "apex", "TON", 1), ("B", PRICING, "TON", 2), ("A", STOCK, "TON", 50)]
    loads += [("A", STOCK, "YD3", 4), ("B", PRICING, "YD3", 50)]
    incidents = [
        item(agent=a, task_text=t, unit=u, delivery_quantity=q) for a, t, u, q in loads
    ]
    assert rows(run(reports.inventory_by_source, *incidents)) == [
        ("R", 1, "A", 1, 0, 4, 33.33, 0, 100),
        ("R", 1, "B", 2, 0, 0, 66.67, 0, 0),
    ]


def test_as_of_join_does_not_fall_back_to_older_snapshot_for_missing_plant(run):
    snapshots = [
        {"saved_month": "2025-03", "plant": "01", "coordinator": "K"},
        {"saved_month": "2025-06", "plant": "2", "coordinator": "L"},
    ]
    incidents = [item(month, month=month) for month in (2, 3, 5, 6)]
    result_df = run(preparation.enrich_as_of, *incidents, plant_snapshots=snapshots)
    assert rows(result_df, "id", "saved_month", "is_matched", "coordinator") == [
        (2, None, False, None),
        (3, "2025-03", True, "K"),
        (5, "2025-03", True, "K"),
        (6, "2025-06", False, None),
    ]


def test_date_anomalies_classify_each_row_by_first_matching_rule(run):
    invalid_items = item(start=None), item(end_date=2958465.0), item(days=-0.1)
    result_df = run(audits.date_anomalies, *invalid_items, item(days=0), item(days=5.9))
    assert rows(result_df) == [("A", 1, 1, 1, 2, 2.5, 1.0)]


def test_id_conflicts_are_per_month_and_null_safe(run):
    duplicates = (
        item(1),
        item(1, extracted_at=datetime(2025, 9, 2)),
        item(3),
        item(3, month=7),
    )
    result_df = run(
        audits.id_conflicts, *duplicates, item(2), item(2, agent="B", ticket="")
    )
    assert rows(result_df) == [
        ("2025-08", 1, 2, 1, ""),
        ("2025-08", 2, 2, 2, "ticket,agent"),
    ]


def test_lookup_conflicts_count_join_fanout_from_duplicate_keys(run):
    duplicate_plant = {"plant": "1.0", "coordinator": "L", "region": "R"}
    plants = [*LOOKUPS["plants"], duplicate_plant, {"plant": "3"}]
    incidents = item(), item(agent="x"), item(work_item_text=LOCK_MESSAGE)
    result_df = run(audits.lookup_conflicts, *incidents, plants=plants)
    assert rows(result_df) == [(1, 2, 2, 1, False, 2, 2), (3, 1, 0, 0, True, 0, 0)]


def test_null_counts_include_nan_but_not_empty_strings(run):
    counts = dict(
        rows(run(audits.null_counts, item(ticket="", start_date=float("nan")), item(1)))
    )
    assert len(counts) == 25
    assert [counts[name] for name in ("ticket", "start_date", "unit", "agent")] == [
        1,
        1,
        2,
        0,
    ]


def test_row_counts_by_source_agent_and_category(run):
    tasks = [PRICING, STOCK, "command and apex", None]
    incidents = [*(item(task_text=task, agent="B") for task in tasks), item(agent="a")]
    assert rows(run(audits.source_counts, *incidents)) == [(4, 2, 2, 1, 1)]
    assert rows(run(audits.agent_counts, *incidents)) == [("B", 4)]
    assert rows(run(audits.category_coverage, *incidents)) == [(2, 2)]
    assert rows(run(audits.category_distribution, *incidents)) == [
        ("Inventory", 1, 2, 2, 2),
        ("Other", 2, 1, 2, 2),
        ("Pricing", 1, 3, 2, 2),
    ]


def test_duplicate_detection_uses_microsecond_precision(run):
    later_item = item(extracted_at=datetime(2025, 9, 1, microsecond=1))
    signed_zeros = item(delivery_quantity=0.0), item(delivery_quantity=-0.0)
    assert rows(
        run(audits.quality_profile, item(), later_item, item(unit=""), *signed_zeros)
    ) == [(5, 1, 1, 0)]


def test_headers_match_exactly_and_duplicates_use_first_occurrence(run):
    records = make_csv_records(['﻿ID,id,"Plant",ID,'])
    result_df = run(
        extracts.conform_schema, extract_files=[{"file_id": 0}], extract_records=records
    )
    assert result_df.filter("status = 'missing'").count() == 21
    assert rows(result_df.filter("status != 'missing'").drop("file_id")) == [
        ("", "extra", None, 4, 1),
        ("ID", "found", "id", 0, 2),
        ("Plant", "found", "plant", 2, 1),
        ("id", "extra", None, 1, 1),
    ]


def test_text_column_is_resolved_by_name_before_position(run):
    ten_commas = "," * 10
    lock_message = "IS currently  being processed"
    records = make_csv_records(
        [
            f"Work item text{ten_commas}x",
            f"kept{ten_commas}{lock_message}",
            f"{lock_message}{ten_commas}y",
        ],
        [f"{ten_commas}Renamed", f"{ten_commas}{lock_message}", ten_commas],
        ["Short", lock_message],
    )
    assert rows(run(extracts.resolve_by_position, extract_records=records)) == [
        (0, 2, "name", "kept"),
        (1, 3, "position", None),
        (2, 2, "none", None),
    ]


def test_misspelt_agents_differ_only_in_case_or_whitespace(run):
    incidents = [item(agent=agent) for agent in ("A", "a", " b", " b", "AB", None)]
    assert rows(run(audits.misspelt_agents, *incidents)) == [
        (" b", "B", 2),
        ("a", "A", 1),
    ]


def test_outliers_use_geometric_mean_of_positive_quantities(run):
    quantities = enumerate([1.0, 1.0, 1.0, 10_000.0, 0.0, -5.0])
    incidents = [
        item(n, product_code="P", unit="TON", delivery_quantity=q)
        for n, q in quantities
    ]
    result_df = run(audits.quantity_outliers, *incidents)
    assert_rows_equal(result_df.select("id", "usual_quantity"), [(3, 10.0)])


def test_stronghold_conflicts_ignore_nulls_on_either_side(run):
    incidents = [item(stronghold=name) for name in ("S", "T", "T", None)]
    result_df = run(
        audits.stronghold_conflicts, *incidents, item(plant="2", stronghold="T")
    )
    assert rows(result_df) == [(1, "T", "S", 2)]


def test_item_is_late_only_if_absent_from_start_month_extracts(run):
    on_time_items = item(2), item(3, -1, month=7), item(3, -1)
    result_df = run(audits.late_reported_items, item(1, -0.1), *on_time_items)
    assert rows(result_df) == [("2025-07", "2025-08", 1)]
