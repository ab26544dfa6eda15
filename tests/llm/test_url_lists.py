"""Tests for the URL list as-of join, using fixed cases and a replay. All sites are fictional."""

import random
from datetime import datetime, timedelta

from tallyard.llm.url_lists import ACTIONS, apply_url_rules, validity_intervals
from tallyard.runtime import small_table
from tests.llm.support import (
    preserves_input_columns,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, rows


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def entries(spark, *rule_entries):
    records = [
        (rule, action, day(start), day(end))
        for rule, action, start, end in rule_entries
    ]
    schema = (
        "rule string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    )
    return small_table(spark, records, schema)


def make_captures(spark, *captures):
    records = [
        (capture_id, url, day(fetch_day))
        for capture_id, (url, fetch_day) in enumerate(captures)
    ]
    return small_table(
        spark, records, "id bigint, url string, fetched_at timestamp_ntz"
    )


def collect_kept_flags(df):
    return [is_kept for _, is_kept in rows(df, "id", "kept")]


def test_converts_entries_to_validity_intervals(spark):
    intervals_df = validity_intervals(
        entries(
            spark,
            ("https://A.test/", "block", 0, None),
            ("a.test", "block", 0, 2),
            ("a.test", "remove", 4, None),
            ("a.test", "allow", 9, None),
            ("a.test", "BLOCK", 9, 19),
            ("b.test/x/", "allow", 1, None),
            ("b.test/x", "unknown", 2, None),
            ("c.test", "block", 5, 5),
            (None, "block", 1, None),
            ("d.test", None, 1, None),
            ("d.test", "block", None, None),
        )
    ).selectExpr("rule", "action", "day(valid_from)", "day(valid_to)")
    assert rows(intervals_df) == [
        ("a.test", "block", 1, 5),
        ("a.test", "block", 10, 20),
        ("b.test/x", "allow", 2, None),
    ]


def test_applies_rules_as_of_fetch_time(spark):
    entries_df = entries(
        spark, ("a.test", "block", 10, None), ("a.test", "remove", 20, None)
    )
    captures_df = make_captures(
        spark,
        *(("http://a.test", fetch_day) for fetch_day in (9.99, 10, 19.99, 20, None)),
    )
    result_df = apply_url_rules(captures_df, entries_df.drop("expires_at"))
    assert collect_kept_flags(result_df) == [True, False, False, True, True]


def test_matches_whole_host_labels_and_path_segments_using_most_specific_rule(spark):
    entries_df = entries(
        spark,
        ("spam.test", "block", 0, None),
        ("spam.test/docs", "allow", 0, None),
        ("good.spam.test", "allow", 0, None),
        ("[::1]", "block", 0, None),
    )
    expected = {
        "HTTPS://me:pw@WWW.Spam.test.:8080//a?x=/docs#y": False,
        "spam.test/docsy": False,
        "http://good.test@spam.test": False,
        "http://[::1]:80/": False,
        "http://" + "a." * 5_000 + "spam.test" + "/b" * 50_000: False,
        "http://spam.test/docs/a": True,
        "http://x.good.spam.test/a": True,
        "http://notspam.test": True,
        "http://spam.test.example/?u=@spam.test": True,
        "///": True,
        "": True,
        None: True,
    }
    result_df = apply_url_rules(
        make_captures(spark, *((url, 1) for url in expected)), entries_df
    )
    assert dict(zip(expected, collect_kept_flags(result_df))) == expected


def test_long_rule_histories_match_reference_replay(spark):
    rng = random.Random(7)
    rules = ["a.test", "a.test/x", "a.test/x/y", "w.a.test", "w.a.test/x"]
    rule_entries = [
        (
            rng.choice(rules),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 1, start + 9]),
        )
        for start in rng.choices(range(300), k=400) + [5_000]
    ]
    captures = [("https://w.a.test/x/y/z", rng.randrange(-5, 330)) for _ in range(500)]

    def find_active_rule(fetch_day):
        for rule in reversed(rules):
            history = [
                (start, ACTIONS.index(action), end or 10**6)
                for entry_rule, action, start, end in rule_entries
                if entry_rule == rule and start <= fetch_day
            ]
            _, priority, end = max(history, default=(0, 0, 0))
            if priority and fetch_day < end:
                return rule, ACTIONS[priority]
        return None, None

    result_df = apply_url_rules(
        make_captures(spark, *captures), entries(spark, *rule_entries)
    )
    assert rows(result_df, "id", "rule", "action") == [
        (capture_id, *find_active_rule(fetch_day))
        for capture_id, (_, fetch_day) in enumerate(captures)
    ]
    assert not uses_python_worker(result_df) and "NestedLoop" not in get_physical_plan(
        result_df
    )


def test_handles_empty_inputs_duplicates_and_conflicting_columns(spark):
    entries_df = entries(spark, ("a.test", "block", 0, None))
    captures_df = make_captures(spark, ("a.test", 1))
    assert collect_kept_flags(apply_url_rules(captures_df, entries(spark))) == [True]
    assert collect_kept_flags(apply_url_rules(make_captures(spark), entries_df)) == []
    duplicated_df = with_conflicting_columns(
        captures_df.union(captures_df), "rule", "kept", "at", "verdict"
    )
    result_df = apply_url_rules(
        duplicated_df,
        with_conflicting_columns(entries_df.union(entries_df), "rank", "next"),
    )
    assert collect_kept_flags(result_df) == [False, False] and preserves_input_columns(
        result_df
    )
