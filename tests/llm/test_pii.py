"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyard.llm import queries
from tallyard.llm.common.tables import read_table
from tallyard.llm.pii.detection import PiiDetector
from tallyard.llm.pii.mentions import BASE_KINDS, find_mentions
from tallyard.runtime import small_table
from tallyard.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a@.-+ (é🚚",
    "0",
    "25",
    "256",
    "1.2.3.4",
    "b@c.de",
    CARD_NUMBER,
    "+1 555 0100 99",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (sum(digits[-1::-2]) + sum(doubled[n] for n in digits[-2::-2])) % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
]


def reference_base_spans(text):
    return sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_non_base_spans(detector):
    return {
        (span.kind, row.text[span.start : span.end])
        for row in detector.marked().collect()
        for span in row.spans
        if not span.base
    }


def make_documents_with_filler(spark, sentences):
    return make_documents(
        spark, (f"{prose(n)} {s} {prose(-n - 999)}" for n, s in enumerate(sentences))
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f+g@h.i 999.1.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4")
def test_base_spans_match_reference_rules(text):
    (mentions,) = find_mentions(pa.array([text])).to_pylist()
    base_mentions = [m for m in mentions if m["kind"] in BASE_KINDS]
    spans = sorted(
        (m["start"], BASE_KINDS.index(m["kind"]), m["end"]) for m in base_mentions
    )
    assert spans == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a-", "1 ", "+1", "a@", "token=", "a--"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_mentions(pa.array([unit * 200_000 + " @ 1"]))
    assert time.process_time() - start_time < 10


def test_sample_corpus_spans_match_reference_rules(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = reference_base_spans(texts[row.doc_id])
        expected = [
            f"{BASE_KINDS[kind_index]}:{start}:{end}"
            for start, kind_index, end in spans
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[1] == kind_index for span in spans) for kind_index in range(4)
        ]
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("secret")
        ] == expected


def test_bootstrapping_discovers_identifiers_over_two_iterations(spark):
    """Phone numbers seed the "ring me on" pattern, whose matches in turn seed "my pager"."""
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    df = make_documents_with_filler(
        spark,
        [f"Ring me on +1 202 555 01{n:02}" for n in range(20)]
        + [f"ring me on {number}" for number in local_numbers]
        + [f"My pager: {number}" for number in [*local_numbers, "PG-77120"]]
        + [f"the +1 303 555 01{n:02}" for n in range(20)]
        + ["the 1999-2004", "invoice 884213"],
    )
    detector = PiiDetector(df)
    assert collect_non_base_spans(detector) == {
        ("phone", number) for number in [*local_numbers, "PG-77120"]
    }
    confidence = dict(rows(detector.patterns, "phrase", "confidence"))
    assert confidence["ring me on"] > confidence["my pager"] and "the" not in confidence


def test_trusted_patterns_match_short_and_digit_free_identifiers_but_not_common_words(
    spark,
):
    # The handles and extensions are synthetic.
    handles = ["jo@intranet", "@jo_b", "4471", "zoëquill"]
    df = make_documents_with_filler(
        spark,
        [f"Ring me on +1 202 555 01{n:02}" for n in range(30)]
        + [f"user{n}@example.test gets my mail" for n in range(10)]
        + [f"🚚 ring me on: {handle}." for handle in [*handles, "Monday"]]
        + [
            "(sam.lee) gets my mail",
            "closed Monday",
            "4471 crates",
            "quickly ring me on Monday",
        ],
    )
    detector = PiiDetector(
        df.union(
            make_documents(spark, [*EDGE_CASE_TEXTS, "ring me on", "gets my mail"])
        )
    )
    assert collect_non_base_spans(detector) == {
        ("email", "sam.lee"),
        *(("phone", handle) for handle in handles),
    }
    redacted = " ".join(row.text or "" for row in detector.redacted().collect())
    assert (
        redacted.count("ring me on: [PHONE].") == len(handles)
        and "4471 crates" in redacted
    )


def test_learns_new_kind_from_custom_seeds_but_not_from_duplicate_values(spark):
    badges = [f"K{n}-20931" for n in range(5)]
    duplicates = [f"paid with {CARD_NUMBER}"] * 30 + ["paid with 100000"]
    df = make_documents_with_filler(
        spark, [f"{badge} is my badge" for badge in badges] + duplicates
    )
    seeds_df = small_table(
        spark, [(b, "badge") for b in badges[:3]], "value string, kind string"
    )
    assert collect_non_base_spans(PiiDetector(df, seeds_df)) == {
        ("badge", badge) for badge in badges
    }


def test_redaction_merges_overlapping_spans_and_preserves_clean_documents(spark):
    long_text = prose(3, 60_000)
    redactions = {
        "🚚 jo@example.test, 192.0.2.1": "🚚 [EMAIL], [IP]",
        "call +3782 822463 10005.": "call [PHONE].",
        f'token = "abc123def456" {CARD_NUMBER}': 'token = "[SECRET]" [CARD]',
        f"{long_text} AKIA{'X' * 16}": f"{long_text} [SECRET]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0, 4111 1111 1111 1112, token: something",
    ]
    redacted_df = PiiDetector(
        make_documents(spark, [*redactions, *clean_texts])
    ).redacted()
    assert rows(redacted_df) == rows(
        make_documents(spark, [*redactions.values(), *clean_texts])
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    texts = ["a@b.test", "a@b.test", "none", "x 1.1.1.1", "y"]
    df = make_documents(spark, texts, [1, 1, 1, None, None])
    detector = PiiDetector(with_conflicting_columns(df, "spans", "found", "kind"))
    span_counts_df = detector.marked().selectExpr("doc_id", "size(spans) AS spans")
    assert rows(span_counts_df) == [(None, 0), (None, 1), (1, 0), (1, 1), (1, 1)]
    assert preserves_input_columns(detector.marked()) and preserves_input_columns(
        detector.redacted()
    )


def test_empty_input_returns_no_rows(spark):
    detector = PiiDetector(make_documents(spark, []))
    assert (
        detector.marked().collect()
        == detector.redacted().collect()
        == detector.patterns.collect()
        == []
    )


def test_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    original_store, plans = Workspace.store, []

    def record_plan_and_store(workspace, df):
        plans.append(get_physical_plan(df))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", record_plan_and_store)
    plans.append(
        get_physical_plan(
            PiiDetector(make_documents(spark, ["write to jo@example.test"])).redacted()
        )
    )
    assert (
        max(len(re.findall(r"\) (ArrowEvalPython|MapInArrow)", plan)) for plan in plans)
        == 1
    )
