"""Tests for Pfair source mixing against a slot-by-slot reference scheduler."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyard.llm import queries
from tallyard.llm.mixing import Mixture, interleave, mix_sources
from tallyard.runtime import small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_input_columns,
    prose,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, rows


def make_corpus(spark, sizes):
    sources = list(Counter(sizes).elements())
    records = [
        (n, f"text {n}", "en", source, n % 9) for n, source in enumerate(sources)
    ]
    return small_table(spark, records, DOCUMENTS_SCHEMA)


def earliest_deadline_first(weights, num_slots):
    counts, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source in weights
            if floor(counts[source] / weights[source]) <= slot
        ]
        order.append(min(released, key=lambda s: ceil((counts[s] + 1) / weights[s])))
        counts[order[-1]] += 1
    return order


def compute_max_lag(order, weights):
    counts, lags = Counter(), []
    for elapsed, source in enumerate(order, 1):
        counts[source] += 1
        lags += [
            abs(counts[name] - weight * elapsed) for name, weight in weights.items()
        ]
    return max(lags)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
@example([50, 1, 1, 1, 1, 1, 1, 1, 1, 1])
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(spark, shares):
    weights = {f"s{i}": Fraction(share, sum(shares)) for i, share in enumerate(shares)}
    df = make_corpus(spark, dict.fromkeys(weights, 120))
    mixture = Mixture.weighted(df, weights)
    mixed_rows = mix_sources(df, mixture).filter("in_mixture").orderBy("slot").collect()
    order = [row.source for row in mixed_rows]
    assert [row.slot for row in mixed_rows] == list(range(mixture.slots))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert order == earliest_deadline_first(weights, mixture.slots)
    assert compute_max_lag(order, weights) < 1 and max(Counter(order).values()) >= 119


def test_downsamples_dominant_source_and_excludes_zero_weight_sources(spark):
    df = make_corpus(spark, {"hot": 500, "books": 60, None: 40, "spam": 5})
    mixture = Mixture.weighted(
        df, {"hot": 0.5, "books": 0.3, None: 0.2, "absent": 1, "spam": 0}
    )
    interleaved_df = interleave(df, mixture)
    assert interleaved_df.dtypes == df.dtypes
    order = [row.source for row in interleaved_df.collect()]
    assert Counter(order) == {"hot": 100, "books": 60, None: 40}
    assert compute_max_lag(order, {"hot": 0.5, "books": 0.3, None: 0.2}) < 1
    spam_df = (
        mix_sources(df, mixture).filter("source = 'spam'").select("slot", "in_mixture")
    )
    assert spam_df.collect() == [(None, False)] * 5


def test_temperature_sampling_downsamples_dominant_source_and_keeps_tiny_source(spark):
    df = make_corpus(spark, {"hot": 3000, "a": 500, "b": 499, "tiny": 1})
    counts = Counter(
        row.source for row in interleave(df, Mixture.tempered(df)).collect()
    )
    assert counts["hot"] == pytest.approx(1000 * 3**0.5, abs=10)
    assert counts["a"] >= 497 and counts["b"] >= 497 and counts["tiny"] == 1


@pytest.mark.parametrize(
    "sizes, resolution",
    [
        ([100 + 900 * n // 999 for n in range(1_000)], 2_000),
        ([100] * 2_100 + [1], 2_000),
        ([100_000] + [10] * 2_100, 2_000),
        ([3_000, 500, 140, 1], 5),
    ],
    ids=["uneven", "even", "one_hot", "coarse"],
)
def test_source_counts_match_temperature_scaled_weights(spark, sizes, resolution):
    df = small_table(spark, enumerate(sizes), "source int, n int").selectExpr(
        "source", "explode(sequence(1, n)) AS doc_id", "'' AS text"
    )
    interleaved_df = interleave(df, Mixture.tempered(df, resolution=resolution))
    actual = [
        count for _, count in sorted(interleaved_df.groupBy("source").count().collect())
    ]
    mean_size = sum(sizes) / len(sizes)
    expected = [min(size, round((size * mean_size) ** 0.5)) for size in sizes]
    assert sum(actual) == sum(expected)
    assert actual == expected


def test_schedules_1000_sources_by_weight_without_gaps(spark):
    sizes = {f"s{i}": 1 + i % 60 for i in range(1_000)}
    df = make_corpus(spark, sizes)
    mixed_rows = (
        mix_sources(df, Mixture.tempered(df, temperature=1)).orderBy("slot").collect()
    )
    assert [row.slot for row in mixed_rows if row.in_mixture] == list(
        range(sum(sizes.values()))
    )
    assert all(row.weight == sizes[row.source] / len(mixed_rows) for row in mixed_rows)
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)


def test_measures_blocks_by_size_column(spark):
    df = make_corpus(spark, {"a": 300, "b": 300})
    mixture = Mixture.weighted(df, {"a": 3, "b": 1}, block_size=40, size="n_chars")
    char_counts = Counter()
    for row in mix_sources(df, mixture).filter("in_mixture").collect():
        char_counts[row.source] += max(row.n_chars, 1)
    assert abs(char_counts["b"] - char_counts.total() / 4) < 40


def test_result_is_independent_of_partitioning(spark, configure):
    df = make_corpus(spark, {"a": 400, "b": 100})
    mixture = Mixture.tempered(df, block_size=4)
    expected = rows(mix_sources(df, mixture))
    configure("spark.sql.shuffle.partitions", "300")
    assert_rows_equal(mix_sources(df.repartition(3), mixture), expected)


def test_edge_case_and_duplicate_rows_get_distinct_slots(spark):
    records = [
        (None, text, None, None, None) for text in [*EDGE_CASE_TEXTS, prose(0, 50_000)]
    ] * 2
    df = with_conflicting_columns(
        small_table(spark, records, DOCUMENTS_SCHEMA), "slot", "queue", "share"
    )
    mixed_df = mix_sources(df, Mixture.tempered(df))
    assert preserves_input_columns(mixed_df)
    assert rows(mixed_df, "slot", "in_mixture") == [
        (slot, True) for slot in range(len(records))
    ]


def test_empty_input_returns_no_rows(spark):
    df = make_corpus(spark, {})
    for mixture in (Mixture.tempered(df), Mixture.weighted(df, {"a": 1})):
        assert mix_sources(df, mixture).collect() == []
        assert not mix_sources(make_corpus(spark, {"a": 1}), mixture).first().in_mixture


def test_rejects_weights_with_excessive_period(spark):
    with pytest.raises(ValueError, match="round them"):
        Mixture.weighted(
            make_corpus(spark, {"a": 1, "b": 1}), {"a": 0.123457, "b": 0.876543}
        )


def test_schedules_full_sample_corpus_without_python_workers(spark, sample_dir):
    schedule_df = queries.source_schedule(spark, sample_dir)
    result = schedule_df.orderBy("slot").collect()
    assert (
        not uses_python_worker(schedule_df)
        and len({row.doc_id for row in result}) == 1000
    )
    assert (
        compute_max_lag(
            [row.source for row in result], {r.source: r.weight for r in result}
        )
        < 1
    )
