"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyard.llm import queries
from tallyard.llm.dedup import minhash
from tallyard.llm.dedup.groups import find_multi_member_groups, find_spanning_edges
from tallyard.llm.dedup.minhash import drop_near_duplicates, find_near_duplicates
from tallyard.llm.dedup.sketches import MinHash
from tallyard.llm.dedup.stars import find_connected_components
from tallyard.llm.statements import DUPLICATE_COMPONENTS_SQL
from tallyard.runtime import small_table
from tallyard.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), root, n == root) for n, root in sorted(roots.items())
    ]


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("width, block_size", [(5, 512), (4, 6)])
def test_groups_match_brute_force_across_shingle_and_block_sizes(
    spark, width, block_size
):
    base = prose(1, 150)
    passage = prose(2, 100)
    long_text = prose(3, 30_000)
    texts = [
        *(mutate_text(base, seed, seed % 6) for seed in range(70)),
        *(f"{passage} {prose(seed // 2, 20 + seed)}" for seed in range(10, 70)),
        *(make_number_text(8 * step, 8 * step + 100) for step in range(25)),
        *(long_text, mutate_text(long_text, 0, 100), long_text[:100_000]),
        *(EDGE_CASE_TEXTS * 2),
        *("ONE", "one two", "One\ttwo", "two one", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    result = find_near_duplicates(
        make_documents(spark, texts), MinHash(width, block_size=block_size)
    )
    assert rows(result) == brute_force_dedup(texts, width)


def test_regroups_buckets_skewed_by_shared_passage_without_losing_matches(spark):
    texts = [
        mutate_text(f"{prose(0, 60)} {prose(1 + seed // 2, 45)}", seed, 1)
        for seed in range(240)
    ]
    with mock.patch.object(
        minhash, "_rarest_minima", wraps=minhash._rarest_minima
    ) as regroup_spy:
        result = find_near_duplicates(
            make_documents(spark, texts), MinHash(block_size=3)
        )
    assert regroup_spy.called and rows(result) == brute_force_dedup(texts, 5)


def test_long_texts_are_compared_in_smaller_blocks(spark):
    class MemoryLimitedMinHash(MinHash):
        def exact_test(self):
            matcher = MinHash.exact_test(self)

            def match_with_limit(texts):
                if len(texts) > 20:
                    raise MemoryError(f"{len(texts)} long texts in one block")
                return matcher(texts)

            return match_with_limit

    base = prose(1, 8_500)
    texts = [
        mutate_text(base, seed, 260 if seed % 10 == 9 else 5) for seed in range(40)
    ]
    actual = rows(
        find_near_duplicates(
            make_documents(spark, texts), MemoryLimitedMinHash(block_size=48)
        )
    )
    assert (
        actual == brute_force_dedup(texts, 5)
        and sum(is_kept for *_, is_kept in actual) == 5
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_number_text(0, 104),
        make_number_text(0, 84),
        make_number_text(500, 604),
        make_number_text(500, 583),
    ]
    actual = rows(
        find_near_duplicates(make_documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(DUPLICATE_COMPONENTS_SQL).fetchall()
    assert_rows_equal(queries.duplicate_components(spark, sample_dir), expected)


def test_large_near_duplicate_group_produces_one_edge_per_duplicate(spark):
    base = prose(1, 200)
    payloads = make_documents(
        spark, (mutate_text(base, seed, 1) for seed in range(400))
    )
    payloads = payloads.selectExpr("doc_id AS node", "text AS payload")
    with Workspace() as workspace:
        members = workspace.store(
            find_multi_member_groups(payloads.select(F.lit(0).alias("group"), "node"))
        )
        edges = find_spanning_edges(
            members, payloads, MinHash().exact_test(), 16, workspace
        )
        assert rows(edges) == [(node, 0) for node in range(1, 400)]


def test_finds_connected_components_of_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, spoke) for spoke in range(300, 600))]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace() as workspace:
        result = find_connected_components(
            small_table(spark, edges * 2, "a bigint, b bigint"), workspace
        )
        assert rows(result) == sorted(
            (n, root) for n, root in roots.items() if n != root
        )


def test_keeps_one_document_per_group(spark):
    text, other = prose(1), prose(2)
    texts = [text, mutate_text(text, 0, 1), other, other, None, None, text, text]
    df = with_conflicting_columns(
        make_documents(spark, texts, [5, 3, 7, 7, 8, 9, None, None]), "node", "kept"
    )
    deduplicated = drop_near_duplicates(df)
    assert rows(deduplicated, "doc_id") == [(None,), (None,), (3,), (7,), (8,), (9,)]
    assert deduplicated.dtypes == df.dtypes and preserves_input_columns(deduplicated)


def test_treats_rows_with_same_id_as_one_node(spark):
    df = make_documents(
        spark, [prose(1), prose(1), prose(2), prose(2), prose(1)], [1, 2, 2, 3, None]
    )
    actual = rows(find_near_duplicates(df), "doc_id", "component_id", "kept")
    assert actual == [
        (None, None, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
