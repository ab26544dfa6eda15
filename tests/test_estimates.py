"""Check that sketch estimates and samples stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyard.operators import sampling, sketches
from tallyard.queries import insights
from tallyard.queries.inputs import Inputs
from tests.support.compare import rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_workload_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT agent, coalesce(report_month, 'all'), count(*), count(DISTINCT id),
                  count(DISTINCT (plant, ticket)) FILTER (ticket NOTNULL),
                  count(DISTINCT sold_to_party)
           FROM {{report_detail}} GROUP BY agent, ROLLUP (report_month) ORDER BY 1, 2""",
        data_dir,
    )
    estimated = rows(insights.approx_agent_workload(spark, data_dir))
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_workload_sketches_stay_small_and_merge_without_double_counting(spark):
    detail_df = spark.range(400_000).selectExpr(
        *(
            "'A' AS agent",
            "string(id % 2) AS report_month",
            "id div 2 AS id",
            "1 AS plant",
        ),
        *("string(id) AS ticket", "'' AS sold_to_party"),
    )
    monthly_sketches_df = sketches.build_workload_sketches(detail_df)
    assert max(len(row.tickets) for row in monthly_sketches_df.collect()) < 20_000
    (estimate,) = rows(sketches.estimate_workload(monthly_sketches_df, ["agent"]))
    assert estimate[1:] == pytest.approx((400_000, 200_000, 400_000, 1), rel=0.05)


def test_ticket_delay_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT region, category, list_sort(list(end_date - ticket_date)) FROM {{report_detail}}
           WHERE region NOTNULL AND {{usable end_date}} + {{usable ticket_date}} NOTNULL
           GROUP BY ALL ORDER BY 1, 2""",
        data_dir,
    )
    estimated = rows(insights.approx_ticket_delay(spark, data_dir))
    for estimate, (region, category, delays) in zip(estimated, exact, strict=True):
        assert estimate[:3] == (region, category, len(delays))
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == value]
            rank_error = min(abs(rank - quantile * len(delays)) for rank in ranks)
            assert rank_error <= 0.005 * len(delays) + 1


def assert_top_issues(estimated, exact):
    total = sum(exact.values())
    reported_issues = {issue for issue, _, _ in estimated}
    assert reported_issues >= {
        issue for issue, count in exact.items() if count >= 0.005 * total
    }
    for issue, estimate, total_rows in estimated:
        assert total_rows == total and exact[issue] >= 0.004 * total
        assert abs(estimate - exact[issue]) <= max(0.001 * total, 1)


def test_top_issues(spark, data_dir):
    exact = fetch_sql_rows(
        "SELECT work_item_text AS text, count(*) FROM {{cleaned_rows}} WHERE text <> '' GROUP BY 1",
        data_dir,
    )
    assert_top_issues(rows(insights.approx_top_issues(spark, data_dir)), dict(exact))


def test_top_issues_when_cardinality_exceeds_sketch_capacity(spark):
    text_sql = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    cleaned_df = spark.range(400_000).select(F.expr(text_sql).alias("work_item_text"))
    ((issue, estimate, total),) = rows(sketches.approx_top_issues(cleaned_df))
    assert (issue, total) == ("just in", 400_000) and abs(estimate - 2000) <= 400


def test_review_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    strata = fetch_sql_rows(
        """SELECT agent, category, list_sort(list(DISTINCT id))
           FROM {{report_detail}} WHERE id NOTNULL GROUP BY ALL""",
        data_dir,
    )
    sample = rows(insights.review_sample(spark, data_dir))
    ids_by_stratum = defaultdict(set)
    relative_ranks = []
    for agent, category, item_id, population in sample:
        ids_by_stratum[agent, category, population].add(item_id)
    for agent, category, ids in strata:
        sampled_ids = ids_by_stratum.pop((agent, category, len(ids)))
        assert len(sampled_ids) == min(20, len(ids))
        relative_ranks += [
            (ids.index(item_id) + 0.5) / len(ids) for item_id in sampled_ids
        ]
    assert len(relative_ranks) == len(sample)
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 1.2 * math.sqrt(
        len(relative_ranks)
    )

    repartitioned_df = Inputs(spark, data_dir).detail().repartition(3)
    assert rows(sampling.draw_stratified_sample(repartitioned_df)) == sample
