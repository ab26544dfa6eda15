"""Check that multi-step queries do not depend on executor-local state."""

import pytest

from tallyard.queries import insights, jobs, lifecycle
from tests.support.compare import assert_rows_equal, rows
from tests.support.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        lifecycle.linked_cases,
        lifecycle.category_transitions,
        insights.issue_pareto,
        insights.issue_variants,
        jobs.lookup_history,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    expected = rows(result_df)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)
