"""Check running totals and next rows against window functions when groups span many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyard.operators.ordering import with_next_row, with_running_total
from tallyard.runtime import small_table
from tests.support.compare import assert_rows_equal


@pytest.fixture
def skewed(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "23")
    rng = random.Random(2)
    records = [
        (rng.choice([40, rng.randrange(80)]), turn, rng.randrange(9))
        for turn in range(400)
    ]
    return small_table(spark, records, "team int, turn int, amount bigint")


def test_running_total(skewed):
    order_by = [F.desc("amount"), "turn"]
    team_window = Window.partitionBy("team")
    expected_df = skewed.select(
        "*",
        F.row_number().over(team_window.orderBy(*order_by)),
        F.sum("amount").over(team_window.orderBy(*order_by)),
        F.sum("amount").over(team_window),
    )
    assert_rows_equal(
        with_running_total(skewed, ["team"], order_by, "amount"), expected_df
    )


def test_next_row(skewed):
    next_row = F.lead(F.struct("*")).over(Window.partitionBy("team").orderBy("turn"))
    assert_rows_equal(
        with_next_row(skewed, ["team"], ["turn"]), skewed.withColumn("next", next_row)
    )
