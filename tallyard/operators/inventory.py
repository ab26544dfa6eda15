"""Report quantities that were delivered but not goods-issued. Units are never converted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import null_safe_sum
from tallyard.functions.text import contains_token
from tallyard.operators.grouped import BY_AGENT, drop_null_keys, percent_of_group
from tallyard.rules import INVENTORY_TASKS, INVENTORY_UNITS
from tallyard.schema import require_columns

_AGG_FUNCTIONS = {"mean": F.avg, "sum": F.sum}
_SHARE_SCOPES = ("group", "global")


def filter_inventory_rows(
    detail: DataFrame,
    by: Sequence[str] = BY_AGENT,
    *,
    units: Sequence[str] = INVENTORY_UNITS,
    tasks: Sequence[str] = INVENTORY_TASKS,
    source_units: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Select the inventory report's input: rows matching one of ``tasks`` and one of ``units``.

    If given, ``source_units`` replaces the ``tasks`` filter: a row matches if its task text
    mentions a source system and its unit is one of that system's units.
    """
    columns = ["region", "plant", "unit", "task_text", *by, "delivery_quantity"]
    require_columns(detail, columns, "detail")
    if source_units is None:
        task_filter = F.col("task_text").isin(*tasks)
    else:
        task_filter = F.lit(False)
        for source, allowed_units in source_units.items():
            task_filter |= contains_token("task_text", source) & F.col("unit").isin(
                *allowed_units
            )
    return detail.filter(task_filter & F.col("unit").isin(*units)).select(*columns)


def aggregate_unit_totals(df: DataFrame, by: Sequence[str] = BY_AGENT) -> DataFrame:
    """Count rows and sum quantity per region, plant, unit, task and group. Supports streaming."""
    keys = ["region", "plant", "unit", "task_text", *by]
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            null_safe_sum("delivery_quantity").alias("quantity"),
        )
    )


def pivot_units(
    totals: DataFrame,
    by: Sequence[str] = BY_AGENT,
    *,
    units: Sequence[str] = INVENTORY_UNITS,
    combine: str = "mean",
) -> DataFrame:
    """Pivot to one ``qty_`` column per unit, holding the 'mean' or 'sum' of its per-task totals."""
    if combine not in _AGG_FUNCTIONS:
        raise ValueError(
            f"combine must be one of {tuple(_AGG_FUNCTIONS)}, not {combine!r}"
        )
    quantity_exprs = [
        F.coalesce(
            _AGG_FUNCTIONS[combine](F.when(F.col("unit") == unit, F.col("quantity"))),
            F.lit(0.0),
        ).alias(f"qty_{unit.lower()}")
        for unit in units
    ]
    return totals.groupBy("region", "plant", *by).agg(*quantity_exprs)


def add_unit_shares(
    pivoted: DataFrame,
    within: Sequence[str] = BY_AGENT,
    units: Sequence[str] = INVENTORY_UNITS,
) -> DataFrame:
    """Add a ``pct_`` column per unit: the row's share of its ``within`` group, or 0 if undefined.

    The window contains at most one row per lookup entry and agent, regardless of incident volume.
    """
    shares = {
        f"pct_{unit}": F.coalesce(percent_of_group(f"qty_{unit}", within), F.lit(0.0))
        for unit in map(str.lower, units)
    }
    return pivoted.withColumns(shares)


def build_inventory_report(
    detail: DataFrame,
    by: Sequence[str] = BY_AGENT,
    *,
    units: Sequence[str] = INVENTORY_UNITS,
    tasks: Sequence[str] = INVENTORY_TASKS,
    source_units: Mapping[str, Sequence[str]] | None = None,
    combine: str = "mean",
    share_scope: str = "group",
) -> DataFrame:
    """Pivot quantity by unit per region, plant and group, with 'group' or 'global' percentages.

    By default each quantity is the mean of the per-task sums, matching the monthly report:
    10 tons for one task and 30 for the other give 20. ``combine="sum"`` gives 40.
    """
    if share_scope not in _SHARE_SCOPES:
        raise ValueError(
            f"share_scope must be one of {_SHARE_SCOPES}, not {share_scope!r}"
        )
    filtered = filter_inventory_rows(
        detail, by, units=units, tasks=tasks, source_units=source_units
    )
    pivoted = pivot_units(
        aggregate_unit_totals(filtered, by), by, units=units, combine=combine
    )
    return add_unit_shares(pivoted, by if share_scope == "group" else (), units)
