"""Normalise message texts and remove lock messages."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyard.functions.text import contains_phrase, is_lock_message, normalize_text
from tallyard.rules import LOCK_PHRASE
from tallyard.schema import (
    SHEET_COLUMN_NAMES,
    TEXT_COLUMN_INDEX,
    missing_columns,
    quoted,
    require_columns,
)

log = logging.getLogger(__name__)


def filter_with_metrics(
    df: DataFrame, condition: Column, counts: Observation | str
) -> DataFrame:
    """Filter rows and record ``rows_before``, ``rows_kept`` and ``rows_removed`` in the same pass.

    If ``counts`` is an ``Observation``, it holds the metrics once an action has run. If it is a
    string, the metrics go to Spark's query listeners instead, under a name with that prefix.
    """
    observed = df.withColumn("_keep", F.coalesce(condition, F.lit(False))).observe(
        f"{counts}-{uuid4().hex}" if isinstance(counts, str) else counts,
        F.count("*").alias("rows_before"),
        F.count_if("_keep").alias("rows_kept"),
        F.count_if(~F.col("_keep")).alias("rows_removed"),
    )
    return observed.filter("_keep").drop("_keep")


def normalize_column(table: DataFrame, name: str = "work_item_text") -> DataFrame:
    """Normalise a text column, or return the table unchanged if the column is missing."""
    return (
        table.withColumn(name, normalize_text(quoted(name)))
        if name in table.columns
        else table
    )


def without_lock_messages(
    incidents: DataFrame,
    phrase: str = LOCK_PHRASE,
    counts: Observation | str | None = None,
) -> DataFrame:
    """Drop rows whose normalised text contains the phrase.

    Rows with null text are kept, and the text column is not modified.
    """
    require_columns(incidents, ["work_item_text"], "incidents")
    condition = ~is_lock_message("work_item_text", phrase)
    return (
        incidents.filter(condition)
        if counts is None
        else filter_with_metrics(incidents, condition, counts)
    )


def clean_incidents(
    incidents: DataFrame,
    phrase: str = LOCK_PHRASE,
    counts: Observation | str | None = None,
) -> DataFrame:
    """Run the cleaning stage: drop lock messages and normalise the incident text.

    Missing sheet columns are logged. For ``counts``, see ``filter_with_metrics``.
    """
    if missing := missing_columns(incidents, SHEET_COLUMN_NAMES):
        log.warning("incidents lack the expected columns %s", missing)
    return normalize_column(without_lock_messages(incidents, phrase, counts))


def drop_phrase_rows(
    table: DataFrame, phrase: str = LOCK_PHRASE, column: str = "work_item_text"
) -> DataFrame:
    """Drop rows whose raw text contains the phrase, ignoring differences in case and whitespace.

    If ``column`` is missing, fall back to the eleventh column, where extracts usually store the
    text. A table with fewer columns than that is returned unchanged.
    """
    if column not in table.columns:
        if len(table.columns) <= TEXT_COLUMN_INDEX:
            log.warning("no text column among %s; all rows are kept", table.columns)
            return table
        column = table.columns[TEXT_COLUMN_INDEX]
    return table.filter(~contains_phrase(quoted(column), phrase))
