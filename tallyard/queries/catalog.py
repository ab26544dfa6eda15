"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyard.queries import (
    audits,
    extracts,
    insights,
    jobs,
    lifecycle,
    preparation,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

THEMES = (preparation, reports, audits, extracts, lifecycle, insights, jobs, streams)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every query module by name, in definition order."""
    return {
        name: member
        for module in THEMES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
