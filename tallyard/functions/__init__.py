"""Column expressions. All use only built-in Spark functions and are safe in ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without duplicating the ``value`` expression at each reference.

    This also excludes the projection from whole-stage code generation, where the single generated
    method would otherwise exceed the JVM's size limit for compilation.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Prevent predicate pushdown from inlining an expensive expression into downstream filters.

    Spark pushes filters through a projection by inlining it, but never through a generator.
    """
    return F.explode(F.array(value))
