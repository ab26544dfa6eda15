"""Conform a source table to the declared column names and types."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from tallyard.functions import ColumnOrName, as_column
from tallyard.functions.dates import column_to_serial, text_to_serial
from tallyard.functions.numbers import decimal_number, whole_number
from tallyard.schema import INCIDENT_SHEET, ValueKind, SheetColumn

log = logging.getLogger(__name__)

_PARSERS = {
    ValueKind.TEXT: as_column,
    ValueKind.WHOLE_NUMBER: whole_number,
    ValueKind.NUMBER: decimal_number,
    ValueKind.DAY_SERIAL: text_to_serial,
}


def parse_typed_columns(sheet: Sequence[SheetColumn]) -> dict[str, Column]:
    """Map each numeric or date column name to an expression that parses it (null if invalid)."""
    return {
        column.name: _PARSERS[column.kind](column.name)
        for column in sheet
        if column.kind is not ValueKind.TEXT
    }


def find_missing_headers(
    header: ColumnOrName, sheet: Sequence[SheetColumn] = INCIDENT_SHEET
) -> Column:
    """Return the expected headers missing from the ``header`` array, in sheet order."""
    return F.array_except(F.lit([column.header for column in sheet]), header)


def conform_to_schema(
    df: DataFrame,
    sheet: Sequence[SheetColumn] = INCIDENT_SHEET,
    *,
    required: Iterable[str] = (),
    by_position: bool = False,
    role: str = "table",
) -> DataFrame:
    """Rename and cast the sheet's columns, and pass any extra columns through after them.

    Columns are matched by exact header or canonical name, using the leftmost of any duplicates,
    or by ordinal position if ``by_position`` is set. Missing columns are logged and filled with
    nulls, unless they are ``required``, in which case a ``ValueError`` lists them.
    """
    headers = df.columns
    if df.dtypes[: len(sheet)] == [(c.name, c.data_type.simpleString()) for c in sheet]:
        return df
    positions = (
        dict(zip(sheet, range(len(headers))))
        if by_position
        else _resolve_column_positions(headers, sheet)
    )
    missing = [column for column in sheet if column not in positions]
    if missing_required := [
        column.name for column in missing if column.name in set(required)
    ]:
        raise ValueError(
            f"{role}: required columns {missing_required} are missing; found {headers}"
        )
    if missing:
        log.warning(
            "%s: columns %s are missing", role, [column.header for column in missing]
        )

    # Headers may repeat, differ only in case or contain dots, so reference columns by position.
    positional_df = df.toDF(*(f"_{position}" for position in range(len(headers))))
    declared_cols = [
        (
            _cast_column(positional_df, f"_{positions[column]}", column).alias(
                column.name
            )
            if column in positions
            else F.lit(None).cast(column.data_type).alias(column.name)
        )
        for column in sheet
    ]
    used_names = {column.name for column in sheet}
    extra_cols = []
    for position, header in enumerate(headers):
        if position not in positions.values():
            name = f"{header}_{position}" if header.lower() in used_names else header
            used_names.add(name.lower())
            extra_cols.append(F.col(f"_{position}").alias(name))
    return positional_df.select(*declared_cols, *extra_cols)


def _resolve_column_positions(
    headers: Sequence[str], sheet: Sequence[SheetColumn]
) -> dict[SheetColumn, int]:
    columns_by_label = {
        label: column for column in sheet for label in (column.header, column.name)
    }
    positions = {}
    for position, header in enumerate(headers):
        if header in columns_by_label:
            positions.setdefault(columns_by_label[header], position)
    return positions


def _cast_column(df: DataFrame, name: str, column: SheetColumn) -> Column:
    source_type = df.schema[name].dataType
    if source_type == column.data_type:
        return F.col(name)
    if column.kind is ValueKind.DAY_SERIAL:
        return column_to_serial(df, name)
    if column.kind is ValueKind.TEXT and isinstance(source_type, FractionalType):
        return _as_identifier(F.col(name))
    castable_type = (
        IntegralType if column.kind is ValueKind.WHOLE_NUMBER else NumericType
    )
    if isinstance(source_type, castable_type):
        return F.col(name).cast(column.data_type)
    return _PARSERS[column.kind](F.col(name).cast("string"))


def _as_identifier(number: Column) -> Column:
    """Cast a number to a string, formatting integral values as plain digits and NaN as null.

    Identifier columns with missing values often arrive as doubles.
    """
    integer_value = number.try_cast("decimal(38, 0)")
    text = F.when(number == integer_value, integer_value.cast("string"))
    return text.when(~F.isnan(number), number.cast("string"))
