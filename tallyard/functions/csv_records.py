"""Strict RFC 4180 parsing of CSV records.

``from_csv`` requires one schema for all files and silently repairs invalid quoting. Extracts have
varying columns, and malformed records must be rejected rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear in time and constant in stack depth.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD_TEXT = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'


def is_validly_quoted(record: ColumnOrName) -> Column:
    """Check that every quote opens a field, closes one, or is doubled inside a quoted field."""
    return as_column(record).rlike(_RECORD)


def split_record(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted fields. Returns null if the quoting is invalid."""
    record = as_column(record)
    escaped = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_TEXT), 1
    )
    unescaped = F.transform(
        escaped, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_validly_quoted(record), unescaped
    )
