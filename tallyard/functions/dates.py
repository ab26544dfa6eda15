"""Spreadsheet serial dates and date strings. Results are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tallyard.functions import ColumnOrName, as_column, bind_once
from tallyard.functions.numbers import decimal_number
from tallyard.schema import quoted

SERIAL_ORIGIN = "1899-12-30"
SECONDS_PER_DAY = 86_400

# Larger serials are sentinel values (2958465 for "still open") or mistyped dates (20250815).
MAX_SERIAL = 132_000

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

_MONTH_NAMES_TEXT = "January February March April May June July August September October November December"


def usable_serial(serial: ColumnOrName) -> Column:
    """Return the serial if it is in the valid range (0 to ``MAX_SERIAL``), otherwise null."""
    serial = as_column(serial)
    return F.when(serial.between(0, MAX_SERIAL), serial)


def serial_to_days(serial: ColumnOrName) -> Column:
    """Floor a valid serial to an integer number of days."""
    return F.floor(usable_serial(serial)).cast("int")


def serial_to_seconds(serial: ColumnOrName) -> Column:
    """Convert a valid serial to seconds, rounded to the nearest second."""
    return F.floor(usable_serial(serial) * SECONDS_PER_DAY + 0.5)


def days_to_date(days: ColumnOrName) -> Column:
    """Convert an integer day offset from ``SERIAL_ORIGIN`` to a date."""
    return F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), days)


def seconds_to_timestamp(seconds: ColumnOrName, origin: str = SERIAL_ORIGIN) -> Column:
    """Convert an offset in seconds from ``origin`` to a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, F.lit(origin).cast("timestamp_ntz"))


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a serial to a date. Returns null if the serial is invalid."""
    return days_to_date(serial_to_days(serial))


def serial_to_timestamp(serial: ColumnOrName, origin: str = SERIAL_ORIGIN) -> Column:
    """Convert a valid serial to a ``timestamp_ntz``, e.g. 45870.5 to 2025-08-01 12:00:00."""
    return seconds_to_timestamp(serial_to_seconds(serial), origin)


def timestamp_to_serial(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a serial, with whole-second precision."""
    return (timestamp - F.lit(SERIAL_ORIGIN).cast("timestamp_ntz")).cast(
        "long"
    ) / SECONDS_PER_DAY


def text_to_serial(text: ColumnOrName) -> Column:
    """Parse a date field into a serial. Returns null if it cannot be parsed.

    Numbers keep their value. Date strings may be ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or
    month/day/year, and must be real calendar dates within the valid serial range.
    """
    trimmed = F.trim(text)
    iso_text = F.when(trimmed.rlike(_ISO_DATE), trimmed).when(
        trimmed.rlike(_MONTH_DAY_YEAR),
        F.regexp_replace(trimmed, _MONTH_DAY_YEAR, "$3-$1-$2"),
    )
    parsed_serial = bind_once(
        timestamp_to_serial(iso_text.try_cast("timestamp_ntz")), usable_serial
    )
    return F.coalesce(decimal_number(text), parsed_serial)


def column_to_serial(df: DataFrame, column_name: str) -> Column:
    """Convert a numeric, string, date or timestamp column to a serial."""
    column = F.col(quoted(column_name))
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, StringType):
        return text_to_serial(column)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return timestamp_to_serial(column.cast("timestamp_ntz"))
    return column.cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the floored number of days between two serials, or null if either is invalid."""
    return F.floor(usable_serial(end) - usable_serial(start))


def days_spent(
    start: ColumnOrName = "start_date", end: ColumnOrName = "end_date"
) -> Column:
    """Return a work item's duration in whole days, or 0 if its dates are missing or reversed."""
    return F.greatest(days_between(start, end), F.lit(0))


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the calendar year, month, English month name and ISO week, keyed by column name."""
    date = as_column(timestamp).cast("date")
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.get(F.lit(_MONTH_NAMES_TEXT.split()), F.month(date) - 1),
        "week": F.weekofyear(date),
    }
