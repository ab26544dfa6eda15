"""Strict number parsing, NaN-safe sums and report percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, as_column

# Spreadsheets, like doubles, keep 15 significant digits.
_MAX_DIGITS = 15
_DIGITS_PATTERN = rf"\A[0-9]{{1,{_MAX_DIGITS}}}\z"

# Spark's built-in cast would also accept '12D', 'NaN' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with magnitude below 10^15. Returns null for any other text."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < 10.0**_MAX_DIGITS), value
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse like ``decimal_number`` but return a long, or null if the value is not an integer."""
    text = as_column(text)
    value = text.try_cast("double")
    # Casting to double can hide a fractional part through precision loss or underflow.
    significant_digits = F.length(
        F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))
    )
    is_exact = (significant_digits == 0) | (
        (significant_digits <= _MAX_DIGITS) & (value != 0)
    )
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("long")).when(
        (decimal_number(text) % 1 == 0) & is_exact, value.try_cast("long")
    )


def normalize_plant_number(plant: ColumnOrName = "plant") -> Column:
    """Return the numeric plant join key: '0101', '101.0' and '1.01E+02' all become 101."""
    return whole_number(as_column(plant).cast("string"))


def null_safe_sum(column: ColumnOrName) -> Column:
    """Sum a double column, treating null and NaN as 0."""
    return F.coalesce(F.sum(F.nanvl(column, F.lit(0.0))), F.lit(0.0))


def round_two_decimals(value: Column) -> Column:
    """Scale by 100, round half to even and scale back. The result is never negative zero."""
    return F.rint(value * 100) / 100 + 0.0


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if the total is 0."""
    return round_two_decimals(F.try_divide(part, total) * 100)


def percent_text(percentage: Column) -> Column:
    """Format a percentage with as few decimals as needed, but at least one: '50.0%', '33.33%'."""
    return F.concat(percentage.cast("string"), F.lit("%"))
