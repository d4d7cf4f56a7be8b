"""Strict numeric parsing, rounding and averaging.

Spark's built-in casts accept padding, "NaN" and suffixes such as "1f". These parsers return null for such inputs.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tunetable.functions.text import matches_fully

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Exceeds the maximum number of digits on either side of a SQL decimal's point.
_OVERFLOW_DIGITS = 39


def _truncate_decimal_text(text: Column, places: int) -> Column:
    """Truncate a numeric string to `places` decimals and append a sticky digit: 1 if precision was lost, else 0.

    A direct cast expands the exponent in full, which is infeasible for values like 1e-999999999. This only shifts the
    decimal point, and bounds the shift by the range of a SQL decimal.
    """
    digits = F.regexp_replace(text, r"\A[+-]?[0.]*|\.|[eE].*", "")
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"), F.lit(0.0)
    )
    num_integer_digits = (
        F.length(digits) - F.length(F.regexp_extract(text, r"\.(\d*)", 1)) + exponent
    )
    precision = clamp(num_integer_digits + places, 0, places + _OVERFLOW_DIGITS).cast(
        "int"
    )
    sticky_digit = (F.length(F.rtrim(digits, F.lit("0"))) > precision).cast("int")
    sign = F.when(text.startswith("-"), "-0").otherwise("0")
    return F.concat(
        sign,
        F.rpad(digits, precision, F.lit("0")),
        sticky_digit,
        F.lit(f"e-{places + 1}"),
    )


def _try_cast_decimal(text: Column, places: int, sql_type: str) -> Column:
    is_plain_decimal = matches_fully(
        text, rf"-?\d{{1,{_OVERFLOW_DIGITS}}}(?:\.\d{{0,{places}}})?"
    )
    return (
        F.when(is_plain_decimal, text)
        .when(
            matches_fully(text, DECIMAL_PATTERN), _truncate_decimal_text(text, places)
        )
        .try_cast(sql_type)
    )


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse a decimal, rounding half up to the scale of `sql_type`. Return null on invalid input or overflow."""
    return _try_cast_decimal(text, _OVERFLOW_DIGITS, sql_type)


def parse_unrounded(text: Column, places: int) -> Column:
    """Parse a decimal, preserving comparisons with numbers of up to `places` decimals. Return null on failure."""
    return _try_cast_decimal(text, places, f"decimal({places + 21}, {places + 1})")


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an integral value such as "85", "85.0" or "8.5e1" as integer type `sql_type`. Return null on failure."""
    integer_text = F.regexp_extract(_truncate_decimal_text(text, 0), "(.*)0e", 1)
    return (
        F.when(matches_fully(text, r"-?\d+"), text)
        .when(matches_fully(text, DECIMAL_PATTERN), integer_text)
        .try_cast(sql_type)
    )


def parse_digits(text: Column, max_value: int) -> Column:
    """Parse unsigned digits as an int. Return null if invalid or greater than `max_value`."""
    number = text.try_cast("int")
    return F.when(matches_fully(text, r"\d+") & (number <= max_value), number)


def parse_float(text: Column) -> Column:
    """Parse a decimal string as a 32-bit float. Return null if invalid or not finite."""
    number = text.try_cast("float")
    return F.when(
        matches_fully(text, DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_boolean(text: Column) -> Column:
    """Parse exactly "true" or "false" as a boolean. Return null for anything else."""
    return F.when(text.isin("true", "false"), text == "true")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to `places` decimals by scaling it, rounding half to even, and scaling back."""
    return F.rint(value * 10**places) / 10**places


def decimal_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean of a decimal column over a group or window as a double, ignoring nulls.

    The sum is exact, so the result does not depend on partitioning. It also avoids the limited scale that
    `avg` returns for decimals.
    """
    total, count = F.sum(value), F.count(value)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return F.try_divide(total.cast("double"), count)
