"""Column expressions for names, ids and JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed from names: tab, line feed, vertical tab, form feed, carriage return, the Unicode space
# separators, the line and paragraph separators and the byte order mark.
WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\p{Zs}\u2028\u2029\uFEFF]"


def trim_name(name: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. The lookbehind keeps matching linear on long inner runs of spaces."""
    return F.regexp_replace(
        name,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty, and false otherwise."""
    return F.isnotnull(text) & (_to_column(text) != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = _to_column(text)
    return F.when(text != "", text)


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return empty_to_null(text).otherwise(default)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire text, including any trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, with explicit nulls and UTC timestamps."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
