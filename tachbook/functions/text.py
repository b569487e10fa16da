"""String parsing and normalization for identifiers, numbers, CSV fields and JSON."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    translate,
    when,
)

_NUMBER_PATTERN = (
    r"\A(?: *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+|NaN|-?Inf)\z"
)
_CSV_FIELD_PATTERN = r'("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches everything up to and including the next string-valued member.
_JSON_MEMBER_PREFIX_PATTERN = (
    rf'(?:[^":]++|:(?!\s*+")|{_JSON_STRING_PATTERN})*+:\s*+{_JSON_STRING_PATTERN}'
)


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only. Spark's ``upper`` takes seconds to load its Unicode tables."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def plain_id(identifier: Column) -> Column:
    """Normalize an id by keeping only ASCII letters and digits and converting to uppercase."""
    return ascii_upper(regexp_replace(identifier, "[^A-Za-z0-9]+", ""))


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation (optionally space-padded), NaN, Inf or -Inf; otherwise return null.

    A plain cast would also accept strings such as ``2d`` or ``infinity``.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_bigint(text: Column) -> Column:
    """Parse a digits-only string as a bigint. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip enclosing quotes. Lines without quotes take a fast path."""
    unquoted = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 2)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def unescape_csv_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_csv_fields``. Return null for an empty field."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def repair_truncated_json(text: Column) -> Column:
    """Trim a truncated JSON object to its last complete string member and close any open braces.

    Partial members are dropped; their values are never inferred.
    """
    valid_prefix = regexp_extract(text, rf"\A(?:{_JSON_MEMBER_PREFIX_PATTERN})*+", 0)
    without_strings = regexp_replace(valid_prefix, _JSON_STRING_PATTERN, "")
    unclosed_braces = regexp_count(without_strings, lit(r"\{")) - regexp_count(
        without_strings, lit(r"\}")
    )
    return concat(valid_prefix, repeat(lit("}"), unclosed_braces))
