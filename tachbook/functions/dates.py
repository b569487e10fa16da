"""Date parsing for flight log strings. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    trim,
    trunc,
    when,
    year,
)

from tachbook.functions.text import ascii_upper

_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_MONTH_NAME_DATE_PATTERN = r"\A\d\d-[A-Za-z]{3}-\d\d\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string. Return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_form(text: Column) -> Column:
    """Detect the date format of ``text``, ignoring surrounding spaces. The date itself is not validated."""
    text = trim(text)
    return (
        when(text.rlike(_ISO_DATE_PATTERN), "iso")
        .when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), "iso_time")
        .when(text.rlike(_DAY_FIRST_DATE_PATTERN), "day_first")
        .when(text.rlike(_MONTH_NAME_DATE_PATTERN), "month_name")
        .otherwise("invalid")
    )


def parse_date_by_format(text: Column, date_format: Column) -> Column:
    """Parse ``text`` using the format detected by ``date_form``. Return null for invalid dates."""
    text = trim(text)
    month = find_in_set(ascii_upper(text.substr(4, 3)), lit(_MONTH_NAMES))
    iso_text = (
        when(date_format == "iso_time", substring_index(text, " ", 1))
        .when(
            date_format == "day_first",
            regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
        )
        .when(
            date_format == "month_name",
            format_string("20%s-%02d-%s", text.substr(8, 2), month, text.substr(1, 2)),
        )
    )
    return when(date_format == "iso", text.try_cast("date")).otherwise(
        parse_iso_date(iso_text)
    )


def month_start(date: Column) -> Column:
    return trunc(date, "month")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return 12 * year(date) + F.month(date)
