"""Object store naming conventions and the table completion message."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    encode,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
)

from tachbook.functions.text import is_missing

# Producers and subscribers depend on these values: the object-created event type, the completion
# marker name, the object URI scheme and the completion message template.
FINALIZED = "google.cloud.storage.object.v1.finalized"
MARKER_NAME = "processed/{table}/_SUCCESS"
URI_SCHEME = "gs"
COMPLETION_MESSAGE = (
    "Pipeline Spark terminé avec succès pour la table BigQuery '{table}'."
)

UPLOAD_AREA = "raw_data"
STAGING_AREA = "staging"
PROCESSED_AREA = "processed"
AREAS = (UPLOAD_AREA, STAGING_AREA, PROCESSED_AREA)

_MARKER_PREFIX_PATTERN = r"\A" + MARKER_NAME.format(table="([^/]+)")
# Allow one trailing LF. Java's "$" would also accept CR and Unicode line terminators.
_MARKER_PATTERN = _MARKER_PREFIX_PATTERN + r"\n?\z"


def is_marker(name: Column) -> Column:
    """Check whether an object is a completion marker. The prefix check supports predicate pushdown."""
    return name.startswith(PROCESSED_AREA) & name.rlike(_MARKER_PATTERN)


def extract_marker_table(name: Column) -> Column:
    """Extract the table name from a completion marker. Return null for other objects."""
    return when(is_marker(name), regexp_extract(name, _MARKER_PATTERN, 1))


def is_in_area(name: Column, *areas: str, depth: int = 1) -> Column:
    """Check whether ``name`` is under one of ``areas``, followed by at least ``depth`` non-empty folder names."""
    has_area_prefix = reduce(or_, (name.startswith(f"{prefix}/") for prefix in areas))
    return has_area_prefix & name.rlike(rf"\A(?:[^/]+/){{{depth + 1}}}")


def area(name: Column) -> Column:
    """Return the top-level prefix of ``name`` if it is one of ``AREAS``, otherwise ``other``."""
    prefix = substring_index(name, "/", 1)
    return when(prefix.isin(*AREAS) & name.contains("/"), prefix).otherwise("other")


def path_segment(name: Column, index: int) -> Column:
    """Return the path segment at the zero-based ``index``, or null if it is out of range."""
    return get(split(name, "/", index + 2), index)


def disposition(name: Column) -> Column:
    """Classify an object for the notifier as ``missing_name``, ``notify`` or ``ignored``."""
    return (
        when(is_missing(name), "missing_name")
        .when(is_marker(name), "notify")
        .otherwise("ignored")
    )


def invalid_marker_reason(name: Column) -> Column:
    """Return the reason ``name`` is not a valid marker name, or null if it is valid."""
    return (
        when(is_marker(name), None)
        .when(name.rlike("(?i)" + _MARKER_PATTERN), "wrong_case")
        .when(name.rlike(_MARKER_PREFIX_PATTERN), "trailing_text")
        .otherwise("wrong_path")
    )


def object_uri(bucket: Column, name: Column, scheme: str = URI_SCHEME) -> Column:
    """Build an unescaped object URI. Return null if the bucket is null or the name is null or empty."""
    return when(name != "", concat(lit(f"{scheme}://"), bucket, lit("/"), name))


def format_completion_message(
    table_name: Column, template: str = COMPLETION_MESSAGE
) -> Column:
    """Replace ``{table}`` in ``template`` with the table name, without escaping it."""
    return replace(lit(template), lit("{table}"), table_name)


def encode_payload(message: Column) -> Column:
    return encode(message, "UTF-8")
