"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through ``expr`` without changing its value. Use at the top level of a ``select``.

    Spark pushes a filter through a projection by inlining the projected expressions, so a parse would
    run again for every field the filter references. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))
