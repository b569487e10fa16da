"""Column expressions and DataFrame helpers shared across operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tachbook.scaling.sizes import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 62


def sanitize_text(column: str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(column: str) -> Column:
    return regexp_count(sanitize_text(column), lit(WORD_PATTERN)).cast("long")


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic hash of the seed and column values, uniform over ``[0, 2 ** HASH_BITS)``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - HASH_BITS)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested value from a single literal, whereas ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def count_below(
    sorted_array: Column, value: Column, max_length: int = 2**31 - 1
) -> Column:
    """Count elements less than ``value`` by binary search in an ascending array of at most ``max_length``."""
    strides = lit(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda pos, stride: when(
            get(sorted_array, pos + stride - 1) < value, pos + stride
        ).otherwise(pos),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid a collision with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def range_bucket(df: DataFrame, key: str, buckets_per_partition: int = 16) -> Column:
    """Return a bucket id that is non-decreasing in ``key`` and splits ``df`` into ranges of similar size.

    Unlike ``repartitionByRange``, it assigns the same buckets on every evaluation.
    """
    num_buckets = buckets_per_partition * get_shuffle_partitions(df)
    bounds_json = (
        sample_values(df, key, num_buckets)
        .agg(to_json(sort_array(collect_list(key))))
        .first()[0]
    )
    return count_below(
        from_json(lit(bounds_json), ArrayType(df.schema[key].dataType)),
        col(key),
        num_buckets,
    )


def sample_values(
    df: DataFrame, column: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct non-null values of ``column``, independent of order and partitioning."""
    value_hash = seeded_hash(seed, column)
    fraction = min(1.0, 2 * sample_size / max(df.count(), 1))
    sampled_df = df.select(column).filter(
        col(column).isNotNull() & (value_hash < int(fraction * 2**HASH_BITS))
    )
    return sampled_df.distinct().orderBy(value_hash).limit(sample_size)
