"""Synthetic storage events for file systems without event notifications, such as HDFS or a local disk."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_millis, to_json, uuid

from tachbook import storage

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)


def build_creation_events(
    spark: SparkSession,
    root: str,
    written_paths: Sequence[str],
    event_type: str,
    bucket: str,
) -> DataFrame:
    """Build one JSON event per file at or under ``written_paths``.

    Paths are relative to ``root``, which represents the bucket. Only the output of a single write is
    listed, as Spark itself does when committing that write.
    """
    files = [
        file._asdict()
        for path in written_paths
        for file in storage.walk(spark, root, path)
    ]
    event = struct(
        uuid().alias("id"),
        lit(event_type).alias("type"),
        timestamp_millis("modified_ms").alias("time"),
        struct(
            lit(bucket).alias("bucket"),
            "name",
            col("modified_ms").cast("string").alias("generation"),
            col("size_bytes").cast("string").alias("size"),
        ).alias("data"),
    )
    return spark.createDataFrame(pa.Table.from_pylist(files, _LISTING_SCHEMA)).select(
        to_json(event)
    )
