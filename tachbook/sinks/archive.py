"""Archive sink for decoded storage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

_EVENTS_DDL = """
    delivery_id bigint, received_on date, id string, type string, event_time timestamp_ntz,
    bucket string, object_name string, generation bigint, size_bytes bigint
"""


class EventArchive:
    """A plain Parquet directory partitioned by ``received_on``.

    Writes use Spark's file sink, whose metadata log of committed batches prevents duplicates after
    a restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(_EVENTS_DDL)

    def stream_writer(self, events: DataFrame) -> DataStreamWriter:
        writer = events.select(*self.schema.names).writeStream
        return (
            writer.format("parquet")
            .partitionBy("received_on")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
