"""Append-only file sink for completion messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tachbook import storage
from tachbook.sinks.tables import StoredTable

_MESSAGES_DDL = "delivery_id bigint, id string, event_time timestamp_ntz, table_name string, value binary"


class MessageSink:
    """Stores payload bytes as ``value``, along with the event ``id`` so that subscribers can deduplicate.

    The notifier writes to ``<path>/live`` through Spark's file sink, which commits each batch exactly
    once and can be read as a stream by subscribers. A file sink supports only one writer, so replays
    are appended to ``<path>/replayed``.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("A message sink needs a path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.live_path = f"{self.path}/live"
        self._replayed = StoredTable(spark, f"{self.path}/replayed", _MESSAGES_DDL)

    def append(self, notifications: DataFrame) -> None:
        """Atomically append a batch of notifications."""
        self._replayed.append(self._stored_columns(notifications))

    def stream_writer(self, notifications: DataFrame) -> DataStreamWriter:
        writer = self._stored_columns(notifications).writeStream
        return writer.format("parquet").option("path", self.live_path)

    def read(self) -> DataFrame:
        """Return a snapshot of the stored messages that is unaffected by later writes."""
        replayed_df = self._replayed.read()
        if not storage.exists(self.spark, self.live_path):
            return replayed_df
        return replayed_df.union(
            self.spark.read.schema(_MESSAGES_DDL).parquet(self.live_path)
        )

    def _stored_columns(self, notifications: DataFrame) -> DataFrame:
        if "delivery_id" not in notifications.columns:
            notifications = notifications.withColumn(
                "delivery_id", lit(None).cast("bigint")
            )
        return notifications.select(*self._replayed.schema.names)


def hex_encode_payloads(messages: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the hex-encoded payload as ``value_hex``, for byte-exact comparison."""
    return messages.select(*columns, F.hex("value").alias("value_hex"))
