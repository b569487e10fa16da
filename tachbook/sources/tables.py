"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tachbook.schemas import INPUT_TABLES

BATCH_BYTES_SETTING = "spark.tachbook.stream.batchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits the number of bytes per micro-batch."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # Raise maxFileAge: by default Spark ignores new files over a week older than the latest it has seen.
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", "36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source requires a directory or a glob; the braces turn a single file path into a glob.
    return (
        create_stream_reader(spark)
        .schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
