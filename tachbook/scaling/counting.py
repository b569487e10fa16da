"""Row counts collected as observed metrics, avoiding a separate scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    monotonically_increasing_id,
    size,
    when,
)

# monotonically_increasing_id starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


class RowCounter:
    """Count rows during an existing action. Use ``rows`` in one action, then call ``count``.

    The count is exact. It falls back to a scan if Spark read a partition twice, as it does after losing
    an executor, or skipped the input because the other side of a join was empty.
    """

    def __init__(self, source: DataFrame):
        self._source = source
        self._observation = Observation()
        partition_start_id = when(col("_row") % _IDS_PER_PARTITION == 0, col("_row"))
        read_twice = F.count(partition_start_id) > size(collect_set(partition_start_id))
        self.rows = (
            source.withColumn("_row", monotonically_increasing_id())
            .observe(
                self._observation,
                F.count("*").alias("rows"),
                read_twice.alias("read_twice"),
            )
            .drop("_row")
        )

    def count(self) -> int:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        return (
            self._source.count()
            if not metrics or metrics["read_twice"]
            else metrics["rows"]
        )
