"""A status table that accumulates flight hours incrementally, without reading or rewriting existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tachbook.functions.hours import add_hours
from tachbook.scaling.skew import adaptive_skew_join
from tachbook.schemas import AIRCRAFT
from tachbook.sinks.tables import StoredTable


def _sum_by_aircraft(credits: DataFrame) -> DataFrame:
    return credits.groupBy("aircraft_id").agg(
        *(F.sum(name).alias(name) for name in ("flights", "hours"))
    )


class RunningStatus(StoredTable):
    """A baseline ``snapshot`` plus per-aircraft deltas of flight counts and hours."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "aircraft_id string, flights bigint, hours double",
            fold=_sum_by_aircraft,
        )
        self.snapshot = StoredTable(spark, f"{self.path}/snapshot", AIRCRAFT)

    def credit(self, flights: DataFrame, batch: int) -> None:
        delta_columns = {"flights": lit(1), "hours": col("flight_duration_hours")}
        self.append(_sum_by_aircraft(flights.withColumns(delta_columns)), batch)

    def read(self) -> DataFrame:
        total_hours = add_hours(col("initial_total_flight_hours"), col("hours"))
        return adaptive_skew_join(
            self.snapshot.read(), super().read(), "aircraft_id"
        ).select(
            "aircraft_id",
            "model",
            zeroifnull("flights").alias("flights_seen"),
            total_hours.alias("updated_total_flight_hours"),
        )
