"""Apply uploaded flights and corrections to the stored flight log and its hour totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tachbook.functions.hours import (
    add_hours,
    finite_or_null,
    is_finite,
    zero_if_null,
    round_hours,
)
from tachbook.scaling.skew import skew_join, adaptive_skew_join
from tachbook.schemas import FLIGHTS, MERGED_LOG
from tachbook.sources.csv import parse_uploads


def filter_complete_records(uploads: DataFrame) -> DataFrame:
    """Return uploaded records with both ids and a finite duration, in the ``MERGED_LOG`` schema."""
    return (
        parse_uploads(uploads, FLIGHTS)
        .dropna(subset=["flight_id", "aircraft_id"])
        .filter(is_finite(col("flight_duration_hours")))
        .withColumnRenamed("file_name", "source_file")
        .select(*MERGED_LOG.names)
    )


def get_latest_flight_records(records: DataFrame) -> DataFrame:
    """Return the latest record per flight, by descending upload time, file name and line number.

    Spark deduplicates within each task before the shuffle, so frequently resent flights do not cause skew.
    """
    latest_first = Window.partitionBy("flight_id").orderBy(
        desc("uploaded_at"), desc("source_file"), desc("line_no")
    )
    ranked = records.withColumn("place", row_number().over(latest_first))
    return ranked.filter(col("place") == 1).drop("place")


def upsert_flights(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the log, replacing all existing rows with the same ``flight_id``."""
    unchanged = adaptive_skew_join(
        log, updates.select("flight_id"), "flight_id", "left_anti"
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)


def settle_log(rows: DataFrame) -> DataFrame:
    """Resolve original rows and the updates from any number of merges into the current log."""
    is_uploaded = col("source_file").isNotNull()
    return upsert_flights(
        rows.filter(~is_uploaded), get_latest_flight_records(rows.filter(is_uploaded))
    )


def restate_hours(flights: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the row counts and hours that corrections remove from and add to the log, per aircraft."""
    corrections = get_latest_flight_records(filter_complete_records(uploads)).select(
        "flight_id",
        col("aircraft_id").alias("new_aircraft_id"),
        col("flight_duration_hours").alias("new_hours"),
    )

    def build_adjustment(
        aircraft_id_col: str, correction_id: Column, hours: Column
    ) -> Column:
        return struct(
            col(aircraft_id_col).alias("aircraft_id"),
            correction_id.alias("correction"),
            hours.alias("hours"),
        )

    # Each matched row emits both a withdrawal and an addition, so the log is scanned once. A correction
    # that matches several rows emits duplicate additions, which the first aggregation deduplicates.
    adjustments = array(
        build_adjustment(
            "aircraft_id",
            lit(None).cast("string"),
            finite_or_null(col("flight_duration_hours")),
        ),
        build_adjustment("new_aircraft_id", col("flight_id"), col("new_hours")),
    )
    is_withdrawal = col("correction").isNull()
    withdrawn_hours = zero_if_null(F.sum(when(is_withdrawal, col("summed"))))
    added_hours = zero_if_null(F.sum(when(~is_withdrawal, col("single"))))
    return (
        skew_join(flights, corrections, ["flight_id"])
        .select(inline(adjustments))
        .filter(col("aircraft_id").isNotNull())
        .groupBy("aircraft_id", "correction")
        .agg(
            count("*").alias("rows"),
            F.sum("hours").alias("summed"),
            F.max("hours").alias("single"),
        )
        .groupBy("aircraft_id")
        .agg(
            F.sum(when(is_withdrawal, col("rows")).otherwise(0)).alias(
                "withdrawn_rows"
            ),
            round_hours(withdrawn_hours).alias("withdrawn_hours"),
            count("correction").alias("added_rows"),
            round_hours(added_hours).alias("added_hours"),
            round_hours(added_hours - withdrawn_hours).alias("net_hours"),
        )
    )


def build_initial_status(aircraft: DataFrame) -> DataFrame:
    """Build the status before any upload: snapshot rows with a non-null id and zero files applied."""
    return aircraft.filter(col("aircraft_id").isNotNull()).select(
        "aircraft_id",
        "model",
        col("initial_total_flight_hours").alias("updated_total_flight_hours"),
        lit(0).cast("bigint").alias("files_applied"),
    )


def apply_uploads(status: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add each aircraft's hours and distinct file count from ``uploads`` to ``status``."""
    upload_totals = (
        parse_uploads(uploads, FLIGHTS)
        .groupBy("aircraft_id")
        .agg(
            F.sum("flight_duration_hours").alias("hours"),
            count_distinct("file_name").alias("files"),
        )
    )
    return skew_join(status, upload_totals, ["aircraft_id"], "left").select(
        "aircraft_id",
        "model",
        add_hours(col("updated_total_flight_hours"), col("hours")).alias(
            "updated_total_flight_hours"
        ),
        (col("files_applied") + zeroifnull("files")).alias("files_applied"),
    )
