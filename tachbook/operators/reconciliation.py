"""Reconciliation checks between the aircraft snapshot, its exports and the flight log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tachbook.functions.hours import finite_or_null, is_finite, rounded_sum
from tachbook.functions.text import plain_id
from tachbook.operators.fleet import register


def diff_snapshots(
    stored: DataFrame, export: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return aircraft that are missing from one snapshot or whose model or hours differ between the two."""

    def prepare_snapshot(snapshot: DataFrame, label: str) -> DataFrame:
        return register(snapshot).select(
            "aircraft_id",
            lit(True).alias(f"in_{label}"),
            col("model").alias(f"{label}_model"),
            col("initial_hours").alias(f"{label}_hours"),
        )

    stored_hours = col("stored_hours")
    export_hours = col("export_hours")
    hours_differ = coalesce(
        F.abs(stored_hours - export_hours) > tolerance,
        ~stored_hours.eqNullSafe(export_hours),
    )
    models_differ = ~col("stored_model").eqNullSafe(col("export_model"))
    difference = (
        when(col("in_export").isNull(), "only_stored")
        .when(col("in_stored").isNull(), "only_export")
        .when(models_differ & hours_differ, "model_and_hours")
        .when(models_differ, "model")
        .when(hours_differ, "hours")
    )
    return (
        prepare_snapshot(stored, "stored")
        .join(prepare_snapshot(export, "export"), "aircraft_id", "full")
        .select(
            "aircraft_id",
            difference.alias("difference"),
            "stored_model",
            "export_model",
            stored_hours,
            export_hours,
        )
        .filter(col("difference").isNotNull())
    )


def find_key_conflicts(aircraft: DataFrame) -> DataFrame:
    """Find normalized aircraft ids with multiple snapshot rows and flag those with conflicting values."""
    hours = finite_or_null(col("initial_total_flight_hours"))
    hours_differ = ~col("least_hours").eqNullSafe(col("greatest_hours"))
    return (
        aircraft.withColumn("plain_id", plain_id(col("aircraft_id")))
        .filter(col("plain_id") != "")
        .groupBy("plain_id")
        .agg(
            count("*").alias("snapshot_rows"),
            count_distinct("aircraft_id").alias("spellings"),
            count_distinct("model").alias("models"),
            F.min(hours).alias("least_hours"),
            F.max(hours).alias("greatest_hours"),
        )
        .filter(col("snapshot_rows") > 1)
        .withColumn("conflicting", (col("models") > 1) | hours_differ)
    )


def reconcile_hours(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Summarize logged hours by status update outcome: dropped, credited once or credited repeatedly."""
    flight_totals = flights.groupBy("aircraft_id").agg(
        count("*").alias("rows"),
        F.sum(finite_or_null(col("flight_duration_hours"))).alias("hours"),
    )
    snapshot_counts = aircraft.groupBy("aircraft_id").agg(
        count("initial_total_flight_hours").alias("credits")
    )
    credit_count = col("credits")
    outcome = (
        when(col("aircraft_id").isNull(), "no_aircraft_id")
        .when(credit_count.isNull(), "unknown_aircraft")
        .when(credit_count == 0, "null_initial_hours")
        .when(credit_count == 1, "credited_once")
        .otherwise("credited_repeatedly")
    )
    return (
        flight_totals.join(snapshot_counts, "aircraft_id", "left")
        .groupBy(outcome.alias("fate"))
        .agg(
            F.sum("rows").alias("flight_rows"),
            rounded_sum(col("hours")).alias("logged_hours"),
            rounded_sum(col("hours") * credit_count).alias("credited_hours"),
        )
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact statistics for each column from value counts collected in a single scan."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]

    def build_value_struct(position: int, name: str) -> Column:
        text, number = (
            (lit(None), df[name]) if name in numeric_columns else (df[name], lit(None))
        )
        return struct(
            lit(position).alias("position"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    value_counts = (
        df.select(
            inline(
                array(
                    *(build_value_struct(*column) for column in enumerate(df.columns))
                )
            )
        )
        .groupBy("position", "text", "number")
        .agg(count("*").alias("rows"))
    )
    # Add a placeholder row per column so that an empty table is still profiled.
    positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("position")
    text = col("text")
    number = col("number")
    column_name = col("column_name")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    return (
        value_counts.unionByName(positions, allowMissingColumns=True)
        .withColumn("column_name", get(lit(df.columns), col("position").cast("int")))
        .groupBy(lit(table_name).alias("table_name"), column_name)
        .agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            count_rows_where(text.isNull() & number.isNull()).alias("null_count"),
            (count(text) + count(number)).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            when(
                column_name.isin(numeric_columns), count_rows_where(~is_finite(number))
            ).alias("non_finite_count"),
            F.min(finite_or_null(number)).alias("min_value"),
            F.max(finite_or_null(number)).alias("max_value"),
        )
    )
