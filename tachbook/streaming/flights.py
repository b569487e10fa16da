"""Streaming jobs for flight ingestion, running aircraft status and milestone alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from tachbook import outputs
from tachbook.functions.hours import is_plausible_duration, round_hours
from tachbook.operators.fleet import register
from tachbook.scaling.sizes import get_shuffle_partitions
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import parse_uploads
from tachbook.sources.tables import read_table, stream_table
from tachbook.streaming.runner import StreamJob, deduplicate_stream, start_table_sink
from tachbook.workspace import cached

_MILESTONES_PER_ROW = 100_000
# Sum hours as fixed-point ticks, so subtracting a batch from a total gives exactly the previous total.
_TICKS_PER_HOUR = 1e15


def start_flight_ingest(
    records: DataFrame, out_dir: str | None, every: str | None = None
) -> StreamJob:
    """Deduplicate records across batches and append them to ``ingested_flights``.

    ``records`` comes from ``stream_csv`` or ``parse_uploads``. Records with a null flight id or aircraft
    id are quarantined in ``keyless_records``, with their source file and occurrence count in that file.
    """
    spark = records.sparkSession
    sink = outputs.INGESTED_FLIGHTS.at(spark, out_dir)
    quarantine = outputs.KEYLESS_RECORDS.at(spark, out_dir)
    has_null_key = col("flight_id").isNull() | col("aircraft_id").isNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(batch_df.filter(has_null_key), batch_id)
            sink.append(batch_df.filter(~has_null_key), batch_id)

    dedup_keys = [
        *FLIGHTS.names,
        when(has_null_key, col("file_name")).alias("file_name"),
    ]
    return start_table_sink(
        deduplicate_stream(records, dedup_keys), sink, write_batch, every
    )


def start_running_status(
    aircraft: DataFrame,
    flights: DataFrame,
    out_dir: str | None,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update ``running_status``. The aircraft snapshot is read only on the first start.

    Each batch is aggregated per aircraft and appended, so its cost is independent of the fleet size.
    """
    status = outputs.RUNNING_STATUS.at(aircraft.sparkSession, out_dir)
    has_id = col("aircraft_id").isNotNull()
    if not status.snapshot.exists():
        status.snapshot.replace(aircraft.filter(has_id))
    flight_hours = flights.select("aircraft_id", "flight_duration_hours").filter(has_id)
    return start_table_sink(flight_hours, status, status.credit, every)


def start_milestone_alerts(
    aircraft: DataFrame,
    flights: DataFrame,
    out_dir: str | None,
    step_hours: int = 1000,
    every: str | None = None,
) -> StreamJob:
    """Append to ``milestone_alerts`` when an aircraft's total reaches another multiple of ``step_hours``.

    Running totals live in Spark's state store, seeded from the snapshot in the first batch. Each batch
    contains both the updated totals and its own flights, so the previous totals can be derived without
    reading a stored table.
    """
    spark = aircraft.sparkSession
    alerts = outputs.MILESTONE_ALERTS.at(spark, out_dir)
    snapshot = outputs.MILESTONE_STARTS.at(spark, out_dir)
    if not snapshot.exists():
        snapshot.replace(register(aircraft).dropna(subset="initial_hours"))
    hours = col("flight_duration_hours")
    flight_ticks = flights.filter(
        col("aircraft_id").isNotNull() & is_plausible_duration(hours)
    ).select(
        "aircraft_id",
        rint(hours * _TICKS_PER_HOUR).cast("bigint").cast("decimal(28)").alias("ticks"),
    )
    snapshot_aggs = [F.max(name).alias(name) for name in ("model", "initial_hours")]
    initial_state = spark.readStream.schema(snapshot.schema).parquet(
        *snapshot.folders()
    )
    totals = (
        flight_ticks.unionByName(initial_state, allowMissingColumns=True)
        .groupBy("aircraft_id")
        .agg(*snapshot_aggs, F.sum("ticks").alias("total"))
    )

    def count_milestones(ticks: Column) -> Column:
        total_hours = col("initial_hours") + ticks.cast("double") / _TICKS_PER_HOUR
        return (round_hours(greatest(total_hours, lit(0.0))) / step_hours).try_cast(
            "bigint"
        )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        total, ticks = F.max("total"), F.sum("ticks")
        updates = batch_df.groupBy("aircraft_id").agg(
            *snapshot_aggs, (total - ticks).alias("before"), total.alias("after")
        )
        step_bounds = {
            "first": count_milestones(col("before")) + 1,
            "last": count_milestones(col("after")),
        }
        milestones = _explode_step_ranges(updates.withColumns(step_bounds))
        alerts.append(
            milestones.withColumn("milestone_hours", col("step") * step_hours), batch_id
        )

    return start_table_sink(
        totals.unionByName(flight_ticks, allowMissingColumns=True),
        alerts,
        write_alerts,
        every,
    )


def _explode_step_ranges(ranges: DataFrame) -> DataFrame:
    """Return one row per ``step`` from ``first`` to ``last``. A pooled id can cross millions of milestones
    in one batch, so ranges are chunked and repartitioned before being exploded to avoid skew.
    """
    first = col("first")
    last = col("last")
    chunk_start = col("piece")
    return (
        ranges.filter(first <= last)
        .withColumn("piece", explode(sequence(first, last, lit(_MILESTONES_PER_ROW))))
        .repartition(get_shuffle_partitions(ranges), "aircraft_id", chunk_start)
        .withColumn(
            "step",
            explode(
                sequence(
                    chunk_start, least(last, chunk_start + _MILESTONES_PER_ROW - 1)
                )
            ),
        )
    )


def flight_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest flight files as they arrive, deduplicating records so that resent files add no hours.

    Records are duplicates if all four columns match, regardless of arrival time; if a flight is resent
    with different values, every version is kept. Records missing an id go to ``keyless_records``.
    Returns ``ingested_flights``, which has the four flight columns.
    """
    records = parse_uploads(stream_table(spark, data_dir, "flight_files"), FLIGHTS)
    return start_flight_ingest(records, out_dir, every).result()


def running_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each aircraft's total hours as flights arrive, without waiting for the batch job.

    Hours are summed as in ``updated_aircraft_status``. Returns ``running_status``: each snapshot row
    that has an ``aircraft_id``, with ``model``, ``flights_seen`` and ``updated_total_flight_hours``.
    """
    aircraft = read_table(spark, data_dir, "aircraft")
    flights = stream_table(spark, data_dir, "flights")
    return start_running_status(aircraft, flights, out_dir, every).result()


def hours_milestone_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert each time a registered aircraft's total reaches a multiple of 1,000 hours.

    The total is the initial hours, which must be non-null, plus all plausible durations so far. Returns
    ``milestone_alerts``: ``aircraft_id``, ``milestone_hours`` and ``model``.
    """
    aircraft = read_table(spark, data_dir, "aircraft")
    flights = stream_table(spark, data_dir, "flights")
    return start_milestone_alerts(aircraft, flights, out_dir, every=every).result()
