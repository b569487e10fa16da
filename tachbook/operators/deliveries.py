"""Event delivery health metrics and recovery of events from truncated payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, row_number, struct, when

from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.text import repair_truncated_json
from tachbook.functions.times import seconds_between
from tachbook.operators.notifications import (
    FLEET_ROUTE,
    Route,
    build_notifications_from_deliveries,
    may_contain_marker,
)
from tachbook.scaling.skew import skew_join
from tachbook.sources.events import decode_deliveries
from tachbook.workspace import materialize


def compute_daily_health(
    deliveries: DataFrame, late_after_seconds: float = 600
) -> DataFrame:
    """Compute total, unreadable and redelivered counts and first-delivery lag per day received.

    Bodies are parsed once. Deliveries are pre-aggregated by event and day, so the window that finds an
    event's first day sees one row per day, no matter how often the event was delivered.
    Deliveries without an id cannot be deduplicated, so each counts as a first delivery.
    """
    lag = col("lag")
    per_event_and_day = (
        decode_deliveries(deliveries)
        .withColumn("lag", seconds_between(col("event_time"), col("received_at")))
        .groupBy("id", col("received_at").cast("date").alias("received_on"))
        .agg(
            count("*").alias("deliveries"),
            count_if(~col("readable")).alias("unreadable"),
            count_if(lag > late_after_seconds).alias("late"),
            F.max(lag).alias("max_lag"),
            min_by(lag, struct("received_at", "delivery_id")).alias("first_lag"),
        )
    )
    is_missing_id = col("id").isNull()
    is_first_day = col("is_first_day")
    first_lag = when(is_first_day, col("first_lag"))
    redelivery_count = when(is_missing_id, 0).otherwise(
        col("deliveries") - is_first_day.cast("int")
    )
    late_count = (
        when(is_missing_id, col("late"))
        .when(first_lag > late_after_seconds, 1)
        .otherwise(0)
    )
    event_window = Window.partitionBy("id").orderBy("received_on")
    return (
        per_event_and_day.withColumn(
            "is_first_day", row_number().over(event_window) == 1
        )
        .groupBy("received_on")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("unreadable").alias("unreadable"),
            F.sum(redelivery_count).alias("redeliveries"),
            F.sum(late_count).alias("late_deliveries"),
            F.max(when(is_missing_id, col("max_lag")).otherwise(first_lag)).alias(
                "max_lag_seconds"
            ),
        )
    )


def recovered_completions(
    deliveries: DataFrame, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Recover marker events from truncated bodies and flag those already announced by an intact delivery."""
    body = col("body")
    malformed = decode_deliveries(deliveries.filter(may_contain_marker(body))).filter(
        ~col("readable")
    )
    repaired = malformed.select(
        "delivery_id",
        "received_at",
        with_pushdown_barrier(repair_truncated_json(body)).alias("body"),
    )
    announced = (
        build_notifications_from_deliveries(deliveries, route)
        .groupBy("id", "table_name")
        .count()
    )
    recovered = materialize(
        build_notifications_from_deliveries(repaired, route), "recovered-completions"
    )
    return skew_join(recovered, announced, ["id", "table_name"], "left").select(
        "delivery_id",
        "received_at",
        "id",
        "table_name",
        col("count").isNotNull().alias("already_announced"),
        "body",
    )
