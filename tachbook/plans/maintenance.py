"""Jobs that compare flight hours against the maintenance plan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tachbook import outputs
from tachbook.operators import forecasts, maintenance, workshop
from tachbook.periods import YEAR_END, add_months
from tachbook.sources.tables import read_tables
from tachbook.workspace import cached

_INPUTS = ("aircraft", "flights", "maintenance_checks", "check_intervals")


def checks_due(spark: SparkSession, data_dir: str, as_of: date = YEAR_END) -> DataFrame:
    """Compute hours since the last check and hours until the next, per aircraft and check type.

    Includes usable flights and checks through ``as_of``; a check is assumed to follow that day's flights.
    Returns, per registered ``aircraft_id`` and ``check_type`` in its model's plan, ``last_done_on``
    (null if never performed), ``hours_since``, ``hours_left`` and an ``overdue`` flag.
    """
    return maintenance.hours_to_next_check(
        *read_tables(spark, data_dir, *_INPUTS), as_of
    )


def check_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive checks between which an aircraft exceeded its planned interval.

    Returns ``aircraft_id``, ``check_type``, the two dates ``previous_done_on`` and ``done_on``, the
    usable ``hours_between`` them and the plan's ``interval_hours``.
    """
    return maintenance.find_interval_overruns(
        maintenance.hours_between_checks(*read_tables(spark, data_dir, *_INPUTS))
    )


def check_interval_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize check interval utilization per model to show where checks are performed early.

    Includes every check preceded by one of the same type. Returns, per ``model`` and ``check_type``,
    ``interval_hours``, ``checks``, ``early_checks`` (under 80% of the interval flown), ``late_checks``,
    ``mean_hours_between`` and ``unused_hours`` (total interval hours remaining at check time).
    """
    consecutive_checks = maintenance.hours_between_checks(
        *read_tables(spark, data_dir, *_INPUTS)
    )
    return maintenance.summarize_interval_usage(consecutive_checks)


def minimal_check_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the schedule with the fewest line checks, as a baseline for the actual schedule.

    Each aircraft's flying days are greedily packed in date order into blocks within the line interval,
    with a check after each block. A day is never split. Returns ``aircraft_id``, ``block_no`` (1-based),
    ``first_flown_on``, ``last_flown_on`` and ``block_hours``.
    """
    tables = read_tables(spark, data_dir, "aircraft", "flights", "check_intervals")
    return maintenance.plan_minimum_checks(*tables)


def check_due_date_forecast(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Forecast the due date, with a prediction interval, per aircraft and check type.

    ``due_on`` is when the ``hours_left`` from ``checks_due`` run out, projected from ``as_of`` at the
    aircraft's seasonal usage rate. ``earliest_due_on`` and ``latest_due_on`` bound an approximate 80%
    prediction interval. The ``outlook`` is forecast, overdue, idle (the aircraft is inactive) or
    distant (beyond the forecast horizon).
    """
    return forecasts.forecast_due_dates(*read_tables(spark, data_dir, *_INPUTS), as_of)


def workshop_load_forecast(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Forecast and backtest the checks due per week, model and type, for workshop staffing.

    A check is due at every multiple of its interval flown since the last check. Checks already overdue
    at the forecast origin count once in the first week. Each aircraft contributes its probabilities of
    reaching those multiples at its seasonal usage rate. The forecast covers 13 weeks from the end of the
    last month completed by ``as_of``; the backtest covers 13 weeks starting three months earlier.

    Returns ``week_start``, ``model``, ``check_type``, ``expected_checks`` and, for completed weeks,
    ``actual_checks``.
    """
    origins = [
        add_months(as_of + timedelta(days=1), month_offset) for month_offset in (-3, 0)
    ]
    return workshop.forecast_load(
        *read_tables(spark, data_dir, *_INPUTS), origins, as_of
    )


def maintenance_log_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate check entries and quarantine those the maintenance reports would silently ignore.

    Overwrites ``accepted_checks`` and ``quarantined_checks`` and returns their union. The ``verdict``
    is the first match among missing_field, unknown_aircraft, no_plan (for the aircraft's model),
    unplanned_type, duplicate and accepted. ``duplicate_of`` is the lowest check id with the same
    aircraft, type and date.
    """
    tables = read_tables(
        spark, data_dir, "maintenance_checks", "aircraft", "check_intervals"
    )
    target = outputs.ACCEPTED_CHECKS.at(spark, out_dir)
    quarantine = outputs.QUARANTINED_CHECKS.at(spark, out_dir)
    is_accepted = col("verdict") == workshop.ACCEPTED
    with cached(workshop.validate_check_entries(*tables)) as validated:
        quarantine.replace(validated.filter(~is_accepted))
        target.replace(validated.filter(is_accepted))
    accepted = target.read().withColumn("verdict", lit(workshop.ACCEPTED))
    return accepted.unionByName(quarantine.read(), allowMissingColumns=True)
