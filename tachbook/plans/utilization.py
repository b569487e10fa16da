"""Fleet utilization reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tachbook import outputs
from tachbook.operators import utilization
from tachbook.periods import YEAR_END, YEAR_START, months_from
from tachbook.sources.tables import read_table, read_tables


def daily_hours_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's daily flight hours and its running total, starting from the snapshot.

    Returns one row per registered ``aircraft_id`` and ``flown_on`` date with usable flights:
    ``flight_count``, ``day_hours`` and the end-of-day ``total_hours``, which is null if the
    initial hours are unknown.
    """
    return utilization.build_daily_ledger(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def month_end_status_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Backfill the month-end status history, which is lost when the status table is overwritten.

    Overwrites only the ``status_history`` partitions for ``months``, by default the reporting year.
    Returns that table: one row per registered ``aircraft_id`` and ``month_end``, with ``model``,
    ``month_hours`` from usable flights and ``total_hours`` as of that date.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    status_df = utilization.compute_month_end_status(
        aircraft, flights, months or months_from(YEAR_START, 12)
    )
    history = outputs.STATUS_HISTORY.at(spark, out_dir)
    history.replace_partitions(status_df)
    return history.read()


def model_utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights, hours and active aircraft by model and month, with subtotals and a fleet total.

    Includes only usable flights of registered aircraft. ``grain`` (model_month, model, month or fleet)
    distinguishes a subtotal from an unknown model. Each row has ``model``, ``month_start``,
    ``flight_count``, ``hours``, an exact ``active_aircraft`` count and ``hours_per_aircraft``.
    """
    return utilization.build_utilization_rollup(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def highest_time_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten aircraft per model by total hours, to identify overhaul candidates.

    ``total_hours`` is the initial hours, which must be known, plus all plausible durations. Returns it
    with ``model``, the 1-based rank ``place`` and ``aircraft_id``. Ties are broken by ascending id.
    """
    return utilization.rank_aircraft_by_hours(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def peak_rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each aircraft's peak 28-day window, to check its utilization against a rolling limit.

    Returns every ``aircraft_id`` with usable flights, registered or not, with that window's
    ``period_end`` (the earliest on a tie), ``peak_hours`` and ``flight_count``.
    """
    return utilization.find_peak_periods(read_table(spark, data_dir, "flights"))


def ground_spells(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Find idle periods of two weeks or more for each registered aircraft.

    Idle periods are clipped to the reporting period, so an aircraft that never flew has one spanning
    all of it. Returns ``aircraft_id``, the idle period's ``first_day``, ``last_day`` and ``idle_days``,
    and whether it is ``ongoing`` at the end of the reporting period.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    return utilization.find_idle_periods(aircraft, flights, first_day, last_day)
