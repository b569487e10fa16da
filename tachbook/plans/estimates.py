"""Approximate and model-based jobs: sketches, forecasts, clustering and anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tachbook import outputs
from tachbook.operators import anomalies, durations, forecasts, patterns, sketches
from tachbook.periods import YEAR_END, add_months, months_from
from tachbook.sources.tables import read_table, read_tables


def active_aircraft_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active aircraft per day and over a trailing 30-day window.

    Overwrites ``daily_sketches``, which ``sketches.estimate_distinct_aircraft`` can query for any other
    range without rescanning the log. Returns, per ``flown_on``, the exact ``flight_count`` of usable
    flights and the estimates ``day_aircraft`` and ``trailing_aircraft`` (standard error under 1%).
    """
    sketch_table = outputs.DAILY_SKETCHES.at(spark, out_dir)
    sketch_table.replace(
        sketches.daily_sketches(read_table(spark, data_dir, "flights"))
    )
    return sketches.active_aircraft(sketch_table.read())


def duration_quantiles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate flight duration quantiles per model.

    Uses only plausible durations of registered aircraft. Returns, per ``model``, the exact
    ``flight_count`` and the quantiles ``p50_hours``, ``p90_hours`` and ``p99_hours``. Each quantile is
    a logged duration with a rank error of at most about 0.05%.
    """
    return sketches.estimate_duration_quantiles(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def missing_duration_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Impute missing durations, which the status counts as zero hours.

    Each aircraft's typical duration is fitted on the months before the ``as_of`` month and stored in
    ``learned_durations``, so ``durations.estimate_durations`` can score new flights as they arrive.
    Returns log rows with ``estimated_hours``: those without a duration (``role`` missing), and the
    usable flights held out from training (``role`` holdout), which indicate the expected error.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    holdout_start = add_months(as_of, 0)
    durations_table = outputs.LEARNED_DURATIONS.at(spark, out_dir)
    durations_table.replace(durations.fit_durations(aircraft, flights, holdout_start))
    flights_to_estimate = durations.select_flights_to_estimate(flights, holdout_start)
    return durations.estimate_durations(flights_to_estimate, durations_table.read())


def monthly_hours_forecast(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Forecast each aircraft's hours for the coming month and backtest on the last complete month.

    Each forecast uses all prior months to estimate the aircraft's baseline level, its sensitivity to
    fleet seasonality, and the probability that it is still active. Returns two rows per registered
    ``aircraft_id``, with ``month_start``, ``forecast_hours`` and, for the backtest, ``actual_hours``.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    months = months_from(add_months(as_of + timedelta(days=1), -1), 2)
    return forecasts.forecast_months(aircraft, flights, months, as_of)


def usage_pattern_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster aircraft into four usage patterns so checks can be scheduled in low-usage periods.

    Returns each registered ``aircraft_id`` with at least 20 usable flights, its ``weekend_share``,
    ``summer_share`` (June to August) and ``active_month_share``, and the k-means ``cluster_id``
    based on those three features.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    return patterns.cluster_usage(patterns.usage_features(aircraft, flights), seed=seed)


def logbook_anomaly_ranking(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, min_score: float = 0.0
) -> DataFrame:
    """Rank aircraft-months by anomaly score to detect missing uploads or misreported hours.

    The ``anomaly_score`` is the number of standard deviations by which flight count or duration differs
    from the baseline for the aircraft and its model; scores of about 3 or more warrant review. Returns
    ``rank``, ``aircraft_id``, ``month_start``, ``model``, the logged and expected flights and hours,
    the score, and a ``hint``: flights_missing, flights_added, hours_too_low, hours_too_high,
    flights_stopped (no later flights, suggesting lost uploads or retirement) or flights_misdated
    (dated far from any other flight).
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    return anomalies.rank_anomalies(
        anomalies.score_months(aircraft, flights, as_of), min_score
    )
