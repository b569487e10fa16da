"""Detect months in which an aircraft's log deviates from its own baseline and its model's."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log,
    median,
    months_between,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tachbook.functions.dates import month_index, month_start
from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.hours import is_positive, round_hours
from tachbook.operators.fleet import dated_flights, register
from tachbook.operators.habits import (
    fit_usage_profiles,
    fit_seasonality,
    days_in_month,
    seasonal_factor,
)
from tachbook.periods import add_months
from tachbook.scaling.ranking import with_row_number
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

# Normal relative month-to-month variation in flight count and duration, independent of
# flight volume. Without it the busiest aircraft would always rank first.
_USUAL_COUNT_DRIFT = 0.15
_USUAL_LENGTH_DRIFT = 0.05
# The corresponding variation between aircraft of the same model, which is much larger.
_MODEL_COUNT_SPREAD = 0.75
_MODEL_LENGTH_SPREAD = 0.5
# Variance of a single aircraft's log flight durations.
_LOG_LENGTH_VARIANCE = 0.1
# A month is treated as misdated if the fleet's flight count is below this fraction of its busiest month's
# and the aircraft has no flights in any other month within this many months.
_THIN_MONTH_SHARE = 0.05
_NEARBY_MONTHS = 2

# Month categories. Only in-service months contribute to an aircraft's baseline.
_IN_SERVICE = "in_service"
_AFTER_LAST_FLIGHT = "flights_stopped"
_MISDATED = "flights_misdated"


def _aggregate_monthly_totals(
    aircraft: DataFrame, flights: DataFrame, end: date
) -> DataFrame:
    """Return monthly totals per registered aircraft, keeping excessive durations so they can be flagged."""
    hours = col("flight_duration_hours")
    return (
        dated_flights(
            flights.filter(is_positive(hours) & (col("flight_date") < end.isoformat()))
        )
        .groupBy("aircraft_id", month_start(col("flown_on")).alias("month_start"))
        .agg(
            F.count("*").alias("flight_count"),
            F.sum(hours).alias("hours"),
            F.sum(log(hours)).alias("log_hours"),
            F.max("flown_on").alias("last_flown_on"),
        )
        .join(register(aircraft).select("aircraft_id", "model"), "aircraft_id")
    )


def _fill_missing_months(monthly_totals: DataFrame, end: date) -> DataFrame:
    """Add each month's ``kind`` and zero-fill the gaps from an aircraft's first month until ``end``.

    A misdated month does not trigger gap filling.
    """
    month = col("month_start")
    month_offset = col("step")
    kind = col("kind")
    # Safe to collect: there is only one row per calendar month.
    fleet_counts = dict(
        monthly_totals.groupBy(unix_date(month)).agg(F.sum("flight_count")).collect()
    )
    min_flights = _THIN_MONTH_SHARE * max(fleet_counts.values(), default=0)
    is_low_volume = unix_date(month).isin(
        [epoch_day for epoch_day, count in fleet_counts.items() if count < min_flights]
    )
    aircraft_window = Window.partitionBy("aircraft_id").orderBy(month_index(month))
    is_isolated = (
        F.count("*").over(aircraft_window.rangeBetween(-_NEARBY_MONTHS, _NEARBY_MONTHS))
        == 1
    )
    next_logged_month = lead(month).over(
        Window.partitionBy("aircraft_id", "kind").orderBy(month)
    )
    months_to_next = months_between(coalesce("following", lit(end)), month).cast("int")
    metric_cols = ("flight_count", "hours", "log_hours")
    return (
        monthly_totals.withColumn(
            "kind", when(is_low_volume & is_isolated, _MISDATED).otherwise(_IN_SERVICE)
        )
        .withColumn("following", next_logged_month)
        .withColumn("empty", when(kind == _IN_SERVICE, months_to_next - 1).otherwise(0))
        .withColumn("step", explode(sequence(lit(0), "empty")))
        .withColumn("month_start", F.add_months(month, month_offset))
        .withColumn(
            "kind",
            when(
                (month_offset > 0) & isnull("following"), _AFTER_LAST_FLIGHT
            ).otherwise(kind),
        )
        .withColumns(
            {
                name: when(month_offset == 0, col(name)).otherwise(0)
                for name in metric_cols
            }
        )
        .drop("following", "step")
    )


def _with_aircraft_baseline(months: DataFrame, end: date) -> DataFrame:
    """Add each aircraft's baseline flight count and duration.

    ``expected`` is the flight count predicted from the aircraft's other in-service months, and ``evidence``
    is the number of flights in them. ``length`` is the month's mean log duration, and ``usual_length`` is
    its median across in-service months.

    Medians and clipping prevent one outlier month from making normal months look anomalous.
    """
    month = col("month_start")
    flight_count = col("flight_count")
    exposure = col("exposure")
    in_service = col("kind") == _IN_SERVICE
    aircraft_window = Window.partitionBy("aircraft_id")
    active_months = months.filter(in_service & (flight_count > 0))
    seasonality = fit_seasonality(active_months, end)

    def sum_other_months(value: Column) -> Column:
        in_service_value = when(in_service, value).otherwise(0)
        return F.sum(in_service_value).over(aircraft_window) - in_service_value

    def in_service_median(value: Column) -> Column:
        return median(when(in_service, value)).over(aircraft_window)

    typical_count = exposure * in_service_median(flight_count / exposure)
    clip_margin = 3 * sqrt(
        1 + typical_count + (_USUAL_COUNT_DRIFT * typical_count) ** 2
    )
    expected = exposure * try_divide(
        sum_other_months(col("clipped")), sum_other_months(exposure)
    )
    usage_profiles = fit_usage_profiles(active_months, seasonality, end).select(
        "aircraft_id", "swing", "centre"
    )
    return (
        months.join(usage_profiles, "aircraft_id", "left")
        .withColumn(
            "exposure", days_in_month(month) * seasonal_factor(seasonality, month)
        )
        .withColumn("length", try_divide("log_hours", flight_count))
        .withColumn(
            "clipped",
            least(
                greatest(flight_count, typical_count - clip_margin),
                typical_count + clip_margin,
            ),
        )
        .withColumns(
            {
                "expected": when(col("kind") == _MISDATED, 0.0).otherwise(expected),
                "evidence": sum_other_months(flight_count),
                "usual_length": in_service_median(col("length")),
            }
        )
        .drop("log_hours", "last_flown_on", "swing", "centre", "exposure", "clipped")
    )


def _with_peer_baseline(months: DataFrame) -> DataFrame:
    """Add a monthly baseline computed from the other aircraft of the same model.

    ``peer_ratio`` and ``peer_stretch`` measure how far the peers deviated from their own baselines in flight
    count and log duration. ``peer_flights`` and ``peer_length`` are the typical values for one peer.
    """
    flight_count = col("flight_count")
    expected = col("expected")
    baseline_log_duration = col("usual_length")
    # Long-retired aircraft would lower the baseline, so include an inactive one only if it stopped flying last month.
    is_peer = (col("kind") == _IN_SERVICE) | (col("empty") == 1)
    metrics = {
        "aircraft": lit(1),
        "flights": flight_count,
        "expected": coalesce(expected, flight_count),
        "stretch": (col("length") - baseline_log_duration) * flight_count,
        "length": baseline_log_duration * flight_count,
    }
    contributions = {
        name: zeroifnull(when(is_peer, value)) for name, value in metrics.items()
    }
    totals = struct(
        *(F.sum(value).alias(name) for name, value in contributions.items())
    )
    per_model = months.groupBy("model", "month_start").agg(totals.alias("totals"))
    peer_totals = {
        name: zeroifnull(col("totals")[name] - value)
        for name, value in contributions.items()
    }
    return skew_join(months, per_model, ["model", "month_start"], "left").withColumns(
        {
            "peer_ratio": (peer_totals["flights"] + 1) / (peer_totals["expected"] + 1),
            "peer_stretch": peer_totals["stretch"] / (peer_totals["flights"] + 1),
            "peer_flights": try_divide(peer_totals["flights"], peer_totals["aircraft"]),
            "peer_length": try_divide(peer_totals["length"], peer_totals["flights"]),
        }
    )


def _consensus_deviation(raw: Column, peer_adjusted: Column) -> Column:
    """Return the deviation with the smaller magnitude, or 0 if the signs differ."""
    return when(
        raw * peer_adjusted > 0, signum(raw) * least(F.abs(raw), F.abs(peer_adjusted))
    ).otherwise(0.0)


def score_months(aircraft: DataFrame, flights: DataFrame, as_of: date) -> DataFrame:
    """Compute an ``anomaly_score`` and a ``hint`` per aircraft for each month complete by ``as_of``.

    Flight count and typical duration are each compared with the aircraft's other months, both with and
    without adjusting for its peers (aircraft of the same model) that month. A deviation counts only if
    both comparisons show it. Durations, and the flight counts of aircraft with no other months, are also
    compared with the peer baseline. The score is the largest deviation, in standard deviations. It is
    scaled down across the inactive months after a last flight, since a longer gap suggests retirement.
    """
    end = add_months(as_of + timedelta(days=1), 0)
    monthly_totals = materialize(
        _aggregate_monthly_totals(aircraft, flights, end), "logged-months"
    )
    months = materialize(_fill_missing_months(monthly_totals, end), "all-months")
    months = materialize(_with_aircraft_baseline(months, end), "expected-months")
    flight_count = col("flight_count")
    expected = col("expected")
    log_duration = col("length")
    baseline_uncertainty = 1 / greatest("evidence", lit(1))

    def count_z_score(mean: Column, drift: float = _USUAL_COUNT_DRIFT) -> Column:
        # Anscombe transform: the square root of a count has a standard deviation of about 0.5, regardless of its mean.
        variance = 1 + mean * (baseline_uncertainty + drift**2)
        return 2 * (sqrt(flight_count + 0.375) - sqrt(mean + 0.375)) / sqrt(variance)

    def duration_z_score(
        baseline: Column, drift: float = _USUAL_LENGTH_DRIFT
    ) -> Column:
        sampling_variance = _LOG_LENGTH_VARIANCE * (
            try_divide(lit(1), flight_count) + baseline_uncertainty
        )
        return (log_duration - baseline) / sqrt(sampling_variance + drift**2)

    baseline_log_duration = col("usual_length")
    kind = col("kind")
    aircraft_count_z = _consensus_deviation(
        count_z_score(expected), count_z_score(expected * col("peer_ratio"))
    )
    peer_count_z = count_z_score(col("peer_flights"), _MODEL_COUNT_SPREAD)
    inactivity_scale = when(kind == _AFTER_LAST_FLIGHT, sqrt("empty")).otherwise(1.0)
    aircraft_duration_z = _consensus_deviation(
        duration_z_score(baseline_log_duration),
        duration_z_score(baseline_log_duration + col("peer_stretch")),
    )
    peer_duration_z = duration_z_score(col("peer_length"), _MODEL_LENGTH_SPREAD)
    count_z = col("in_count")
    duration_z = col("in_length")
    count_z_expr = (
        zeroifnull(when(expected.isNull(), peer_count_z).otherwise(aircraft_count_z))
        / inactivity_scale
    )
    duration_z_expr = when(
        F.abs(peer_duration_z) > F.abs(duration_z), peer_duration_z
    ).otherwise(duration_z)
    duration_hint = when(duration_z < 0, "hours_too_low").otherwise("hours_too_high")
    hint = (
        when(F.abs(duration_z) > F.abs(count_z), duration_hint)
        .when(kind != _IN_SERVICE, kind)
        .when(count_z < 0, "flights_missing")
        .when(count_z > 0, "flights_added")
    )
    expected_flights = coalesce(expected, "peer_flights")
    expected_log_duration = when(col("evidence") > 0, baseline_log_duration).otherwise(
        col("peer_length")
    )
    return (
        _with_peer_baseline(months)
        .withColumn("in_count", with_pushdown_barrier(count_z_expr))
        .withColumn("in_length", with_pushdown_barrier(aircraft_duration_z))
        .withColumn("in_length", with_pushdown_barrier(duration_z_expr))
        .select(
            "aircraft_id",
            "month_start",
            "model",
            flight_count,
            round_hours(expected_flights).alias("expected_flights"),
            round_hours(col("hours")).alias("hours"),
            round_hours(expected_flights * exp(expected_log_duration)).alias(
                "expected_hours"
            ),
            round_hours(greatest(F.abs(count_z), F.abs(duration_z))).alias(
                "anomaly_score"
            ),
            hint.alias("hint"),
        )
    )


def rank_anomalies(scores: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Return the months scoring at least ``min_score``, with a ``rank`` by descending score.

    Ties are broken by aircraft and month.
    """
    flagged = materialize(
        scores.filter(col("anomaly_score") >= min_score), "scored-months"
    )
    ranked = with_row_number(
        flagged, [desc("anomaly_score"), "aircraft_id", "month_start"], "rank"
    )
    return ranked.select("rank", *scores.columns).orderBy("rank")
