"""Per-aircraft usage profiles, shared by the forecasts and the anomaly ranking.

Fleet usage is modelled with annual seasonality. Each aircraft has a baseline ``level`` and a seasonal
amplitude, ``swing``: 0 for constant usage, 1 for the fleet's amplitude, higher for more seasonal
aircraft. So ``flights per day = level * (1 + swing * (season - centre))``, where ``centre`` is the mean
seasonal component of its active months. All parameters are fitted in closed form from per-aircraft sums.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    datediff,
    dayofmonth,
    exp,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    months_between,
    sin,
    when,
)

from tachbook.functions.dates import month_index
from tachbook.periods import add_months

# The fit uses the full history. A month of this age has half the weight of the latest one.
_HALF_LIFE_MONTHS = 24
_MIN_MONTHS_FOR_SEASONALITY = 6
# Prior strength: the evidence needed to move an aircraft's amplitude halfway from the fleet's to its own.
_AMPLITUDE_PRIOR = 1.0
# Lower bound on expected off-season usage, as a fraction of the aircraft's baseline level.
_OFF_SEASON_FLOOR = 0.05
# Weight of the latest month in the outlook, relative to the full history.
_LATEST_MONTH_WEIGHT = 0.2
# In-service probability parameters: the idle grace period, the prior odds that an aircraft has stopped
# flying, and the assumed number of flights per flying day.
_TYPICAL_IDLE_DAYS = 5
_STOPPED_ODDS = 0.02
_FLIGHTS_PER_OUTING = 2.0


@dataclass(frozen=True)
class Seasonality:
    """Harmonic coefficients of the fleet's annual seasonality, relative to its mean usage."""

    cosine: float = 0.0
    sine: float = 0.0

    def at(self, month_start: Column) -> Column:
        angle = F.month(month_start) * (math.tau / 12)
        return self.cosine * cos(angle) + self.sine * sin(angle)


def days_in_month(month_start: Column) -> Column:
    return dayofmonth(last_day(month_start))


def _recency_weight(as_of: date) -> Column:
    """Return the weight of a ``monthly_hours`` row, which decays with age but never reaches zero."""
    return 1 / (
        1 + (months_between(lit(as_of), "month_start") / _HALF_LIFE_MONTHS) ** 2
    )


def fit_seasonality(history: DataFrame, as_of: date) -> Seasonality:
    """Fit seasonality to daily flights per active aircraft. Collects at most 12 rows to the driver."""
    weight = _recency_weight(as_of)
    month = col("month_start")
    rate = F.sum(weight * col("flight_count")) / F.sum(weight * days_in_month(month))
    monthly_stats = sorted(
        history.groupBy(F.month(month)).agg(rate, F.sum(weight)).collect()
    )
    if len(monthly_stats) < _MIN_MONTHS_FOR_SEASONALITY:
        return Seasonality()
    month_numbers, rates, weight_sums = zip(*monthly_stats)
    angles = np.array(month_numbers) * (math.tau / 12)
    weights = np.sqrt(weight_sums)
    design_matrix = np.column_stack(
        [np.ones_like(angles), np.cos(angles), np.sin(angles)]
    )
    mean, cosine, sine = np.linalg.lstsq(
        design_matrix * weights[:, None], weights * rates, rcond=None
    )[0]
    scale = max(mean, math.hypot(cosine, sine))
    # Round to remove floating-point noise caused by summation order.
    return Seasonality(round(float(cosine / scale), 9), round(float(sine / scale), 9))


def fit_usage_profiles(
    history: DataFrame, seasonality: Seasonality, as_of: date
) -> DataFrame:
    """Fit ``level``, ``swing``, ``centre`` and ``hours_per_flight`` for each aircraft with flights.

    Months without flights are treated as time out of service rather than low usage.
    """
    seasonal, weight = col("wave"), col("weight")
    days = weight * days_in_month(col("month_start"))
    flights = weight * col("flight_count")
    seasonal_mean = F.sum(days * seasonal) / F.sum(days)
    variance = (
        F.sum(days * seasonal * seasonal) / F.sum(days) - seasonal_mean * seasonal_mean
    )
    covariance_sum = F.sum(flights * seasonal) - F.sum(flights) * seasonal_mean
    return (
        history.withColumns(
            {
                "wave": seasonality.at(col("month_start")),
                "weight": _recency_weight(as_of),
            }
        )
        .groupBy("aircraft_id")
        .agg(
            F.sum(flights).alias("flights"),
            (F.sum(flights) / F.sum(days)).alias("level"),
            (
                (covariance_sum + _AMPLITUDE_PRIOR)
                / (F.sum(flights) * variance + _AMPLITUDE_PRIOR)
            ).alias("swing"),
            seasonal_mean.alias("centre"),
            (F.sum(weight * col("hours")) / F.sum(flights)).alias("hours_per_flight"),
            F.max("last_flown_on").alias("last_flown_on"),
            max_by(flights / days, "month_start").alias("latest_rate"),
        )
    )


def seasonal_factor(seasonality: Seasonality, month_start: Column) -> Column:
    """Return a month's usage relative to the aircraft's level. Requires the ``fit_usage_profiles`` columns."""
    factor = 1 + col("swing") * (seasonality.at(month_start) - col("centre"))
    return greatest(factor, lit(_OFF_SEASON_FLOOR))


def compute_retention_rate(
    monthly_usage: DataFrame, month: date, horizon_months: int
) -> float:
    """Return the weighted share of flights before ``month`` whose aircraft was active ``horizon_months`` later."""
    month_start = col("month_start")
    flights = col("flight_count") * _recency_weight(month)
    window = (
        Window.partitionBy("aircraft_id")
        .orderBy(month_index(month_start))
        .rangeBetween(horizon_months, horizon_months)
    )
    return (
        monthly_usage.filter(month_start < month)
        .withColumn("stays", count("*").over(window))
        .filter(month_start < add_months(month, -horizon_months))
        .agg(
            F.round(
                coalesce(F.sum(flights * col("stays")) / F.sum(flights), lit(1.0)), 9
            )
        )
        .first()[0]
    )


def outlook(monthly_usage: DataFrame, month: date) -> tuple[DataFrame, Seasonality]:
    """Fit usage profiles and seasonality as of the start of ``month``, using only earlier months.

    Adds ``daily_hours``, the baseline level in hours with extra weight on the latest month, and
    ``in_service``, the probability that the aircraft is still active given how long it has been idle.
    """
    history = monthly_usage.filter(col("month_start") < month)
    seasonality = fit_seasonality(history, month)
    latest_month = add_months(month, -1)
    latest_factor = seasonal_factor(seasonality, lit(latest_month))
    latest_rate = when(
        col("last_flown_on") >= latest_month, col("latest_rate")
    ).otherwise(0)
    level = col("level") + _LATEST_MONTH_WEIGHT * (
        latest_rate / latest_factor - col("level")
    )
    idle_days = datediff(
        lit(month - timedelta(days=1 + _TYPICAL_IDLE_DAYS)), "last_flown_on"
    )
    outings_per_day = (
        least(col("level") * latest_factor, lit(1.0)) / _FLIGHTS_PER_OUTING
    )
    idle_likelihood = exp(-outings_per_day * greatest(idle_days, lit(0)))
    profiles = fit_usage_profiles(history, seasonality, month).withColumns(
        {
            "daily_hours": level * col("hours_per_flight"),
            "in_service": (1 + _STOPPED_ODDS)
            * idle_likelihood
            / (idle_likelihood + _STOPPED_ODDS),
        }
    )
    return profiles, seasonality
