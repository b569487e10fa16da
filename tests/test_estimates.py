"""Tests that validate sketches and samples against exact results, and fitted models against holdout flights."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tachbook import outputs
from tachbook.operators import (
    anomalies,
    durations,
    forecasts,
    patterns,
    sketches,
    workshop,
)
from tachbook.operators.log_quality import audit_sample
from tachbook.periods import YEAR_END, YEAR_START
from tachbook.plans import estimates
from tachbook.plans.common_sql import REGISTER_CTE, USABLE_FLIGHTS_CTE
from tachbook.plans.maintenance import check_due_date_forecast, workshop_load_forecast
from tachbook.plans.maintenance_sql import CHECKS_DUE_PER_WEEK
from tachbook.sources.tables import read_table, read_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows_equal,
    make_input_df,
    run_sql,
    settings,
)

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, spark):
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(
        f"WITH {REGISTER_CTE}, {USABLE_FLIGHTS_CTE} {sql}", data_dir
    ).fetchall()


def test_distinct_aircraft_estimates_are_within_tolerance_for_days_and_ranges(
    spark, data_dir, tmp_path
):
    aircraft_days = Counter(
        run_exact_query("SELECT flown_on, aircraft_id FROM usable", data_dir)
    )

    def assert_close(estimate, first_day, last_day):
        exact_count = len(
            {
                aircraft_id
                for day, aircraft_id in aircraft_days
                if first_day <= day <= last_day
            }
        )
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)

    rows = estimates.active_aircraft_estimate(spark, data_dir, str(tmp_path)).collect()
    daily_counts = run_exact_query(
        "SELECT flown_on, count(*) FROM usable GROUP BY 1", data_dir
    )
    assert_rows_equal([row[:2] for row in rows], daily_counts)
    for row in rows:
        assert_close(row.day_aircraft, row.flown_on, row.flown_on)
        assert_close(
            row.trailing_aircraft, row.flown_on - timedelta(days=29), row.flown_on
        )
    sketches_df = outputs.DAILY_SKETCHES.at(spark, str(tmp_path)).read()
    assert_close(
        sketches.estimate_distinct_aircraft(sketches_df, YEAR_START, JUNE)
        .first()
        .aircraft,
        YEAR_START,
        JUNE,
    )


def test_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    flights_df = spark.range(500_000).selectExpr(
        "string(id) aircraft_id", "'2024-01-01' flight_date", "1d flight_duration_hours"
    )
    sketches_df = sketches.daily_sketches(flights_df)
    assert len(sketches_df.first().sketch) < 20_000
    assert sketches.active_aircraft(sketches_df).first().day_aircraft == pytest.approx(
        500_000, rel=0.03
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    model_hours = dict(
        run_exact_query(
            """SELECT model, list(hours ORDER BY hours) FROM dated JOIN register USING (aircraft_id)
               WHERE hours > 0 AND hours <= 24 GROUP BY model""",
            data_dir,
        )
    )
    rows = estimates.duration_quantiles_estimate(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(model, len(hours)) for model, hours in model_hours.items()],
    )
    for model, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            left = bisect_left(model_hours[model], value)
            right = bisect_right(model_hours[model], value)
            assert (
                left < right
                and left / count <= probability + 0.005
                and right / count >= probability - 0.005
            )


def test_audit_sample_covers_all_aircraft_and_is_uniform_and_deterministic(
    spark, data_dir
):
    populations = dict(
        run_exact_query(
            """SELECT aircraft_id, list(DISTINCT flight_id ORDER BY flight_id) FROM dated
               WHERE flight_id IS NOT NULL GROUP BY 1""",
            data_dir,
        )
    )
    flights_df = read_table(spark, data_dir, "flights")
    rows = audit_sample(flights_df).collect()
    expected_sizes = {
        aircraft_id: min(5, len(flight_ids))
        for aircraft_id, flight_ids in populations.items()
    }
    assert Counter(row.aircraft_id for row in set(rows)) == expected_sizes
    for row in rows:
        assert row.population == len(populations[row.aircraft_id])
        assert row.weight == row.population / min(5, row.population)
    in_lower_half = [
        populations[a].index(f) < size / 2 for a, f, size, _ in rows if size % 2 == 0
    ]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2 * math.sqrt(
        len(in_lower_half)
    )
    assert_rows_equal(audit_sample(flights_df.union(flights_df).repartition(5)), rows)
    assert set(audit_sample(flights_df, seed=1).collect()) != set(rows)


def test_missing_and_holdout_durations_get_estimates_in_valid_range(spark, data_dir):
    rows = estimates.missing_duration_estimates(spark, data_dir).collect()
    expected = run_exact_query(
        """SELECT *, 'missing' FROM flights WHERE flight_duration_hours IS NULL
           UNION ALL SELECT flight_id, aircraft_id, flight_date, hours, 'holdout'
           FROM usable WHERE flown_on >= DATE '2024-06-01'""",
        data_dir,
    )
    assert_rows_equal([row[:5] for row in rows], expected)
    assert all(0 < row.estimated_hours <= 24 for row in rows)


def test_duration_estimates_halve_median_baseline_error(spark, sample_dir):
    [(median,)] = run_exact_query(
        "SELECT median(hours) FROM usable WHERE flown_on < DATE '2024-06-01'",
        sample_dir,
    )
    holdout_rows = (
        estimates.missing_duration_estimates(spark, sample_dir)
        .filter("role = 'holdout'")
        .collect()
    )
    error = sum(
        abs(row.flight_duration_hours - row.estimated_hours) for row in holdout_rows
    )
    assert error <= 0.5 * sum(
        abs(row.flight_duration_hours - median) for row in holdout_rows
    )


def test_holdout_flights_do_not_leak_into_training(spark, sample_dir):
    aircraft_df, flights_df = read_tables(spark, sample_dir, "aircraft", "flights")
    train_df = flights_df.filter(col("flight_date") < JUNE.isoformat()).repartition(3)
    input_dfs = (flights_df, train_df)
    fitted_params = [
        sorted(map(repr, durations.fit_durations(aircraft_df, df, JUNE).collect()))
        for df in input_dfs
    ]
    assert fitted_params[0] == fitted_params[1]
    with_holdout_df, without_holdout_df = (
        forecasts.forecast_months(aircraft_df, df, [JUNE], YEAR_END).drop(
            "actual_hours"
        )
        for df in input_dfs
    )
    assert_rows_equal(with_holdout_df, without_holdout_df.collect())


def test_every_aircraft_has_two_finite_forecasts_and_june_actuals(spark, data_dir):
    rows = estimates.monthly_hours_forecast(spark, data_dir).collect()
    june_actuals = run_exact_query(
        """SELECT aircraft_id, coalesce(sum(hours) FILTER (last_day(flown_on) = DATE '2024-06-30'), 0)
           FROM register LEFT JOIN usable USING (aircraft_id) GROUP BY 1""",
        data_dir,
    )
    expected = [(key, JUNE, hours) for key, hours in june_actuals] + [
        (key, JULY, None) for key, _ in june_actuals
    ]
    assert_rows_equal(
        [(row.aircraft_id, row.month_start, row.actual_hours) for row in rows], expected
    )
    assert all(0 <= row.forecast_hours < math.inf for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_monthly_forecast_beats_trailing_30_day_baseline(spark, data_root, scale):
    path = str(data_root / scale)
    date_filter = "flown_on BETWEEN '2024-05-02' AND '2024-05-31'"
    baseline = dict(
        run_exact_query(
            f"SELECT aircraft_id, sum(hours) FROM usable WHERE {date_filter} GROUP BY 1",
            path,
        )
    )
    june_rows = (
        estimates.monthly_hours_forecast(spark, path)
        .filter(col("month_start") == JUNE)
        .collect()
    )
    error = sum(abs(row.actual_hours - row.forecast_hours) for row in june_rows)
    assert error < 0.9 * sum(
        abs(row.actual_hours - baseline.get(row.aircraft_id, 0)) for row in june_rows
    )


def test_usage_features_match_reference_sql(spark, data_dir):
    expected = run_exact_query(
        """SELECT aircraft_id, avg((isodow(flown_on) > 5)::INT), avg((month(flown_on) IN (6, 7, 8))::INT),
                  count(DISTINCT month(flown_on)) / 12
           FROM usable JOIN register USING (aircraft_id) GROUP BY 1 HAVING count(*) >= 20""",
        data_dir,
    )
    assert_rows_equal(
        estimates.usage_pattern_clusters(spark, data_dir).drop("cluster_id"), expected
    )


def unexplained_variance_ratio(clustered_rows: list) -> float:
    points = np.array([row[1:4] for row in clustered_rows])
    labels = np.array([row.cluster_id for row in clustered_rows])
    assert set(labels) == {0, 1, 2, 3}
    inertia = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(4)
    )
    return inertia / (points.var(axis=0).sum() * len(points))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_four_clusters_explain_most_variance(spark, data_root, scale):
    assert (
        unexplained_variance_ratio(
            estimates.usage_pattern_clusters(spark, str(data_root / scale)).collect()
        )
        <= 0.4
    )


def test_cluster_quality_is_stable_across_seeds(spark, sample_dir):
    clustered_dfs = (
        estimates.usage_pattern_clusters(spark, sample_dir, seed) for seed in range(4)
    )
    ratios = [unexplained_variance_ratio(df.collect()) for df in clustered_dfs]
    assert max(ratios) <= 1.02 * min(ratios)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_points_get_separate_clusters(spark, distinct):
    rows = [(0.0, 0.0, 1.0)] * 2000 + [
        (step / 1000, 0.0, 1.0) for step in range(distinct)
    ]
    clustered_df = patterns.cluster_usage(
        spark.createDataFrame(rows, list(patterns.FEATURES))
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(distinct))


def make_constant_duration_flights(
    aircraft_id: str, days: Iterable[int], hours: float = 2.0
) -> list[tuple]:
    return [
        ("F", aircraft_id, str(YEAR_START + timedelta(days=day)), hours) for day in days
    ]


def test_due_dates_for_forecast_overdue_idle_and_distant_outlooks(spark):
    aircraft_ids = ("steady", "overdue", "retired", "new")
    aircraft_df = make_input_df(
        spark, "aircraft", [(aircraft_id, "M", 0.0) for aircraft_id in aircraft_ids]
    )
    flights = make_constant_duration_flights(
        "steady", range(366)
    ) + make_constant_duration_flights("overdue", range(366))
    checks = [
        (1, "steady", "line", YEAR_END - timedelta(days=10)),
        (2, "retired", "line", YEAR_END),
    ]
    forecast_df = forecasts.forecast_due_dates(
        aircraft_df,
        make_input_df(
            spark,
            "flights",
            flights + make_constant_duration_flights("retired", range(100)),
        ),
        make_input_df(spark, "maintenance_checks", checks),
        make_input_df(
            spark,
            "check_intervals",
            [("M", "line", 100.0), ("M", "major", 30_000.0), ("M", "life", 1e12)],
        ),
        YEAR_END,
    )
    rows = {(row.aircraft_id, row.check_type): row for row in forecast_df.collect()}
    steady = rows["steady", "line"]
    assert (steady.hours_left, steady.outlook) == (80.0, "forecast")
    assert steady.earliest_due_on < steady.due_on < steady.latest_due_on
    assert abs((steady.due_on - YEAR_END).days - 41) <= 2
    assert rows["overdue", "line"][3:] == ("overdue", YEAR_END, YEAR_END, YEAR_END)
    assert (
        rows["retired", "line"][3:]
        == rows["new", "line"][3:]
        == ("idle", None, None, None)
    )
    assert rows["steady", "life"][3:] == ("distant", date.max, date.max, date.max)
    assert (rows["steady", "major"].due_on - YEAR_END).days == pytest.approx(
        29_268 / 2, rel=0.01
    )
    assert rows["steady", "major"].latest_due_on.year > 2064


def test_mid_month_forecast_starts_at_as_of_date_and_detects_return_to_service(spark):
    as_of = date(2024, 6, 20)
    aircraft_df = make_input_df(
        spark, "aircraft", [("steady", "M", 0.0), ("back", "M", 0.0)]
    )
    flights = make_constant_duration_flights(
        "steady", range(366)
    ) + make_constant_duration_flights("back", [*range(200), *range(350, 366)])
    checks_df = make_input_df(
        spark,
        "maintenance_checks",
        [(1, "steady", "line", as_of), (2, "back", "line", as_of)],
    )
    intervals_df = make_input_df(spark, "check_intervals", [("M", "line", 100.0)])
    flights_df = make_input_df(spark, "flights", flights)
    forecast_df = forecasts.forecast_due_dates(
        aircraft_df, flights_df, checks_df, intervals_df, as_of
    )
    rows = {row.aircraft_id: row for row in forecast_df.collect()}
    assert abs((rows["steady"].due_on - as_of).days - 51) <= 3
    assert rows["back"].outlook == "forecast"


def test_prediction_intervals_cover_most_actual_due_dates_in_two_month_backtest(
    spark, data_root
):
    path = str(data_root / "sf0.1")
    as_of = date(2024, 4, 30)
    holdout_flights = dict(
        run_exact_query(
            f"""SELECT aircraft_id, list((flown_on, hours) ORDER BY flown_on) FROM usable
                WHERE flown_on > '{as_of}' AND flown_on <= '{YEAR_END}' GROUP BY 1""",
            path,
        )
    )

    def covers_actual_due_date(row) -> bool:
        flights = holdout_flights.get(row.aircraft_id, [])
        due_index = np.searchsorted(
            np.cumsum([hours for _, hours in flights]), row.hours_left, side="right"
        )
        return (
            due_index < len(flights)
            and row.earliest_due_on <= flights[due_index][0] <= row.latest_due_on
        )

    forecast_df = check_due_date_forecast(spark, path, as_of)
    backtest_rows = (
        forecast_df.filter("outlook = 'forecast'")
        .filter(col("latest_due_on") <= YEAR_END)
        .collect()
    )
    assert len(backtest_rows) > 500
    assert 0.7 <= np.mean([covers_actual_due_date(row) for row in backtest_rows]) <= 0.9


def test_injected_anomalies_rank_first_and_model_wide_grounding_is_not_flagged(spark):
    rng = random.Random(0)
    fleet = [(f"{model}{i}", model, 0.0) for model in "AB" for i in range(12)]
    flights_per_day = {("A0", 10): 0, ("A1", 12): 3} | {
        (key, 2): 0 for key, model, _ in fleet if model == "B"
    }
    flights = [
        (
            "F",
            aircraft_id,
            day,
            rng.lognormvariate(0.5, 0.3)
            * (60 if (aircraft_id, day[:7]) == ("A2", "2024-04") else 1),
        )
        for aircraft_id, _, _ in fleet
        for _, _, day, _ in make_constant_duration_flights(aircraft_id, range(366))
        for _ in range(flights_per_day.get((aircraft_id, int(day[5:7])), 1))
    ]
    aircraft_df = make_input_df(spark, "aircraft", fleet)
    flights_df = make_input_df(spark, "flights", flights)
    rows = anomalies.rank_anomalies(
        anomalies.score_months(aircraft_df, flights_df, YEAR_END), min_score=3
    ).collect()
    ranking = [(row.aircraft_id, row.month_start.month, row.hint) for row in rows]
    assert ranking == [
        ("A2", 4, "hours_too_high"),
        ("A0", 10, "flights_missing"),
        ("A1", 12, "flights_added"),
    ]


def test_anomaly_scores_are_finite_and_unique_per_aircraft_and_month(spark, data_dir):
    rows = anomalies.score_months(
        *read_tables(spark, data_dir, "aircraft", "flights"), YEAR_END
    ).collect()
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(0 <= row.anomaly_score < math.inf for row in rows)


def test_anomalies_are_detected_across_two_years_and_outlier_date_adds_one_month(spark):
    rng = random.Random(0)
    missing_months = {("A0", "2024-06"), ("A1", "2023-07"), ("A2", "2022-09")}
    unit_errors = {("A3", "2022-11"), ("new", "2024-06")}
    active_days = {f"A{i}": range(-365, 366) for i in range(12)}
    active_days |= {
        "new": range(336, 366),
        "sound newcomer": range(350, 366),
        "retired": range(-365, 0),
    }
    flights = [
        (
            "F",
            aircraft_id,
            day,
            rng.lognormvariate(0.5, 0.3)
            * (60 if (aircraft_id, day[:7]) in unit_errors else 1),
        )
        for aircraft_id in active_days
        for _, _, day, _ in make_constant_duration_flights(
            aircraft_id, active_days[aircraft_id]
        )
        if (aircraft_id, day[:7]) not in missing_months
    ]
    aircraft_df = make_input_df(
        spark, "aircraft", [(aircraft_id, "M", 0.0) for aircraft_id in active_days]
    )
    flights_df = make_input_df(
        spark, "flights", [*flights, ("F", "A4", "1970-01-01", 2.0)]
    )
    ranking = anomalies.rank_anomalies(
        anomalies.score_months(aircraft_df, flights_df, YEAR_END)
    ).collect()
    assert {
        (row.aircraft_id, f"{row.month_start:%Y-%m}", row.hint) for row in ranking[:5]
    } == {
        ("A0", "2024-06", "flights_stopped"),
        ("A1", "2023-07", "flights_missing"),
        ("A2", "2022-09", "flights_missing"),
        ("A3", "2022-11", "hours_too_high"),
        ("new", "2024-06", "hours_too_high"),
    }
    assert ranking[4].anomaly_score > 3 > ranking[5].anomaly_score
    assert Counter(row.aircraft_id for row in ranking)["A4"] == 25
    assert [row.hint for row in ranking if row.month_start.year == 1970] == [
        "flights_misdated"
    ]


def test_anomaly_ranks_are_unique_for_extreme_close_and_tied_scores(spark):
    scores = [5e6, 1000.001, 1000.0, 7.501, 7.5] + [5.0] * 300 + [0.0]
    rows = [(f"A{i:03d}", JUNE, score) for i, score in enumerate(scores)]
    scores_df = spark.createDataFrame(
        rows[::-1], ["aircraft_id", "month_start", "anomaly_score"]
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        ranking = anomalies.rank_anomalies(scores_df).collect()
    assert ranking == [(rank, *row) for rank, row in enumerate(rows, 1)]


def test_monthly_forecast_uses_history_older_than_one_year(spark):
    aircraft_df = make_input_df(
        spark, "aircraft", [("once busier", "M", 0.0), ("steady", "M", 0.0)]
    )
    flights = make_constant_duration_flights("steady", range(-730, 366))
    flights += make_constant_duration_flights(
        "once busier", [*range(-730, 366), *range(-730, -40)]
    )
    forecast_df = forecasts.forecast_months(
        aircraft_df, make_input_df(spark, "flights", flights), [JULY], YEAR_END
    )
    hours = {row.aircraft_id: row.forecast_hours for row in forecast_df.collect()}
    assert hours["steady"] == pytest.approx(62, rel=0.03)
    assert 1.2 * hours["steady"] < hours["once busier"] < 1.7 * hours["steady"]


def test_workshop_backtest_actuals_match_reference_sql_and_every_week_has_forecast(
    spark, data_dir
):
    rows = workshop_load_forecast(spark, data_dir).collect()
    expected = run_sql(CHECKS_DUE_PER_WEEK, data_dir).fetchall()
    expected += [
        (week + timedelta(weeks=13), model, check_type, None)
        for week, model, check_type, _ in expected
    ]
    assert_rows_equal([(*row[:3], row.actual_checks) for row in rows], expected)
    assert all(0 <= row.expected_checks < math.inf for row in rows)


def test_workshop_forecast_beats_four_week_run_rate_baseline(spark, data_root):
    path = str(data_root / "sf0.1")
    origin = date(2024, 4, 1)
    usage_rows = run_exact_query(
        f"""SELECT model, check_type, interval_hours,
                   coalesce(sum(hours) FILTER (flown_on > coalesce(done, '0001-01-01')), 0),
                   coalesce(sum(hours) FILTER (flown_on >= DATE '{origin}' - 28), 0) / 4
            FROM register JOIN check_intervals USING (model)
            LEFT JOIN (SELECT aircraft_id, check_type, max(done_on) AS done FROM maintenance_checks
                       WHERE done_on < '{origin}' GROUP BY ALL) USING (aircraft_id, check_type)
            LEFT JOIN (FROM usable WHERE flown_on < '{origin}') USING (aircraft_id)
            GROUP BY aircraft_id, model, check_type, interval_hours""",
        path,
    )
    baseline = Counter()
    for model, check_type, interval, hours_since_check, weekly_hours in usage_rows:
        baseline[origin, model, check_type] += hours_since_check >= interval
        for week, checks_due in enumerate(
            np.diff((hours_since_check + weekly_hours * np.arange(14)) // interval)
        ):
            baseline[origin + timedelta(weeks=week), model, check_type] += checks_due
    backtest_rows = (
        workshop_load_forecast(spark, path)
        .filter("actual_checks is not null")
        .collect()
    )
    predicted, actual = np.array([row[3:] for row in backtest_rows]).T
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert (
        abs(predicted - actual).sum()
        < 0.9 * abs([baseline[row[:3]] for row in backtest_rows] - actual).sum()
    )


def test_workshop_forecast_counts_backlog_once_and_repeats_checks_without_data_leakage(
    spark,
):
    def run_forecast(flights, checks):
        tables = {
            "aircraft": [("A", "M", 0.0)],
            "flights": flights,
            "maintenance_checks": checks,
            "check_intervals": [("M", "line", 7.0), ("Absent", "line", 7.0)],
        }
        input_dfs = (make_input_df(spark, *table) for table in tables.items())
        forecast_df = workshop.forecast_load(
            *input_dfs, [date(2024, 4, 1)], YEAR_END, weeks=3
        )
        return list(zip(*forecast_df.orderBy("model", "week_start").collect()))[3:]

    predicted, actual = run_forecast(
        make_constant_duration_flights("A", range(366)),
        [(1, "A", "line", date(2024, 4, 1))],
    )
    assert actual == (0, 0, 0, 3, 2, 2)
    assert predicted == pytest.approx(actual, abs=0.2)
    assert run_forecast(make_constant_duration_flights("A", range(275)), []) == [
        predicted,
        (0, 0, 0, 1, 0, 0),
    ]
