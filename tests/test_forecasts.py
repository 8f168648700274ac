"""Tests that forecasts outperform their baselines on held-out data without target leakage."""

from datetime import date
from functools import partial

import numpy as np
import pytest

from dockflow.plans.planning import forecasts
from dockflow.plans.routing.roads import learn_drive_times
from tests.support import (
    assert_same_rows,
    records,
    query_rows,
    read_table_rows,
    collect_tuples,
    write_tables,
)

ORIGIN = date(2021, 1, 11)
DAILY_SQL = """
    SELECT city_id, station_id, day,
           count(*) FILTER (seen = day) AS actual, count(*) FILTER (seen = day - 7) AS baseline
    FROM (SELECT city_id, station_id, day AS seen FROM timed_ends WHERE side = 'start'),
         (SELECT DATE '2021-01-11' + unnest(range(7))::INT AS day)
    GROUP BY ALL HAVING min(seen) < DATE '2021-01-11'
"""
HOURLY_SQL = """
    SELECT city_id, station_id, h,
           coalesce(sum(net_add) FILTER (hour = h AND week_start = DATE '2021-01-11'), 0)::BIGINT AS actual,
           coalesce(sum(net_add) FILTER (hour = h AND week_start = DATE '2021-01-04'), 0)::BIGINT AS baseline
    FROM hourly_flow, range(24) hours(h) GROUP BY ALL HAVING min(week_start) < DATE '2021-01-11'
"""
GAINS_SQL = """
    SELECT city_id, station_id, count(*) FILTER (week_start = DATE '2021-01-11' AND net_add > 0) AS net_flow_in
    FROM weekly_flow GROUP BY ALL HAVING min(week_start) < DATE '2021-01-11'
"""
DRIVES_SQL = """
    SELECT DISTINCT from_id, to_id, a.city_id, duration_s, km * 1.2 / 30 * 3600 AS baseline_s
    FROM entry_distances JOIN entries a ON a.station_id = from_id JOIN entries b ON b.station_id = to_id
    LEFT JOIN road_legs USING (from_id, to_id) WHERE a.city_id = b.city_id AND from_id <> to_id
"""
FORECASTS = [
    (partial(forecasts.forecast_daily_departures, origin=ORIGIN), DAILY_SQL),
    (partial(forecasts.forecast_hourly_net_flow, origin=ORIGIN), HOURLY_SQL),
    (partial(forecasts.predict_gaining_stations, origin=ORIGIN), GAINS_SQL),
]


def collect_arrays(df, *columns):
    return np.array(collect_tuples(df, *columns), float).T


@pytest.mark.parametrize(
    ("job", "facts"), [*FORECASTS, (learn_drive_times, DRIVES_SQL)], ids=range(4)
)
def test_rows_match_reference_sql_and_have_finite_predictions(spark, odd, job, facts):
    result = records(job(spark, odd))
    assert np.isfinite([row.popitem()[1] for row in result]).all()
    assert_same_rows(result, query_rows(odd, facts))


@pytest.mark.parametrize("job", [job for job, _ in FORECASTS])
def test_predictions_are_independent_of_future_trips_and_row_order(
    spark, sample, tmp_path, job
):
    training_trips = query_rows(
        sample, "SELECT * FROM trips WHERE started_at < DATE '2021-01-11'"
    )
    write_tables(tmp_path, "a", trips=training_trips[::-2])
    truncated = write_tables(tmp_path, "b", trips=training_trips[-2::-2])
    expected, actual = (
        collect_tuples(job(spark, data).drop("actual", "net_flow_in"))
        for data in (sample, truncated)
    )
    assert expected == actual


def test_daily_departures_forecast_beats_seasonal_naive_baseline(spark, larger_sample):
    result = forecasts.forecast_daily_departures(spark, larger_sample, ORIGIN)
    actual, baseline, predicted = collect_arrays(
        result, "actual", "baseline", "predicted"
    )
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()


def test_hourly_net_flow_forecast_beats_seasonal_naive_and_zero_baselines(
    spark, larger_sample
):
    result = forecasts.forecast_hourly_net_flow(spark, larger_sample, ORIGIN)
    actual, baseline, predicted = collect_arrays(
        result, "actual", "baseline", "predicted"
    )
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()
    assert ((predicted - actual) ** 2).mean() <= 0.8 * (actual**2).mean()


def test_gain_probabilities_beat_best_constant_baseline(spark, larger_sample):
    result = forecasts.predict_gaining_stations(spark, larger_sample, ORIGIN)
    labels, probability = collect_arrays(result, "net_flow_in", "probability")
    assert 0 <= probability.min() and probability.max() <= 1
    assert ((probability - labels) ** 2).mean() <= 0.85 * labels.var()


def test_learned_drive_times_beat_heuristic_baseline(spark, larger_sample):
    result = learn_drive_times(spark, larger_sample)
    actual, baseline, predicted = collect_arrays(
        result, "actual_s", "baseline_s", "predicted_s"
    )
    assert predicted.min() >= 0
    assert np.nanmean(np.abs(predicted - actual)) <= 0.7 * np.nanmean(
        np.abs(baseline - actual)
    )


def test_drive_time_prediction_has_no_target_leakage(spark, sample, tmp_path):
    def predict_by_pair(data):
        result = learn_drive_times(spark, data).filter("actual_s IS NOT NULL")
        return {
            (a, b): seconds
            for a, b, seconds in collect_tuples(
                result, "from_id", "to_id", "predicted_s"
            )
        }

    before = predict_by_pair(sample)
    pair = min(before)
    legs = [
        (
            {**leg, "duration_s": 98765.4}
            if {leg["from_id"], leg["to_id"]} == set(pair)
            else leg
        )
        for leg in read_table_rows(sample, "road_legs")
    ]
    after = predict_by_pair(
        write_tables(
            tmp_path, road_legs=legs, stations=read_table_rows(sample, "stations")
        )
    )
    assert after[pair] == before[pair] and after != before
