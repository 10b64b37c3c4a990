"""Names, places and rides over time against plain loops; all trips are made up for the tests."""

import datetime as dt
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tripflow.operators import fleet, stations
from tripflow.schema import TRIP_SCHEMA

UTC = dt.timezone.utc
FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 12)


def moment(minutes, seconds=0.0):
    return dt.datetime(2023, 12, 30, tzinfo=UTC) + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture(scope="module")
def rides():
    """Random rides over two weeks, with repeats, ties, missing values and rides of several days."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        start = moment(int(rng.integers(0, 14 * 1440)), float(rng.choice([0, 0.25, 30])))
        place = rng.choice(["A", "B", "Ä", "", None])
        minutes = rng.choice([None, -5, 0, 3, 60, 700, 5_000])
        rows.append((
            None if i % 31 == 0 else str(i), "p", None if i % 17 == 0 else f"b{i % 9}", "t", None if i % 41 == 0 else start,
            i % 4, f"N{i % 3}", ["2", "2.0", "x", None][i % 4], place, minutes,
        ))
    return [*rows, *rows[:40]]


def test_fleet_stands_where_the_latest_trips_ended(spark, rides):
    want = Counter()
    for n in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=n)
        latest = {}
        for r in rides:
            if r[2] and r[4] and r[4].date() <= day:
                latest[r[2]] = max(latest.get(r[2], (r[4], False, "")), (r[4], r[8] is not None, r[8] or ""))
        for _, known, place in latest.values():
            want[day, place if known else None] += 1
    got = fleet.fleet_position_per_day(spark.createDataFrame(rides, TRIP_SCHEMA), FIRST, LAST).collect()
    assert {(r["day"], r["station_name"]): r["bikes"] for r in got} == want


def test_peak_is_the_most_rides_at_one_instant(spark, rides):
    spans = [(r[4], r[4] + dt.timedelta(minutes=int(r[9]))) for r in rides if r[0] and r[4] and r[9] and r[9] > 0]
    want = {}
    for n in range((LAST - FIRST).days + 1):
        midnight = dt.datetime.combine(FIRST + dt.timedelta(days=n), dt.time(), UTC)
        instants = {midnight} | {s for s, _ in spans if s.date() == midnight.date()}
        want[midnight.date()] = max((sum(s <= at < e for s, e in spans), -at.timestamp()) for at in instants)
    got = fleet.peak_rides_under_way(spark.createDataFrame(rides, TRIP_SCHEMA), FIRST, LAST).collect()
    assert {r["day"]: (r["peak_rides"], -r["reached_at"].astimezone(UTC).timestamp()) for r in got} == want


def test_busiest_60_minutes_try_every_start(spark, rides):
    days = {}
    for r in rides:
        if r[0] and r[4]:
            days.setdefault(r[4].date(), []).append(60 * r[4].hour + r[4].minute)
    want = {d: max((sum(s <= m < s + 60 for m in ms), -s) for s in range(1381)) for d, ms in days.items()}
    got = fleet.busiest_60_minutes_per_day(spark.createDataFrame(rides, TRIP_SCHEMA)).collect()
    starts = {r["day"]: r["window_start"].astimezone(UTC) for r in got}
    assert {r["day"]: (r["trip_count"], -60 * starts[r["day"]].hour - starts[r["day"]].minute) for r in got} == want


def test_no_trips_give_empty_days_only_for_peaks(spark):
    none = spark.createDataFrame([], TRIP_SCHEMA)
    assert fleet.fleet_position_per_day(none, FIRST, LAST).count() == 0
    assert fleet.busiest_60_minutes_per_day(none).count() == 0
    peaks = fleet.peak_rides_under_way(none, FIRST, LAST).collect()
    assert len(peaks) == 12
    assert {r["peak_rides"] for r in peaks} == {0}


def sighting(day, start_id, start_name, end_id=None, end_name=None):
    return ("1", None, None, None, dt.datetime(2024, 5, day, 12, tzinfo=UTC), start_id, start_name, end_id, end_name, 1)


def test_a_name_that_returns_later_gets_a_period_of_its_own(spark):
    rows = [
        sighting(1, 7, "Old"), sighting(2, 7, "Old"), sighting(2, 7, "New", "7.0", "Old"),
        sighting(5, 8, "X", "7", "New"), sighting(5, 8, "X", "7.5", "Wrong"),
        sighting(9, 7, "Old"), sighting(9, 7, "Älter"), sighting(9, 7, None, "7\n", "Wrong"),
        sighting(9, 8, "X", "99999999999999999999", "Too long"),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    history = stations.station_name_history(trips).orderBy("station_id", "valid_from")
    day = partial(dt.date, 2024, 5)
    assert [tuple(r) for r in history.collect()] == [
        (7, day(1), "Old", day(4)), (7, day(5), "New", day(8)), (7, day(9), "Old", None), (8, day(5), "X", None),
    ]
    renamed = stations.with_names_of_the_day(trips, history).select("start_station_name", "end_station_name")
    assert Counter(map(tuple, renamed.collect())) == Counter([
        ("Old", None), ("Old", None), ("Old", "Old"), ("X", "New"), ("X", "Wrong"),
        ("Old", None), ("Old", None), ("Old", "Wrong"), ("X", "Too long"),
    ])
