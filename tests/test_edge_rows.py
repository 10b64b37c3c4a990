"""The reports on thirteen hand-made rows that exercise NULLs, ties and bounds.

The rows are made up for the test.  Row order of every result is asserted.
"""

import datetime as dt

import pytest

from tripflow.operators import reports
from tripflow.schema import TRIP_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


D = dt.date

# trip_id, start_time, start name, end name, duration; the other columns are NULL.
EDGE = [
    ("t01", "2023-12-31 23:59:59", "A", "B", 10),
    ("t02", "2023-12-31 23:59:59.500000", "A", "B", 20),
    ("t03", "2024-01-01 00:00:00", "A", "B", 30),
    ("t04", "2024-01-01 07:05:00", "B", "A", 5),
    ("t05", "2024-01-01 07:55:00", "B", None, None),
    ("t06", "2024-01-01 17:00:00", "C", None, 100),
    ("t06", "2024-01-01 17:30:00", "C", "C", 0),
    (None, "2024-01-01 09:00:00", "D", "A", 40),
    ("t09", "2024-01-03 07:10:00", None, "A", 50),
    ("t10", "2024-01-03 09:00:00", "E", None, None),
    ("t11", "2024-02-29 12:00:00", "X to Y", "Z", 1),
    ("t12", "2024-02-29 12:30:00", "X", "Y to Z", 2),
    ("t13", None, "F", "A", 7),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (tid, None, None, None, ts(t) if t else None, None, s, None, e, d) for tid, t, s, e, d in EDGE
    ]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trips_per_day(edge):
    assert rows(reports.trips_per_day(edge)) == [
        (None, 1), (D(2023, 12, 31), 2), (D(2024, 1, 1), 5), (D(2024, 1, 3), 2), (D(2024, 2, 29), 2)
    ]


def test_avg_duration_per_day(edge):
    assert rows(reports.avg_duration_per_day(edge)) == [
        (None, 7.0), (D(2023, 12, 31), 15.0), (D(2024, 1, 1), 35.0), (D(2024, 1, 3), 50.0), (D(2024, 2, 29), 1.5)
    ]


def test_top_start_stations(edge):
    assert rows(reports.top_start_stations(edge)) == [("A", 3), ("B", 2), ("C", 2), (None, 1), ("E", 1)]


def test_avg_trips_per_hour(edge):
    assert rows(reports.avg_trips_per_hour(edge)) == [
        (None, None), (0, 1.0), (7, 1.5), (9, 0.5), (12, 2.0), (17, 2.0), (23, 2.0)
    ]


def test_most_common_route_is_the_null_route(edge):
    assert rows(reports.most_common_route(edge)) == [(None,)]
    counts = dict(rows(reports.route_counts(edge)))
    assert counts[None] == 4
    assert counts["Route from A to B"] == 3
    assert counts["Route from X to Y to Z"] == 2


def test_trips_per_month(edge):
    assert rows(reports.trips_per_month(edge)) == [(None, None, 1), (2023, 12, 2), (2024, 1, 7), (2024, 2, 2)]


def test_longest_avg_duration_station_tie_goes_to_null(edge):
    assert rows(reports.longest_avg_duration_station(edge)) == [(None,)]


def test_busiest_hours_per_day(edge):
    assert rows(reports.busiest_hours_per_day(edge)) == [
        (None, None),
        (D(2023, 12, 31), 23),
        (D(2024, 1, 1), 7),
        (D(2024, 1, 1), 17),
        (D(2024, 1, 3), 7),
        (D(2024, 1, 3), 9),
        (D(2024, 2, 29), 12),
    ]


def test_busiest_day(edge):
    assert rows(reports.busiest_day(edge)) == [(D(2024, 1, 1),)]


def test_route_pairs_keep_equal_labels_apart(edge):
    pairs = {(r[0], r[1]): r[2] for r in rows(reports.route_pair_counts(edge))}
    assert pairs[("X to Y", "Z")] == 1
    assert pairs[("X", "Y to Z")] == 1


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    for report in (
        reports.trips_per_day,
        reports.avg_duration_per_day,
        reports.top_start_stations,
        reports.avg_trips_per_hour,
        reports.most_common_route,
        reports.trips_per_month,
        reports.longest_avg_duration_station,
        reports.busiest_hours_per_day,
        reports.busiest_day,
    ):
        assert report(empty).count() == 0


def test_calendar_parts_ignore_session_zone(spark, edge):
    from tripflow.functions.columns import calendar_parts, partition_keys

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        keys = partition_keys(edge.where("trip_id = 't01'")).select("date", "hour").collect()
        parts = calendar_parts(edge.where("trip_id = 't04'")).select("extract_date", "extract_hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in keys] == [("2023-12-31", "23")]
    assert [tuple(r) for r in parts] == [(D(2024, 1, 1), 7)]
