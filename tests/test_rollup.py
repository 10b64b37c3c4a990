"""The nine reports answered from the stored hourly route rollup equal the reports over the trips."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.functions.columns import utc_date
from tripflow.operators import reports, rollup
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources.tables import read_table

from .compare import assert_same

NINE = [
    "trips_per_day",
    "avg_duration_per_day",
    "top_start_stations",
    "avg_trips_per_hour",
    "most_common_route",
    "trips_per_month",
    "longest_avg_duration_station",
    "busiest_hours_per_day",
    "busiest_day",
]

ORDERED = {"trips_per_day", "avg_duration_per_day", "top_start_stations", "avg_trips_per_hour",
           "trips_per_month", "busiest_hours_per_day"}


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Per table folder: (trips, stored rollup of those trips)."""
    scratch_dir = tempfile.mkdtemp(prefix="tripflow-rollup-")
    out = {}
    for folder in ["sf0.01", "odd"]:
        trips = read_table(spark, f"{data_root}/{folder}", "trips")
        root = f"{scratch_dir}/{folder}/rollup"
        rollup.write_rollup(rollup.hourly_route_rollup(trips), root)
        out[folder] = (trips, rollup.read_rollup(spark, root))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NINE)
def test_rollup_report_equals_trip_report(stored, folder, name):
    trips, table = stored[folder]
    expected = getattr(reports, name)(trips).collect()
    got = getattr(rollup, name)(table).collect()
    assert_same(got, expected, ordered=name in ORDERED)


def test_stored_rollup_round_trips(stored):
    trips, table = stored["odd"]
    assert_same(table.collect(), rollup.hourly_route_rollup(trips).collect())
    assert table.schema == rollup.ROLLUP_SCHEMA


def test_refresh_replaces_only_the_late_months(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    trips = read_table(spark, tables, "trips")
    late = read_table(spark, tables, "late_trips").select(*TRIP_COLUMNS)
    root = f"{scratch_dir}/refresh/rollup"
    rollup.write_rollup(rollup.hourly_route_rollup(trips), root)
    days = sorted(r[0] for r in late.select(utc_date("start_time")).where(F.col("start_time").isNotNull()).distinct().collect())
    assert days
    both = trips.unionByName(late)
    rollup.refresh_days(both, root, days[0], days[-1])
    stored_now = rollup.read_rollup(spark, root)
    assert_same(stored_now.collect(), rollup.hourly_route_rollup(both.where(F.col("start_time").isNotNull()))
                .unionByName(rollup.hourly_route_rollup(trips.where(F.col("start_time").isNull())))
                .collect())
    # Reading a date range opens only its month folder.
    first = days[0]
    window = rollup.read_rollup(spark, root, first, first)
    assert {r[0] for r in window.select("extract_date").distinct().collect()} == {first}
    assert "PartitionFilters: [isnotnull(month" in window._jdf.queryExecution().executedPlan().toString()


def test_mean_of_sums_keeps_null_durations_apart(spark):
    # Made-up trips: one day with only NULL durations, one with a mix.
    rows = [
        ("a", None, "b1", None, dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc), 1, "S", "2", "E", None),
        ("b", None, "b1", None, dt.datetime(2024, 3, 2, 8, tzinfo=dt.timezone.utc), 1, "S", "2", "E", None),
        ("c", None, "b2", None, dt.datetime(2024, 3, 2, 9, tzinfo=dt.timezone.utc), 1, "S", "2", "E", 7),
        (None, None, "b2", None, dt.datetime(2024, 3, 2, 9, tzinfo=dt.timezone.utc), 1, "S", "2", "E", 4),
    ]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    table = rollup.hourly_route_rollup(trips)
    got = {r[0]: r[1] for r in rollup.avg_duration_per_day(table).collect()}
    assert got == {dt.date(2024, 3, 1): None, dt.date(2024, 3, 2): 5.5}
    assert [tuple(r) for r in rollup.trips_per_day(table).collect()] == [(dt.date(2024, 3, 1), 1), (dt.date(2024, 3, 2), 2)]


def test_refresh_from_lake_follows_the_loaded_days(spark, data_root, scratch_dir):
    from tripflow.plans import loads
    from tripflow.sources import lake

    trips = read_table(spark, f"{data_root}/sf0.001", "trips")
    ws = loads.Workspace(f"{scratch_dir}/ws", database="rollup_refresh")
    days = [dt.date(2024, 7, 1), dt.date(2024, 7, 2)]
    loads.load_days(spark, trips, ws, days, publish_table=False)
    root = f"{scratch_dir}/rollup"
    rollup.refresh_from_lake(spark, ws.lake, root, days)
    expected = rollup.hourly_route_rollup(lake.read_lake(spark, ws.lake)).collect()
    assert expected
    assert_same(rollup.read_rollup(spark, root).collect(), expected)
    # A later day of the same month rewrites the month folder with both loads.
    loads.load_days(spark, trips, ws, [dt.date(2024, 7, 20)], publish_table=False)
    rollup.refresh_from_lake(spark, ws.lake, root, [dt.date(2024, 7, 20)])
    assert_same(
        rollup.busiest_hours_per_day(rollup.read_rollup(spark, root)).collect(),
        reports.busiest_hours_per_day(lake.read_lake(spark, ws.lake)).collect(),
        ordered=True,
    )
