"""Property tests: reports on generated trips agree with the reference SQL and with each other."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripflow import jobs
from tripflow.sqlrefs import reference_sql

from .compare import assert_same, duck

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 2, 28, tzinfo=UTC)

names = st.sampled_from(["A", "a", "A ", "Hub", "Hub ", "Zoë", None])
times = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=3 * 86_400_000_000 - 1).map(lambda us: BASE + dt.timedelta(microseconds=us)),
)
trip = st.tuples(
    st.one_of(st.none(), st.sampled_from(["1", "2", "3", "4"])),
    names,
    names,
    times,
    st.one_of(st.none(), st.integers(min_value=-5, max_value=3000)),
)

SCHEMA = pa.schema(
    [
        ("trip_id", pa.string()),
        ("subscriber_type", pa.string()),
        ("bike_id", pa.string()),
        ("bike_type", pa.string()),
        ("start_time", pa.timestamp("us", tz="UTC")),
        ("start_station_id", pa.int64()),
        ("start_station_name", pa.string()),
        ("end_station_id", pa.string()),
        ("end_station_name", pa.string()),
        ("duration_minutes", pa.int64()),
    ]
)


def write_trips(rows):
    """Writes generated rows as a trips table in a new folder and returns the folder."""
    folder = tempfile.mkdtemp(prefix="tripflow-prop-")
    cols = {name: [] for name in SCHEMA.names}
    for tid, start, end, t, d in rows:
        for name, value in zip(SCHEMA.names, [tid, None, "7", None, t, 1, start, "2", end, d]):
            cols[name].append(value)
    pq.write_table(pa.table(cols, schema=SCHEMA), f"{folder}/trips.parquet")
    return folder


REPORTS = ["trips_per_day", "avg_trips_per_hour", "most_common_route", "busiest_hours_per_day",
           "longest_avg_duration_station", "top_start_stations", "busiest_day"]
ORDERED = {"trips_per_day", "avg_trips_per_hour", "busiest_hours_per_day", "top_start_stations"}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=0, max_size=40))
def test_reports_agree_with_reference_on_generated_trips(spark, rows):
    folder = write_trips(rows)
    for name in REPORTS:
        result = getattr(jobs, name)(spark, folder).collect()
        assert_same(result, duck(folder, reference_sql(name)), ordered=name in ORDERED)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=40))
def test_daily_and_monthly_totals_agree(spark, rows):
    folder = write_trips(rows)
    daily = sum(r["trip_count"] for r in jobs.trips_per_day(spark, folder).collect())
    monthly = sum(r["number_of_trips"] for r in jobs.trips_per_month(spark, folder).collect())
    assert daily == monthly == sum(1 for r in rows if r[0] is not None)
