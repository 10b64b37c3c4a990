"""Physical plans: pushdown, pruning, top-k without a full sort, and no Python in reports."""

import datetime as dt

import pytest

from tripflow.operators import audits, reports
from tripflow.sources import lake
from tripflow.sources.tables import extract_days


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/trips.parquet")


def test_day_window_is_pushed_into_the_scan(trips):
    text = plan(extract_days(trips, dt.date(2024, 7, 7)))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in text


def test_reports_read_only_the_columns_they_need(trips):
    text = plan(reports.most_common_route(trips))
    assert "ReadSchema: struct<trip_id:string,start_station_name:string,end_station_name:string>" in text


def test_top_k_does_not_sort_everything(trips):
    for df in (reports.top_start_stations(trips), reports.busiest_day(trips), reports.most_common_route(trips)):
        assert "TakeOrderedAndProject" in plan(df)


def test_reports_and_audits_run_no_python(trips):
    for make in (
        reports.trips_per_day,
        reports.avg_trips_per_hour,
        reports.busiest_hours_per_day,
        reports.net_station_flow_per_day,
        audits.duplicate_trip_ids,
        audits.bike_relocations,
    ):
        text = plan(make(trips))
        assert "Python" not in text and "ArrowEval" not in text


def test_range_read_lists_only_the_range(spark, trips, scratch_dir):
    path = f"{scratch_dir}/lake"
    lake.write_hourly(extract_days(trips, dt.date(2024, 7, 1), dt.date(2024, 7, 10)), path)
    df = lake.read_lake(spark, path, dt.date(2024, 7, 2), dt.date(2024, 7, 3))
    files = df.inputFiles()
    assert files and all("date=2024-07-02" in f or "date=2024-07-03" in f for f in files)
