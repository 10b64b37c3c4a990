"""Stored reports: what a refresh recounts, and that it equals a fresh count."""

import datetime as dt
import uuid

import pytest

from tripflow.operators import rollup
from tripflow.plans import loads, stored_reports
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources import catalog, lake
from tripflow.sources.tables import extract_days


@pytest.fixture()
def week(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trips.parquet").select(*TRIP_COLUMNS)
    return extract_days(trips, "2024-06-28", "2024-07-02")


@pytest.fixture()
def ws(spark, scratch_dir, week):
    ws = loads.Workspace(scratch_dir, database=f"t_{uuid.uuid4().hex[:8]}")
    lake.write_hourly(extract_days(week, "2024-06-28", "2024-07-01"), ws.lake)
    catalog.publish(spark, ws.table, ws.lake, database_location=ws.database_location)
    return ws


def assert_fresh(spark, ws, trips):
    for name, report in stored_reports.REPORTS.items():
        stored = spark.table(stored_reports.report_table(ws, name)).collect()
        assert sorted(stored, key=str) == sorted(report(rollup.hourly_route_rollup(trips)).collect(), key=str), name


def test_only_days_with_changed_files_are_recounted(spark, ws, week):
    days = ["2024-06-28", "2024-06-29", "2024-06-30", "2024-07-01"]
    assert stored_reports.refresh_reports(spark, ws) == days
    assert stored_reports.refresh_reports(spark, ws) == []
    more = extract_days(week, "2024-07-01", "2024-07-02")
    lake.write_hourly(more, ws.lake, mode="append")
    catalog.publish(spark, ws.table, ws.lake)
    assert stored_reports.refresh_reports(spark, ws) == ["2024-07-01", "2024-07-02"]
    assert_fresh(spark, ws, extract_days(week, "2024-06-28", "2024-07-01").unionByName(more))


def test_a_day_that_left_the_lake_leaves_the_reports(spark, ws, week):
    stored_reports.refresh_reports(spark, ws)
    hours = [(r["date"], r["hour"]) for r in lake.list_files(spark, ws.lake).where("date = '2024-07-01'").collect()]
    catalog.empty_partitions(spark, ws.table, hours)  # the only day of its month
    assert stored_reports.refresh_reports(spark, ws) == ["2024-07-01"]
    assert_fresh(spark, ws, extract_days(week, "2024-06-28", "2024-06-30"))


def test_a_refresh_stopped_midway_finds_the_same_days_again(spark, ws, week, monkeypatch):
    with monkeypatch.context() as stopped:
        stopped.setitem(stored_reports.REPORTS, "busiest_day", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored_reports.refresh_reports(spark, ws)
    assert len(stored_reports.refresh_reports(spark, ws)) == 4
    assert_fresh(spark, ws, extract_days(week, dt.date(2024, 6, 28), dt.date(2024, 7, 1)))
