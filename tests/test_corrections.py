"""Merging, undoing and repairing on a lake of a few hours; all trips are made up for the tests."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.plans import corrections, loads
from tripflow.plans.ledger import compare_with_lake, missing_days, read_ledger
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import catalog, lake

UTC = dt.timezone.utc


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def trip(trip_id, start, minutes=10, bike="b", name="S"):
    return (trip_id, "plan", bike, None, start, 1, name, "2", "T", minutes)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def deliveries(spark, rows):
    schema = TRIP_SCHEMA.jsonValue()
    schema["fields"].append({"name": "received_at", "type": "timestamp", "nullable": True, "metadata": {}})
    return spark.createDataFrame(rows, type(TRIP_SCHEMA).fromJson(schema))


@pytest.fixture()
def ws(spark, scratch_dir):
    """A published lake of four hours."""
    ws = loads.Workspace(scratch_dir, database=f"t_{uuid.uuid4().hex[:8]}")
    rows = [
        trip("1", at(7)), trip("1", at(7)), trip("2", at(8)), trip("3", at(8, 5)), trip(None, at(8, 9)),
        trip("4", at(9)), trip("5", at(10)), trip("6", at(10, 30), None),
    ]
    lake.write_hourly(frame(spark, rows), ws.lake)
    catalog.publish(spark, ws.table, ws.lake, database_location=ws.database_location)
    return ws


def held(spark, ws):
    """The table's rows as (hour, trip_id, minutes)."""
    rows = spark.table(ws.table).select("hour", "trip_id", "duration_minutes").collect()
    return Counter(map(tuple, rows))


def files(spark, ws):
    return {r["hour"]: r["path"] for r in lake.list_files(spark, ws.lake).collect()}


LATE = [
    (*trip("1", at(7, 30), 11), at(12)),  # replaces both rows of the trip
    (*trip("2", at(11), 12), at(12)),  # an older delivery
    (*trip("2", at(11), 13), at(13)),  # moves the trip to a new hour
    (*trip("4", at(12), 14), at(12)),  # leaves its old hour without trips
    (*trip("5", at(10)), at(12)),  # sent again unchanged
    (*trip("9", None), at(12)),  # no start time
    (*trip(None, at(8, 9)), at(12)),
    (*trip(None, at(8, 9)), at(12)),
]
MERGED = Counter(
    {
        ("07", "1", 11): 1, ("08", "3", 10): 1, ("08", None, 10): 3, ("10", "5", 10): 1, ("10", "6", None): 1,
        ("11", "2", 13): 1, ("12", "4", 14): 1,
    }
)


def test_latest_delivery_replaces_the_trip_wherever_it_was(spark, ws):
    before = files(spark, ws)
    hours = corrections.upsert_trips(spark, ws, deliveries(spark, LATE), "late")
    assert held(spark, ws) == MERGED
    assert [h for _, h in hours] == ["07", "08", "09", "11", "12"]
    after = files(spark, ws)
    assert after["10"] == before["10"]  # neither gained nor lost a row
    assert "09" not in after


def test_trips_without_a_delivery_are_told_without_a_shuffle(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 9, F.col("id").cast("string")).alias("trip_id"))
    ids = rows.where("trip_id % 20 = 0 OR trip_id IS NULL")
    perhaps, others = corrections.split_by_ids(rows, ids)
    assert perhaps.count() + others.count() == 20_000
    assert perhaps.where("trip_id % 20 = 0").count() == 999
    assert others.count() > 0.85 * 20_000
    assert "hashpartitioning(trip_id" not in others._jdf.queryExecution().executedPlan().toString()


def test_a_merge_stopped_midway_is_finished_by_calling_it_again(spark, ws, monkeypatch):
    late = deliveries(spark, LATE)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(catalog, "publish", stop)  # the hours are written, but not published or emptied
        with pytest.raises(RuntimeError):
            corrections.upsert_trips(spark, ws, late, "late")
    corrections.upsert_trips(spark, ws, late, "late")
    assert held(spark, ws) == MERGED
    corrections.upsert_trips(spark, ws, late, "late")  # finished merges are not repeated
    assert held(spark, ws) == MERGED


def test_nothing_to_merge_leaves_the_lake_alone(spark, ws):
    before = held(spark, ws), files(spark, ws)
    assert corrections.upsert_trips(spark, ws, deliveries(spark, []), "none") == []
    assert (held(spark, ws), files(spark, ws)) == before


def test_repair_finds_other_content_lost_and_surplus_hours(spark, ws):
    source = [
        trip("1", at(7)), trip("1", at(7)),  # unchanged
        trip("2", at(8)), trip("3", at(8, 5)), trip("3", at(8, 5)),  # as many rows, another repeated
        trip("5", at(10), bike=None, name="b"), trip("6", at(10, 30), None),  # a value moved to another column
        trip("7", at(5)), trip("8", None),  # an hour that the lake lacks; no start time
    ]
    source = frame(spark, source)
    before = files(spark, ws)
    damaged = {tuple(r)[1:] for r in corrections.repair_from_source(spark, ws, source).collect()}
    assert damaged == {("05", 0, 1), ("08", 3, 3), ("09", 1, 0), ("10", 2, 2)}
    repaired = spark.table(ws.table).select(*TRIP_COLUMNS).collect()
    assert Counter(repaired) == Counter(source.where("start_time IS NOT NULL").collect())
    after = files(spark, ws)
    assert after["07"] == before["07"]
    assert set(after) == {"05", "07", "08", "10"}
    assert corrections.repair_from_source(spark, ws, source).count() == 0


def test_undone_load_leaves_hours_and_ledger_as_before(spark, scratch_dir):
    ws = loads.Workspace(scratch_dir, database=f"t_{uuid.uuid4().hex[:8]}")
    first = frame(spark, [trip("1", at(7)), trip("2", at(7)), trip("3", at(8))])
    loads.load_days(spark, first, ws, ["2024-03-01"])
    good = held(spark, ws)
    mistake = frame(spark, [trip("9", at(7)), trip("8", at(9)), trip("7", at(9, day=2))])
    load = corrections.load_days_undoably(spark, mistake, ws, ["2024-03-01", "2024-03-02"])
    compared = compare_with_lake(read_ledger(spark, ws.ledger), lake.read_lake(spark, ws.lake)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in compared] == [(2, 3, 1), (1, 1, 0)]
    corrections.undo_load(spark, ws, load.load_id)
    assert held(spark, ws) == good
    todo = missing_days(spark, "2024-03-01", "2024-03-02", ledger=read_ledger(spark, ws.ledger)).collect()
    assert [r["day"] for r in todo] == [dt.date(2024, 3, 2)]
    with pytest.raises(ValueError, match="cannot be undone"):
        corrections.undo_load(spark, ws, "unknown")


def test_fingerprints_ignore_order_but_not_repeats_or_nulls(spark):
    def prints(*rows):
        keyed = lake.with_partition_keys(frame(spark, list(rows)))
        return corrections.hour_fingerprints(keyed).select(F.concat_ws("-", "print1", "print2")).first()[0]

    a, b = trip("1", at(7)), trip("2", at(7))
    assert prints(a, b) == prints(b, a)
    assert len({prints(a, b), prints(a, a), prints(b, b), prints(a, a, b), prints(trip("1", at(7), bike=None))}) == 5
