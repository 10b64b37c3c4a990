"""Load scenarios: reruns, partial overwrite, empty days, empty lakes, republish and catch-up."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripflow.functions.columns import target_day, target_day_of
from tripflow.plans import loads
from tripflow.plans.ledger import ledger_rows, missing_days, read_ledger
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import catalog, lake
from tripflow.sources.tables import extract_days

UTC = dt.timezone.utc
D = dt.date


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/trips.parquet")


def workspace(scratch_dir):
    return loads.Workspace(scratch_dir, database=f"t_{uuid.uuid4().hex[:8]}")


def counts(spark, path, first=None, last=None):
    return {(r["date"], r["hour"]): r["row_count"] for r in lake.partition_counts(lake.read_lake(spark, path, first, last)).collect()}


def source_counts(trips, first, last):
    keyed = lake.with_partition_keys(extract_days(trips, first, last))
    return {(r["date"], r["hour"]): r["count"] for r in keyed.groupBy("date", "hour").count().collect()}


def test_range_load_matches_source_and_rerun_is_idempotent(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    first = loads.load_range(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    expected = source_counts(trips, D(2024, 7, 1), D(2024, 7, 3))
    assert counts(spark, ws.lake) == expected
    assert first.rows == sum(expected.values())
    loads.load_range(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    assert counts(spark, ws.lake) == expected
    assert all(len(h) == 2 for _, h in expected)


def test_partial_overwrite_replaces_only_that_hour(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    loads.load_range(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    before = counts(spark, ws.lake)
    hour = extract_days(trips, D(2024, 7, 2)).where(F.hour(F.col("start_time")) == 7)
    even = hour.where(F.col("trip_id").rlike("[02468]$"))
    lake.write_hourly(even, ws.lake)
    after = counts(spark, ws.lake)
    assert after[("2024-07-02", "07")] == even.count()
    assert {k: v for k, v in after.items() if k != ("2024-07-02", "07")} == {
        k: v for k, v in before.items() if k != ("2024-07-02", "07")
    }


def test_empty_day_writes_nothing_and_is_recorded(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    result = loads.load_days(spark, trips, ws, [D(2024, 2, 10)])
    assert result.rows == 0
    assert not os.path.exists(ws.lake)
    assert [tuple(r) for r in ledger_rows(spark, ws.ledger, result.load_id).collect()] == [(D(2024, 2, 10), 0)]
    assert not spark.catalog.tableExists(ws.table)
    todo = missing_days(spark, D(2024, 2, 9), D(2024, 2, 11), None, read_ledger(spark, ws.ledger))
    assert [r["day"] for r in todo.collect()] == [D(2024, 2, 9), D(2024, 2, 11)]


def test_publish_of_missing_or_empty_lake_creates_nothing(spark, scratch_dir):
    database = f"t_{uuid.uuid4().hex[:8]}"
    assert not catalog.publish(spark, f"{database}.trips", f"{scratch_dir}/missing")
    os.makedirs(f"{scratch_dir}/empty")
    assert not catalog.publish(spark, f"{database}.trips", f"{scratch_dir}/empty")
    assert not spark.catalog.databaseExists(database)


def test_publish_then_republish_after_new_day(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    loads.load_range(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    table_counts = lambda: {
        (r["date"], r["hour"]): r["row_count"] for r in lake.partition_counts(spark.table(ws.table)).collect()
    }
    assert table_counts() == source_counts(trips, D(2024, 7, 1), D(2024, 7, 3))
    assert min(h for _, h in table_counts()) == "00"
    loads.load_days(spark, trips, ws, [D(2024, 7, 4)])
    assert table_counts() == source_counts(trips, D(2024, 7, 1), D(2024, 7, 4))
    catalog.publish(spark, ws.table, ws.lake, database_location=ws.database_location)
    assert table_counts() == source_counts(trips, D(2024, 7, 1), D(2024, 7, 4))
    schema = {f.name: f.dataType.simpleString() for f in spark.table(ws.table).schema}
    assert schema["date"] == "string" and schema["hour"] == "string"
    assert schema["start_station_id"] == "bigint" and schema["duration_minutes"] == "bigint"


def test_catch_up_loads_only_missing_days_once(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    loads.load_days(spark, trips, ws, [D(2024, 7, 2)], publish_table=False)
    result = loads.backfill(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    assert result.days == [D(2024, 7, 1), D(2024, 7, 3)]
    expected = source_counts(trips, D(2024, 7, 1), D(2024, 7, 1)) | source_counts(trips, D(2024, 7, 3), D(2024, 7, 3))
    assert dict(result.day_counts()) == {
        D(2024, 7, 1): sum(v for (d, _), v in expected.items() if d == "2024-07-01"),
        D(2024, 7, 3): sum(v for (d, _), v in expected.items() if d == "2024-07-03"),
    }
    again = loads.backfill(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 3))
    assert again.days == []
    assert loads.backfill(spark, trips, ws, D(2024, 7, 3), D(2024, 7, 1)).days == []


def test_backfill_equals_union_of_daily_loads(spark, trips, scratch_dir):
    one = workspace(f"{scratch_dir}/one")
    many = workspace(f"{scratch_dir}/many")
    loads.backfill(spark, trips, one, D(2024, 7, 1), D(2024, 7, 3))
    for day in (D(2024, 7, 1), D(2024, 7, 2), D(2024, 7, 3)):
        loads.load_days(spark, trips, many, [day], publish_table=False)
    assert counts(spark, one.lake) == counts(spark, many.lake)


def test_untimed_rows_never_reach_the_lake(spark, scratch_dir):
    # Made-up rows: two timed, one without a start time.
    rows = [
        ("a", None, None, None, dt.datetime(2024, 1, 1, 7, 5, tzinfo=UTC), None, "S", None, "E", 3),
        ("b", None, None, None, dt.datetime(2024, 1, 1, 23, 59, 59, 500000, tzinfo=UTC), None, "S", None, "E", 4),
        ("c", None, None, None, None, None, "S", None, "E", 5),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    ws = workspace(scratch_dir)
    quarantined = loads.quarantine_untimed(spark, df, ws)
    assert [r["trip_id"] for r in quarantined.collect()] == ["c"]
    assert counts(spark, ws.lake) == {("2024-01-01", "07"): 1, ("2024-01-01", "23"): 1}
    assert not any("__HIVE_DEFAULT_PARTITION__" in p for p in os.listdir(ws.lake))


def test_whole_second_bound_drops_the_last_fraction(spark):
    rows = [
        ("x", None, None, None, dt.datetime(2024, 7, 7, 23, 59, 59, tzinfo=UTC), None, None, None, None, None),
        ("y", None, None, None, dt.datetime(2024, 7, 7, 23, 59, 59, 400000, tzinfo=UTC), None, None, None, None, None),
        ("z", None, None, None, dt.datetime(2024, 7, 8, 0, 0, tzinfo=UTC), None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    half_open = sorted(r["trip_id"] for r in extract_days(df, D(2024, 7, 7)).collect())
    inclusive = sorted(r["trip_id"] for r in extract_days(df, D(2024, 7, 7), whole_second_end=True).collect())
    assert half_open == ["x", "y"]
    assert inclusive == ["x"]


@pytest.mark.parametrize(
    "logical, expected",
    [
        ("2024-05-31 17:00:00", D(2024, 5, 31)),
        ("2024-06-01 15:59:59", D(2024, 5, 31)),
        ("2024-06-01 16:00:00", D(2024, 6, 1)),
        ("2024-02-29 17:00:00", D(2024, 2, 29)),
        ("2023-12-31 17:00:00", D(2023, 12, 31)),
        ("2024-07-08 17:00:00", D(2024, 7, 8)),
    ],
)
def test_target_day(spark, logical, expected):
    t = dt.datetime.fromisoformat(logical).replace(tzinfo=UTC)
    assert target_day_of(t) == expected
    df = spark.createDataFrame([(t,)], "logical_time TIMESTAMP")
    assert df.select(target_day("logical_time")).first()[0] == expected


def test_reload_rewrites_affected_days_from_source_and_late_rows(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    trips = spark.read.parquet(f"{tables}/trips.parquet")
    late = spark.read.parquet(f"{tables}/late_trips.parquet")
    runs = spark.read.parquet(f"{tables}/scheduled_runs.parquet")
    ws = workspace(scratch_dir)
    affected, result = loads.reload_days_with_late_rows(spark, trips, late, runs, ws)
    days = [r["day"] for r in affected.collect()]
    assert days and result.days == sorted(days)
    both = lake.with_partition_keys(trips.unionByName(late.select(*trips.columns)))
    both = both.where(F.col("date").isin([d.isoformat() for d in days]))
    want = {(r["date"], r["hour"]): r["count"] for r in both.groupBy("date", "hour").count().collect()}
    assert counts(spark, ws.lake) == want
    ledger = {r["day"]: r["row_count"] for r in ledger_rows(spark, ws.ledger, result.load_id).collect()}
    assert ledger == {d: sum(n for (dd, _), n in want.items() if dd == d.isoformat()) for d in days}


def test_report_on_the_lake_equals_report_on_loaded_rows(spark, trips, scratch_dir):
    from tripflow.operators import reports

    ws = workspace(scratch_dir)
    loads.load_range(spark, trips, ws, D(2024, 3, 1), D(2024, 3, 10))
    on_lake = reports.busiest_hours_per_day(spark.table(ws.table)).collect()
    on_rows = reports.busiest_hours_per_day(extract_days(trips, D(2024, 3, 1), D(2024, 3, 10))).collect()
    assert on_lake == on_rows


def test_republish_at_another_location_redefines_and_keeps_old_files(spark, trips, scratch_dir):
    first = workspace(f"{scratch_dir}/first")
    loads.load_days(spark, trips, first, [D(2024, 7, 1)])
    second = loads.Workspace(f"{scratch_dir}/second", database=first.database)
    loads.load_days(spark, trips, second, [D(2024, 7, 2)], publish_table=False)
    assert catalog.publish(spark, first.table, second.lake, database_location=first.database_location)
    dates = {r["date"] for r in spark.table(first.table).select("date").distinct().collect()}
    assert dates == {"2024-07-02"}
    assert counts(spark, first.lake) == source_counts(trips, D(2024, 7, 1), D(2024, 7, 1))


def test_managed_table_is_never_replaced(spark, scratch_dir):
    database = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_dir}/db'")
    spark.sql(f"CREATE TABLE {database}.trips (x INT) USING PARQUET")
    # A made-up file so that the lake is not empty.
    spark.createDataFrame([(1,)], "x INT").write.parquet(f"{scratch_dir}/lake/date=2024-01-01/hour=00")
    with pytest.raises(ValueError):
        catalog.publish(spark, f"{database}.trips", f"{scratch_dir}/lake")


def test_a_new_source_column_reaches_the_table_without_rewriting_files(spark, trips, scratch_dir):
    ws = workspace(scratch_dir)
    loads.load_range(spark, trips, ws, D(2024, 7, 1), D(2024, 7, 2))
    types = dict(spark.table(ws.table).dtypes)
    present = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{ws.lake}/date=*/hour=*/*.parquet")}
    before = spark.table(ws.table).count()
    # Made-up rows of a source that has gained two columns and names one of them like a folder key.
    more = extract_days(trips, D(2024, 7, 2), D(2024, 7, 3)).withColumns(
        {"Battery": F.lit(7), "date": F.lit("x"), "duration_minutes": F.col("duration_minutes").cast("int")}
    )
    loads.append_with_new_columns(spark, ws, more)
    loads.append_with_new_columns(spark, ws, more.withColumnRenamed("Battery", "battery"))
    table = spark.table(ws.table)
    assert table.columns == [*TRIP_COLUMNS, "Battery", "date", "hour"]
    assert {name: kind for name, kind in table.dtypes if name in types} == types
    assert {p: os.stat(p).st_mtime_ns for p in present} == present
    assert table.where("Battery = 7").count() == 2 * more.count()
    assert table.where("Battery IS NULL").count() == before
    loads.load_days(spark, trips, ws, [D(2024, 7, 4)])
    assert "Battery" in spark.table(ws.table).columns
    assert spark.table(ws.table).where("Battery = 7").count() == 2 * more.count()
    loads.append_with_new_columns(spark, ws, more.limit(0))
    assert spark.table(ws.table).where("Battery = 7").count() == 2 * more.count()
