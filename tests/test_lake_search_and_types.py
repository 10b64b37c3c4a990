"""Looking rows up in a lake, lakes with mixed column types, and stored sketches."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import foreign, lake
from tripflow.sources.tables import extract_days


def rows_scanned(df):
    """Rows that the file scan of an executed query handed on."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_lookup_finds_all_rows_and_skips_files_without_them(spark, data_root, scratch_dir):
    trips = extract_days(spark.read.parquet(f"{data_root}/sf0.01/trips.parquet"), "2024-07-01", "2024-07-03")
    lake.write_hourly(trips, f"{scratch_dir}/lake", find_by="trip_id")
    held = lake.read_lake(spark, f"{scratch_dir}/lake")
    ids = [r["trip_id"] for r in trips.where("trip_id IS NOT NULL").select("trip_id").distinct().limit(12).collect()]
    found = lake.rows_with(held, "trip_id", [*ids, ids[0], "no such id", f"{ids[0]} "])
    assert Counter(found.select(*TRIP_COLUMNS).collect()) == Counter(trips.where(F.col("trip_id").isin(ids)).collect())
    assert rows_scanned(held) == trips.count()
    assert 0 < rows_scanned(found) < trips.count() / 2
    # Inside the range of the ids that a file holds, only its Bloom filter can tell.
    assert rows_scanned(lake.rows_with(held, "trip_id", [f"{i}x" for i in ids])) < trips.count() / 10
    assert lake.rows_with(held, "trip_id", []).count() == 0


def test_filters_take_little_room_in_a_lake_of_many_small_files(spark, scratch_dir):
    hours, rows = 40 * spark.sparkContext.defaultParallelism, 500
    start = F.timestamp_seconds(F.lit(1_700_000_000) + 3600 * (F.col("id") % hours))
    values = {"trip_id": F.col("id").cast("string"), "start_time": start}
    trips = spark.range(hours * rows).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA]
    )
    sizes = {}
    for find_by in (None, "trip_id"):
        lake.write_hourly(trips, f"{scratch_dir}/{find_by}", find_by=find_by)
        sizes[find_by] = sum(f.stat().st_size for f in Path(scratch_dir, str(find_by)).rglob("*.parquet"))
    assert sizes["trip_id"] - sizes[None] < 8 * hours * rows


def test_lakes_with_mixed_column_types_read_as_declared(spark, scratch_dir):
    """Made-up files: one with a column of NULLs only, one with gaps in its numbers, one with other columns."""
    start = dt.datetime(2024, 3, 1, 7, 5, 0, 250, tzinfo=dt.timezone.utc)
    files = {
        "07": {"trip_id": ["1", "2"], "start_time": [start] * 2, "bike_id": pa.nulls(2), "duration_minutes": [5, 6]},
        "08": {"trip_id": ["3", None], "start_time": [start.replace(tzinfo=None)] * 2, "duration_minutes": [5.0, None]},
        "09": {"duration_minutes": pa.nulls(1), "trip_id": ["4"], "extra": [1], "start_station_id": pa.array([7], pa.int32())},
    }
    for hour, columns in files.items():
        folder = Path(scratch_dir, "old", "date=2024-03-01", f"hour={hour}")
        folder.mkdir(parents=True)
        pq.write_table(pa.table(columns), folder / "data.parquet")
    foreign.convert_lake(spark, f"{scratch_dir}/old", f"{scratch_dir}/new")
    got = lake.read_lake(spark, f"{scratch_dir}/new")
    columns = ["hour", "trip_id", "bike_id", "start_time", "start_station_id", "duration_minutes"]
    assert Counter(map(tuple, got.select(*columns[:3], F.col("start_time") == F.lit(start), *columns[4:]).collect())) == Counter([
        ("07", "1", None, True, None, 5), ("07", "2", None, True, None, 6), ("08", "3", None, True, None, 5),
        ("08", None, None, True, None, None), ("09", "4", None, None, 7, None),
    ])


def test_values_that_do_not_fit_their_column_are_refused(spark, scratch_dir):
    folder = Path(scratch_dir, "date=2024-03-01", "hour=07")
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"duration_minutes": [1.5]}), folder / "data.parquet")
    with pytest.raises(Exception, match="truncated"):
        foreign.read_mixed_lake(spark, scratch_dir).collect()
