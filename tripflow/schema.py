"""Declared schemas.

The trip table has ten nullable columns and no key.  The two station ids have
different types on purpose (the start id is numeric, the end id is text), as
the source delivers them.  Integers are 64-bit: declaring a 32-bit INT over
64-bit Parquet data fails at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_COLUMNS = [
    "trip_id",
    "subscriber_type",
    "bike_id",
    "bike_type",
    "start_time",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "duration_minutes",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("bike_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("duration_minutes", T.LongType()),
    ]
)

# Partition columns of the lake are kept as text so that '07' stays '07'.
PARTITION_COLUMNS = ["date", "hour"]

LAKE_SCHEMA = T.StructType(
    list(TRIP_SCHEMA.fields)
    + [T.StructField("date", T.StringType()), T.StructField("hour", T.StringType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("undone", T.BooleanType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("logical_time", T.TimestampType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)


def trip_ddl() -> str:
    """The ten trip columns as a SQL column list, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in TRIP_SCHEMA.fields)
