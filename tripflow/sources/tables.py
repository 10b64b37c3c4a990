"""Source scans: whole table, predicate and day-window extracts.

The source can be a catalog table or any Spark-readable path.  A day window
is a half-open range on ``start_time`` written with timestamp literals, so
Catalyst pushes it into the Parquet scan (``PushedFilters``) and row groups
outside the window are skipped from their statistics.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import as_date, utc_midnight
from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scan(spark: SparkSession, source: str, fmt: str = "parquet", declared: bool = True) -> DataFrame:
    """All rows of a trip source: a catalog table name or a path.

    With ``declared`` the path is read with the fixed ten-column schema, so
    extra columns in the files are ignored and nothing is inferred.
    """
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source).select(*TRIP_COLUMNS)
    reader = spark.read.format(fmt)
    if declared:
        reader = reader.schema(TRIP_SCHEMA)
    return reader.load(source)


def scan_where(df: DataFrame, condition: str | Column) -> DataFrame:
    """Rows for which the predicate is true (false and NULL are dropped)."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def day_window(
    first: str | _dt.date, last: str | _dt.date, ts: str = "start_time", whole_second_end: bool = False
) -> Column:
    """Predicate for the days ``first``..``last`` inclusive, in UTC.

    By default the window is half-open: ``[first 00:00, last+1 00:00)``, so
    a trip in the last second of a day, fractions included, belongs to it.
    ``whole_second_end`` gives the older inclusive bound
    ``[first 00:00:00, last 23:59:59]``, which loses trips after the last
    whole second of each day.  A NULL timestamp never qualifies.
    """
    lo = utc_midnight(as_date(first))
    hi = utc_midnight(as_date(last) + _dt.timedelta(days=1))
    col = F.col(ts)
    if whole_second_end:
        return col.between(F.lit(lo), F.lit(hi - _dt.timedelta(seconds=1)))
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def extract_days(
    df: DataFrame, first: str | _dt.date, last: str | _dt.date | None = None, whole_second_end: bool = False
) -> DataFrame:
    """Trips that start on the days ``first``..``last`` (UTC), all columns unchanged."""
    return df.where(day_window(first, last if last is not None else first, whole_second_end=whole_second_end))
