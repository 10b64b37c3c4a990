"""The hourly Parquet lake: ``<root>/date=YYYY-MM-DD/hour=HH/*.parquet``.

Writing
    :func:`write_hourly` derives the folder keys from ``start_time`` in UTC,
    drops rows without a start time (they belong to no folder), and writes
    with *dynamic* partition overwrite, so a rerun replaces exactly the hours
    it has rows for and leaves every other hour as it was.  The write is laid
    out from a cheap count of rows per hour: a hot hour is split into several
    hash buckets written in parallel, and many quiet hours are spread over
    many tasks.

Reading
    :func:`read_lake` always passes the declared schema, so the keys stay
    zero-padded text and an empty folder does not fail schema inference.
    Date bounds become predicates on the ``date`` folder, which Spark turns
    into partition pruning: only the listed folders are opened.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import as_date, partition_keys
from tripflow.schema import LAKE_SCHEMA, PARTITION_COLUMNS, TRIP_COLUMNS

# Upper bound on rows in one written file; keeps files of a hot hour bounded.
MAX_ROWS_PER_FILE = 1_000_000
# A file's Bloom filter has room for so many times the rows of an average file, as busy hours hold more.
FILTER_ROOM = 3


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def with_partition_keys(df: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Trip rows with a start time, their ``further`` columns, and their ``date`` and ``hour`` folder keys."""
    return partition_keys(df.where(F.col("start_time").isNotNull()).select(*TRIP_COLUMNS, *further))


def hour_sizes(df: DataFrame) -> dict[tuple[str, str], int]:
    """Rows per (date, hour) folder of ``df``: one narrow pass reading only ``start_time``.

    The result has at most 24 entries per day in the data, so it is safe to
    bring to the driver.
    """
    keyed = partition_keys(df.where(F.col("start_time").isNotNull()).select("start_time"))
    rows = keyed.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n")).collect()
    return {(r["date"], r["hour"]): r["n"] for r in rows}


def write_hourly(
    df: DataFrame,
    lake: str,
    mode: str = "overwrite",
    sizes: dict[tuple[str, str], int] | None = None,
    find_by: str | None = None,
    further: Sequence[str] = (),
) -> None:
    """Write trips into the hourly lake.

    ``mode="overwrite"`` replaces only the (date, hour) folders present in
    ``df``; ``mode="append"`` adds files next to existing ones.

    The write is laid out from the rows per folder (``sizes``, counted here
    when not given): every folder is split into ``ceil(rows / MAX_ROWS_PER_FILE)``
    hash buckets, and the buckets are spread over enough tasks that each
    writes about ``MAX_ROWS_PER_FILE`` rows.  A hot hour is thus written by
    several tasks in parallel, and thousands of quiet hours are not funnelled
    into the single task that size-based coalescing would leave.

    ``find_by`` names a column that single rows are looked up by: files are sorted
    by it and carry a Bloom filter of its values (see :func:`rows_with`).  ``further``
    names columns to store besides the ten.
    """
    if sizes is None:
        sizes = hour_sizes(df)
    buckets = {key: max(1, -(-n // MAX_ROWS_PER_FILE)) for key, n in sizes.items()}
    write_in_buckets(df, lake, buckets, sum(sizes.values()), mode, MAX_ROWS_PER_FILE, find_by, further)


def write_in_buckets(
    df: DataFrame,
    lake: str,
    buckets: dict[tuple[str, str], int],
    total_rows: int,
    mode: str = "overwrite",
    max_rows_per_file: int | None = None,
    find_by: str | None = None,
    further: Sequence[str] = (),
) -> None:
    """Write trips with each (date, hour) folder split into the given number of hash buckets.

    Rows of one bucket go to one task, so a folder gets at most as many files
    as buckets (more only if ``max_rows_per_file`` splits a file).  Nothing is
    written for an empty ``buckets``.
    """
    if not buckets:
        return
    spark = df.sparkSession
    tasks = min(
        sum(buckets.values()),
        max(4 * spark.sparkContext.defaultParallelism, -(-total_rows // MAX_ROWS_PER_FILE)),
    )
    # One row per folder, counted on the driver: a broadcast of known size.
    layout = spark.createDataFrame(
        [(d, h, b) for (d, h), b in buckets.items()], "date STRING, hour STRING, buckets INT"
    )
    keyed = (
        with_partition_keys(df, further)
        .join(F.broadcast(layout), PARTITION_COLUMNS, "left")  # rows that came after the count stay
        .withColumn("bucket", F.pmod(F.xxhash64(*TRIP_COLUMNS), F.coalesce("buckets", F.lit(1))))
        .repartition(tasks, *PARTITION_COLUMNS, "bucket")
        .select(*TRIP_COLUMNS, *further, *PARTITION_COLUMNS)
    )
    if find_by:
        keyed = keyed.sortWithinPartitions(*PARTITION_COLUMNS, find_by)
    writer = keyed.write.mode(mode)
    if find_by:
        # Filters are sized for the rows of one file, as a task writes the files of many hours.
        values = max(FILTER_ROOM * total_rows // sum(buckets.values()), 1)
        writer = writer.option(f"parquet.bloom.filter.enabled#{find_by}", "true")
        writer = writer.option(f"parquet.bloom.filter.expected.ndv#{find_by}", str(min(values, MAX_ROWS_PER_FILE)))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITION_COLUMNS).parquet(lake)


def empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_SCHEMA)


def read_lake(
    spark: SparkSession,
    lake: str,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
) -> DataFrame:
    """The lake's rows with string ``date`` and ``hour``, optionally for a date range.

    With both bounds, only the range's ``date=`` folders are listed (a glob
    over the dates), so the cost of opening a range does not grow with the
    lake.  A missing lake folder, or a range without folders, reads as empty.
    """
    paths = lake
    if first is not None and last is not None:
        first_d, last_d = as_date(first), as_date(last)
        if first_d > last_d:
            return empty_lake(spark)
        days = [(first_d + _dt.timedelta(days=i)).isoformat() for i in range((last_d - first_d).days + 1)]
        paths = f"{lake}/date={{{','.join(days)}}}"
    try:
        df = spark.read.schema(LAKE_SCHEMA).option("basePath", lake).parquet(paths)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_lake(spark)
        raise
    if first is not None:
        df = df.where(F.col("date") >= F.lit(as_date(first).isoformat()))
    if last is not None:
        df = df.where(F.col("date") <= F.lit(as_date(last).isoformat()))
    return df


def rows_with(rows: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """The rows whose ``column`` equals one of ``values``; NULL equals none.

    Each value is compared by itself, as Spark hands a long IN list to the Parquet reader
    as a range only, and Bloom filters answer nothing but equality.  With them, row groups
    that hold none of the values are not read.
    """
    tests = [F.col(column) == F.lit(v) for v in sorted(set(values))]
    if not tests:
        return rows.where(F.lit(False))
    while len(tests) > 1:  # joined in pairs, so that a long list makes no deep expression
        tests = [reduce(or_, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return rows.where(tests[0])


def partition_counts(lake_rows: DataFrame) -> DataFrame:
    """(date, hour, row_count) per non-empty folder."""
    return lake_rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def list_files(spark: SparkSession, lake: str) -> DataFrame:
    """Paths of the ``.parquet`` files under ``lake`` with their folder keys.

    Uses Spark's file listing (the binary file source reading paths only,
    never file contents), so a large lake is listed by the cluster.  A
    missing folder lists as empty.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(lake)
            .select("path")
        )
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], "path STRING, date STRING, hour STRING")
        raise
    return files.select(
        "path",
        F.nullif(F.regexp_extract("path", r"/date=([^/]*)/", 1), F.lit("")).alias("date"),
        F.nullif(F.regexp_extract("path", r"/hour=([^/]*)/", 1), F.lit("")).alias("hour"),
    )


def has_data_files(spark: SparkSession, lake: str) -> bool:
    """True when at least one ``.parquet`` file lies under ``lake``."""
    return not list_files(spark, lake).isEmpty()


def files_per_partition(spark: SparkSession, lake: str) -> DataFrame:
    """(date, hour, files) for every folder holding data files."""
    return list_files(spark, lake).groupBy("date", "hour").agg(F.count_distinct("path").alias("files"))


def _segment(name, key: str):
    """Text after ``key=`` up to the next '/' or the end; NULL when absent."""
    return F.when(name.contains(f"{key}="), F.regexp_extract(name, f"{key}=([^/]*)", 1))


def data_files_in_listing(listing: DataFrame, prefix: str = "trips/") -> DataFrame:
    """(date, hour, files, latest_update) from a storage listing of object versions.

    A data file is an object under ``prefix`` whose name ends in ``.parquet``
    (case-sensitive, so temporary and upper-case names are skipped).  The keys
    are kept as written; several versions of one name count as one file.
    """
    name = F.col("object_name")
    files = listing.where(name.startswith(prefix) & name.endswith(".parquet"))
    return files.groupBy(_segment(name, "date").alias("date"), _segment(name, "hour").alias("hour")).agg(
        F.count_distinct("object_name").alias("files"), F.max("updated_at").alias("latest_update")
    )
