"""Reading a lake whose Parquet files disagree about column types.

A job that takes each file's types from that file's values leaves a column of NULLs
without a type, and whole numbers as floating-point ones where some are missing.  Spark
reads one type per column, so such files are decoded one by one, in tasks, and their
columns cast to the declared types.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schema import LAKE_SCHEMA, TRIP_COLUMNS

_TEXT, _WHOLE, _TIME = pa.string(), pa.int64(), pa.timestamp("us", tz="UTC")
ARROW_TYPES = {c: _TEXT for c in TRIP_COLUMNS} | {
    "start_station_id": _WHOLE,
    "duration_minutes": _WHOLE,
    "start_time": _TIME,
}
# Rows decoded at a time, which bounds a task's memory besides the file itself.
ROWS_AT_ONCE = 10_000


def _as_declared(column: pa.ChunkedArray | pa.Array, wanted: pa.DataType) -> pa.Array:
    """``column`` in its declared type; a value that would change raises an error."""
    if pa.types.is_timestamp(column.type) and column.type.tz is None:
        column = column.cast(pa.timestamp(column.type.unit)).cast(pa.timestamp(column.type.unit, tz="UTC"))
    return column.cast(wanted)


def read_mixed_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's rows in the ten declared columns, with the date and hour of their folders.

    Missing columns read as NULL, further ones are ignored.  A file is read by one task,
    as the files of one hour that a single machine wrote are small.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(lake)
        .select(
            F.regexp_extract("path", r"/date=([^/]*)/", 1).alias("date"),
            F.regexp_extract("path", r"/hour=([^/]*)/", 1).alias("hour"),
            "content",
        )
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file = pq.ParquetFile(pa.BufferReader(batch["content"][i].as_buffer()))
                held = [c for c in TRIP_COLUMNS if c in file.schema_arrow.names]
                for rows in file.iter_batches(ROWS_AT_ONCE, columns=held):
                    columns = [
                        _as_declared(rows[c], kind) if c in held else pa.nulls(len(rows), kind)
                        for c, kind in ARROW_TYPES.items()
                    ]
                    folder = [pa.repeat(batch[key][i].as_py(), len(rows)) for key in ("date", "hour")]
                    yield pa.RecordBatch.from_arrays([*columns, *folder], [*ARROW_TYPES, "date", "hour"])

    return files.mapInArrow(decode, LAKE_SCHEMA)


def convert_lake(spark: SparkSession, mixed: str, lake: str) -> None:
    """Write the rows of ``mixed`` to ``lake`` in the declared types, hour by hour as they are.

    Every file is rewritten by the task that reads it, without a shuffle.  ``mixed`` stays.
    """
    writer = read_mixed_lake(spark, mixed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date", "hour").parquet(lake)
