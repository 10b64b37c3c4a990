"""Ranking helpers: top-k, arg-max and rows at a group maximum.

Ties are broken deterministically: measure descending with NULLs last, then
the key ascending with NULLs first.  A sort followed by a limit plans as
``TakeOrderedAndProject``, which keeps only k rows per task before one small
merge, so no full sort of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_spec(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, ties by ``keys``."""
    return df.orderBy(*order_spec(measure, keys)).limit(k)


def arg_max(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Only the key of the top row; no row for empty input."""
    return top_k(df, measure, [key], 1).select(key)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order_spec(measure, keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_group_max(df: DataFrame, measure: str, partition: Sequence[str], out: str) -> DataFrame:
    """Attaches the maximum of ``measure`` over each partition of rows."""
    return df.withColumn(out, F.max(measure).over(Window.partitionBy(*partition)))


def rows_at_max(df: DataFrame, measure: str, partition: Sequence[str]) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their partition (ties kept)."""
    tmp = "__group_max"
    return with_group_max(df, measure, partition, tmp).where(F.col(measure) == F.col(tmp)).drop(tmp)
