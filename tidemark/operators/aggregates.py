"""Grouped aggregates: one row per key.

All of these plan as partial aggregation, hash exchange, final aggregation, so
a hot key is reduced on the map side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import best_key, trunc_div


def keyed_sums(df: DataFrame, keys: Sequence[str], sums: dict[str, str | Column],
               count_as: str | None = None) -> DataFrame:
    """Per key, the sum of each column in ``sums`` (as 64-bit), and optionally the row count."""
    aggs = [F.sum(F.col(c).cast("bigint") if isinstance(c, str) else c.cast("bigint")).alias(n)
            for n, c in sums.items()]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def keyed_int_average(df: DataFrame, keys: Sequence[str], value: str, count_as: str = "n",
                      total_as: str = "total", avg_as: str = "avg") -> DataFrame:
    """Per key: count of non-null values, their 64-bit total and the mean truncated toward zero.

    Total and mean are null when the key has no non-null value.
    """
    v = F.col(value).cast("bigint")
    agg = df.groupBy(*keys).agg(F.count(v).alias(count_as), F.sum(v).alias(total_as))
    return agg.withColumn(avg_as, trunc_div(total_as, count_as))


def keyed_best(df: DataFrame, keys: Sequence[str], value: str, order: str | list[str],
               payload: Sequence[str], ties: str = "first") -> DataFrame:
    """Per key, the whole row with the largest ``value``; the earliest by ``order`` wins ties.

    A null value never beats a real one; rows whose value is null still make the
    key appear (with its earliest row) unless filtered beforehand.
    """
    rank = best_key(value, order, {c: F.col(c) for c in payload}, ties)
    best = df.groupBy(*keys).agg(F.max(rank).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in payload])
