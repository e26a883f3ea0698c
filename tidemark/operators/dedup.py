"""Removing re-deliveries and re-sent records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_deliveries(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per arrival position; rows sharing ``seq`` are copies of one delivery.

    The exchange and the sort are on ``seq`` alone, a near-unique long, so no
    key skew reaches them and long text columns are never hashed or compared.
    """
    return df.dropDuplicates([seq])


def first_arrivals(df: DataFrame, identity: Sequence[str], seq: str = "seq") -> DataFrame:
    """Keep, for every distinct ``identity`` tuple (nulls equal), only its earliest arrival.

    A grouped ``min`` with map-side partial aggregation, so even a tuple repeated
    millions of times is reduced before the exchange by ``identity``. That holds a
    task's distinct tuples in memory, and a task that reads tightly packed files
    gets too many of them, so rows are dealt evenly first.
    """
    kept = df.select(seq, *identity).repartition(seq).groupBy(*identity).agg(F.min(seq).alias(seq))
    return kept.select(seq, *identity)
