"""Rolling (running) aggregates: one output row per input row, per key, in arrival order.

All of them go through ``plans.prefix.with_running`` so a hot key is split by
arrival bucket instead of running in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import best_key, first_key, trunc_div
from tidemark.plans import prefix

_RUNNING = {"sum": prefix.running_sum, "max": prefix.running_max, "min": prefix.running_min}


def rolling_on_first(df: DataFrame, keys: Sequence[str], seq: str, value: str, carry: Sequence[str],
                     kind: str = "sum", out: str | None = None, **plan) -> DataFrame:
    """Running ``kind`` (sum, max or min) of ``value``; other fields from the key's first row.

    Every output row keeps ``seq`` of its input row, takes ``carry`` fields from
    the earliest row of its key and holds the aggregate of the key's values so
    far, so it can describe a row that never arrived. Sums are 64-bit.
    """
    out = out or value
    v = F.col(value).cast("bigint") if kind == "sum" else F.col(value)
    first = first_key(seq, {c: F.col(c) for c in carry})
    ran = prefix.with_running(df, keys, seq, [
        prefix.running_min("_first", first),
        _RUNNING[kind]("_agg", v),
    ], **plan)
    carried = [F.col("_first").getField(c).alias(c) for c in carry]
    rest = [F.col(k) for k in keys if k not in carry]
    return ran.select(seq, *rest, *carried, F.col("_agg").alias(out))


def first_seen(df: DataFrame, keys: Sequence[str], seq: str, carry: Sequence[str], **plan) -> DataFrame:
    """For every row, its key's first row: each occurrence re-emits the record first seen.

    Output: ``seq`` of the row and ``first_<field>`` for ``seq`` and every
    ``carry`` field. This is "the best row" when every row ties, so it keeps
    the earliest; it does not de-duplicate.
    """
    first = first_key(seq, {c: F.col(c) for c in carry})
    ran = prefix.with_running(df, keys, seq, [prefix.running_min("_first", first)], **plan)
    return ran.select(*df.columns, F.col("_first._o0").alias(f"first_{seq}"),
                      *[F.col("_first").getField(c).alias(f"first_{c}") for c in carry])


def rolling_best(df: DataFrame, keys: Sequence[str], seq: str, value: str, payload: Sequence[str],
                 **plan) -> DataFrame:
    """For every row, the whole best row of its key so far (largest value, earliest on ties).

    Adds ``best_<field>`` for ``seq`` and every payload field. A null value never
    beats a real one; while all are null the earliest row is the best.
    """
    rank = best_key(value, seq, {"seq": F.col(seq), **{c: F.col(c) for c in payload}})
    ran = prefix.with_running(df, keys, seq, [prefix.running_max("_best", rank)], **plan)
    fields = [seq, *payload]
    return ran.select(*df.columns, *[F.col("_best").getField(
        "seq" if c == seq else c).alias(f"best_{c}") for c in fields])


def rolling_int_average(df: DataFrame, keys: Sequence[str], seq: str | Sequence[str], value: str,
                        out: str = "avg", **plan) -> DataFrame:
    """Running mean of the key's non-null values so far, truncated toward zero; null while none."""
    v = F.col(value).cast("bigint")
    ran = prefix.with_running(df, keys, seq, [
        prefix.running_sum("_sum", v),
        prefix.running_count("_n", v),
    ], **plan)
    return ran.select(*df.columns, trunc_div("_sum", "_n").alias(out))


def with_previous(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                  out: str = "previous", **plan) -> DataFrame:
    """The key's previous ``value`` in arrival order (a ``lag`` that survives hot keys).

    The previous row is the latest earlier one: a running max of ``(seq, value)``
    over the rows before the current row.
    """
    latest = F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))
    ran = prefix.with_running(df, keys, seq, [prefix.running_max("_prev", latest, exclusive=True)],
                              **plan)
    return ran.select(*df.columns, F.col("_prev").getField("v").alias(out))


def classify_trend(current: str, previous: str):
    """'first' when there is no previous value, else 'rise', 'drop' or 'equal'."""
    c, p = F.col(current), F.col(previous)
    return (F.when(p.isNull(), F.lit("first"))
             .when(c > p, F.lit("rise"))
             .when(c < p, F.lit("drop"))
             .otherwise(F.lit("equal")))
