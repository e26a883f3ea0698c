"""Time windows (tumbling, sliding) and count windows.

Time windows are aligned to the epoch and half-open, ``[start, start + size)``;
empty windows emit nothing. Count windows group each key's rows, in arrival
order, into consecutive runs of ``n`` and emit only full runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import best_key, first_key
from tidemark.plans import prefix

#: Sliding windows are made in stretches of time this many windows long.
STRETCH_WINDOWS = 60

_UNITS_US = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(text: str | int) -> int:
    """'10 seconds' -> microseconds. Integers are taken as microseconds."""
    if isinstance(text, int):
        return text
    amount, unit = text.split()
    return int(amount) * _UNITS_US[unit.rstrip("s")]


def _epoch_us(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def _start_us(ts_us: Column, step_us: int) -> Column:
    # floor division keeps times before the epoch in the right window.
    return (F.floor(ts_us / F.lit(step_us)) * F.lit(step_us)).cast("bigint")


def tumbling_best(df: DataFrame, keys: Sequence[str], ts: str | Column, size: str | int,
                  value: str, order: str, payload: Sequence[str], packed: bool = False) -> DataFrame:
    """Per key and tumbling window, the row with the largest ``value``, earliest on ties.

    Output: keys, ``window_start``, ``window_end`` and the payload fields of the
    winner. With no keys the window spans all keys.

    Finding the best row sorts a task's rows. With ``packed``, for stored tables of a few
    bytes a row, rows are dealt anew first, as a task that reads such files gets too many:
    by key and window, or evenly where a window spans all keys.
    """
    size_us = duration_us(size)
    rank = best_key(value, order, {c: F.col(c) for c in payload})
    staged = df.select(*dict.fromkeys([*keys, value, order, *payload]), _start_us(_epoch_us(ts), size_us).alias("_ws"))
    if packed:
        staged = staged.repartition(*([*keys, "_ws"] if keys else [order]))
    staged = staged.select(*keys, "_ws", rank.alias("_r"))
    best = staged.groupBy(*keys, "_ws").agg(F.max("_r").alias("_r"))
    return _window_output(best, keys, size_us, payload)


def sliding_best(df: DataFrame, keys: Sequence[str], ts: str | Column, size: str | int,
                 slide: str | int, value: str, order: str, payload: Sequence[str]) -> DataFrame:
    """Per key and sliding window, the row with the largest ``value``, earliest on ties.

    Rows are first reduced to one best row per key and pane (the greatest common
    divisor of size and slide). Panes are dealt by key and by the stretch of time,
    many windows long, in which windows begin; a pane near a border goes to both
    stretches. Each window is then made by its first pane, from the panes that
    follow within its size, so windows overlap without a copy of a row for each.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane_us = math.gcd(size_us, slide_us)
    rank = best_key(value, order, {c: F.col(c) for c in payload})
    panes = (df.select(*keys, _start_us(_epoch_us(ts), pane_us).alias("_ps"), rank.alias("_r"))
               .groupBy(*keys, "_ps").agg(F.max("_r").alias("_r")))
    copies = -(-size_us // slide_us)
    stretch_us = STRETCH_WINDOWS * max(size_us, slide_us)
    stretch = lambda us: F.floor(us / F.lit(stretch_us))
    either = F.array_distinct(F.array(stretch(F.col("_ps") - F.lit(size_us)), stretch(F.col("_ps"))))
    dealt = panes.select(*keys, F.explode(either).alias("_stretch"), "_ps", "_r")
    in_time = Window.partitionBy(*keys, "_stretch").orderBy("_ps")
    ahead = F.collect_list(F.struct("_ps", "_r")).over(in_time.rangeBetween(0, size_us - pane_us))
    dealt = dealt.select(*keys, "_stretch", "_ps", F.lag("_ps").over(in_time).alias("_last"), ahead.alias("_ahead"))
    last_start = _start_us(F.col("_ps"), slide_us)
    starts = F.transform(F.sequence(F.lit(0), F.lit(copies)), lambda j: last_start - j * F.lit(slide_us))
    begun = F.filter(starts, lambda s: (s + F.lit(size_us) > F.col("_ps")) & (stretch(s) == F.col("_stretch"))
                     & (F.col("_last").isNull() | (s > F.col("_last"))))
    inside = F.filter("_ahead", lambda p: p["_ps"] < F.col("_ws") + F.lit(size_us))
    best = (dealt.select(*keys, F.explode(begun).alias("_ws"), "_ahead")
            .select(*keys, "_ws", F.array_max(F.transform(inside, lambda p: p["_r"])).alias("_r")))
    return _window_output(best, keys, size_us, payload)


def _window_output(best: DataFrame, keys: Sequence[str], size_us: int, payload: Sequence[str]) -> DataFrame:
    return best.select(
        *keys,
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        *[F.col("_r").getField(c).alias(c) for c in payload])


def tumbling_sum_first(df: DataFrame, ts: str | Column, size: str | int, value: str, order: str,
                       label: Sequence[str]) -> DataFrame:
    """Per tumbling window over all keys: the 64-bit sum of ``value`` and the first row's ``label`` fields."""
    size_us = duration_us(size)
    first = first_key(order, {c: F.col(c) for c in label})
    staged = df.select(_start_us(_epoch_us(ts), size_us).alias("_ws"),
                       F.col(value).cast("bigint").alias("_v"), first.alias("_f"))
    agg = staged.groupBy("_ws").agg(F.sum("_v").alias("value_sum"), F.min("_f").alias("_f"))
    return agg.select(F.timestamp_micros("_ws").alias("window_start"),
                      F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
                      *[F.col("_f").getField(c).alias(c) for c in label],
                      "value_sum")


def count_window_best(df: DataFrame, keys: Sequence[str], order: str, n: int, value: str,
                      payload: Sequence[str], window_no: str = "window_no", **plan) -> DataFrame:
    """Per key, split rows in arrival order into consecutive windows of ``n``; best row of each full one.

    Every row counts toward a window whatever its value. The row number comes
    from the bucketed prefix count, so neither a hot key nor the unkeyed case
    runs in one task. The incomplete last window of a key gives nothing.
    """
    numbered = prefix.with_running(df, keys, order, [prefix.running_count("_rn")], **plan)
    rank = best_key(value, order, {c: F.col(c) for c in payload})
    staged = numbered.select(*keys, F.expr(f"(_rn - 1) div {int(n)}").alias(window_no), rank.alias("_r"))
    agg = staged.groupBy(*keys, window_no).agg(F.count(F.lit(1)).alias("_n"), F.max("_r").alias("_r"))
    return agg.filter(F.col("_n") == n).select(
        *keys, window_no, *[F.col("_r").getField(c).alias(c) for c in payload])
