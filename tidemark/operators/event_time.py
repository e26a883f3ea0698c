"""Event time: watermarks, late rows, and the rising-value alert.

A row's watermark is the largest event time among rows that arrived before it
(by ``seq``), less a fixed delay. It depends only on arrival order, so batch
results are repeatable; the streaming jobs compute the same quantity with the
largest time carried between micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans import prefix


def with_watermark(df: DataFrame, seq: str, event_time: str, delay_ms: int,
                   keys: Sequence[str] = (), out: str = "watermark_ms", **plan) -> DataFrame:
    """Add ``out``: the largest non-null ``event_time`` of earlier rows, less ``delay_ms``.

    Without ``keys`` the clock is shared by all rows (one watermark for the
    stream); with ``keys`` every key keeps its own clock. Null for a first row.
    """
    ran = prefix.with_running(df, keys, seq, [
        prefix.running_max("_clock", F.col(event_time), exclusive=True)], **plan)
    keep = [c for c in ran.columns if c != "_clock"]
    return ran.select(*keep, (F.col("_clock") - F.lit(delay_ms)).alias(out))


def late_flag(event_time: str, watermark: str) -> Column:
    """True when the event time is at or below the watermark; false without a watermark; null without a time."""
    et, wm = F.col(event_time), F.col(watermark)
    return (F.when(et.isNull(), F.lit(None).cast("boolean"))
             .when(wm.isNull(), F.lit(False))
             .otherwise(et <= wm))


def rising_alerts(df: DataFrame, keys: Sequence[str], seq: str, value: str, clock: str,
                  horizon_ms: int, **plan) -> DataFrame:
    """Alerts for values that rise and do not drop again before a deadline.

    Per key, in ``seq`` order: a strict drop disarms; a strict rise while
    disarmed arms with ``deadline_ms = clock + horizon_ms``; nothing else
    changes state, so one run of rises alerts at most once. An armed alert
    fires unless the key's next strict drop has a clock below the deadline.
    ``df`` holds only rows with a value, and ``clock`` is the watermark each
    row met; it must never fall as ``seq`` grows. Output: keys, ``armed_seq``,
    ``deadline_ms``.

    Plan: one bucketed pass gives each row the previous value and the number
    of drops strictly before it. That number groups a run's rows
    together with the drop that closes it, so one grouped aggregate gives each
    run's first rise (smallest seq and, as clocks never fall, smallest clock)
    and its closing drop's clock. No key is ever held in one task and no join
    is needed.
    """
    runs = prefix.with_previous_and_drops(df, keys, seq, value, prev_out="_prev", drops_out="_run", **plan)
    runs = runs.withColumn("_is_drop", F.coalesce((F.col(value) < F.col("_prev")).cast("bigint"), F.lit(0)))
    rise = F.col(value) > F.col("_prev")
    per_run = runs.groupBy(*keys, F.coalesce(F.col("_run"), F.lit(0)).alias("_run")).agg(
        F.min(F.when(rise, F.col(seq))).alias("armed_seq"),
        F.min(F.when(rise, F.col(clock))).alias("_arm_clock"),
        F.min(F.when(F.col("_is_drop") == 1, F.col(clock))).alias("_close_clock"))
    armed = per_run.filter(F.col("armed_seq").isNotNull()).withColumn(
        "deadline_ms", F.col("_arm_clock") + F.lit(horizon_ms))
    fired = armed.filter(F.col("_close_clock").isNull() | (F.col("_close_clock") >= F.col("deadline_ms")))
    return fired.select(*keys, "armed_seq", "deadline_ms")


def alert_incidents(df: DataFrame, keys: Sequence[str], seq: str, value: str, clock: str, horizon_ms: int, **plan) -> DataFrame:
    """The alerts of ``rising_alerts`` with what happened while they were armed.

    Output: keys, ``armed_seq``, ``deadline_ms``, ``from_value`` just before the rise,
    ``peak_value`` and ``rows`` from the rise up to the next strict drop, and that
    drop's ``cleared_seq``, null if none came. Values never fall within a run, so
    the rows before its first rise are those with its least value; a run is
    summed by value first and then as a whole, and never gathered.
    """
    runs = prefix.with_previous_and_drops(df, keys, seq, value, prev_out="_prev", drops_out="_run", **plan)
    drop = F.coalesce(F.col(value) < F.col("_prev"), F.lit(False))
    rise = F.when(F.col(value) > F.col("_prev"), F.struct(F.col(seq).alias("seq"), F.col("_prev").alias("from"), F.col(clock).alias("clock")))
    by_value = runs.groupBy(*keys, "_run", drop.alias("_drop"), F.col(value).alias("_value")).agg(
        F.count("*").alias("_n"), F.min(rise).alias("_rise"), F.min(seq).alias("_seq"), F.min(clock).alias("_clock"))
    kept = lambda of: F.when(~F.col("_drop"), of)
    by_run = by_value.groupBy(*keys, "_run").agg(
        F.min("_rise").alias("_rise"), F.min(F.when(F.col("_drop"), F.col("_seq"))).alias("cleared_seq"),
        F.min(F.when(F.col("_drop"), F.col("_clock"))).alias("_cleared"), F.max(kept(F.col("_value"))).alias("peak_value"),
        F.sum(kept(F.col("_n"))).alias("_all"), F.min(kept(F.struct("_value", "_n"))).alias("_least"))
    deadline = F.col("_rise.clock") + F.lit(horizon_ms)
    fired = by_run.where(F.col("_rise").isNotNull() & (F.col("cleared_seq").isNull() | (F.col("_cleared") >= deadline)))
    before = F.when(F.col("_least._value") == F.col("_rise.from"), F.col("_least._n")).otherwise(0)
    return fired.select(*keys, F.col("_rise.seq").alias("armed_seq"), deadline.alias("deadline_ms"), F.col("_rise.from").alias("from_value"),
                        "peak_value", (F.col("_all") - before).alias("rows"), "cleared_seq")


def mark_fired_at_end(alerts: DataFrame, final_clock: Column | DataFrame,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Add ``fired_at_end``: no later row's clock reached the deadline, so only the end of input fired it.

    Clocks never fall, so that is "the last clock is below the deadline".
    ``final_clock`` is one value for a shared clock (a scalar column), or a
    table of ``keys`` and ``final_clock`` for per-key clocks.
    """
    if isinstance(final_clock, DataFrame):
        renamed = final_clock.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "final_clock")
        cond = [alerts[k].eqNullSafe(renamed[f"_f_{k}"]) for k in keys]
        joined = alerts.join(renamed, cond, "left")
        last = F.col("final_clock")
    else:
        joined, last = alerts, final_clock
    at_end = F.coalesce(last < F.col("deadline_ms"), F.lit(True))
    return joined.select(*alerts.columns, at_end.alias("fired_at_end"))
