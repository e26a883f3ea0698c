"""Running (prefix) aggregates in arrival order, split so no key lands in one task.

``Window.partitionBy(key).orderBy(seq)`` is the right plan for a key that one
task can hold, and fails for one that holds a third of the data; an unkeyed
``Window.orderBy(seq)`` always puts the whole table in one task. So rows are
looked at once (``arrival_layout``): how many there are, and which keys are too
frequent for one task. Keys that aren't take the plain window. The rows of
frequent keys, or all rows where there is no key, are cut into buckets along
the arrival axis at quantiles of ``seq``, so buckets hold about the same number
of rows however unevenly ``seq`` is spread:

1. each ``(key, bucket)`` is reduced to one partial row (sum, min or max),
   combined map-side, so only partials cross the network;
2. a window over those partials, at most ``MAX_BUCKETS`` for a key, gives every
   bucket the aggregate of all earlier buckets of its key;
3. rows are hash-partitioned by bucket, and each ``(key, bucket)`` gets its
   carried value as a leading row (a union, which keeps the partitioning);
4. a window inside each ``(key, bucket)`` finishes the prefix.

Either way one exchange moves each full row once. Every aggregate used here
merges associatively: sums add, and min/max (also of ranking structs) take
extremes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Rows that one task puts in order: a more frequent key is split into buckets of about this size.
DEFAULT_ROWS_PER_BUCKET = 1 << 16
#: Buckets of one layout at most, so a key has no more carried partials; beyond that, buckets grow.
MAX_BUCKETS = 10_000
#: Keys looked at when counting frequent ones; a key with more than about a 2,000th of all rows is always found.
TRACKED_KEYS = 10_000

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}

KEY = "_pkey"
BUCKET = "_pbucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` over the key's rows so far.

    ``exclusive`` ends the frame just before the current row (the row's own value
    does not count), as event-time watermarks need.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def running_sum(name: str, expr: Column, exclusive: bool = False) -> Running:
    return Running(name, "sum", expr, exclusive)


def running_count(name: str, expr: Column | None = None, exclusive: bool = False) -> Running:
    """Number of rows so far, or of rows where ``expr`` is not null."""
    one = F.lit(1) if expr is None else F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return Running(name, "sum", one.cast("bigint"), exclusive)


def running_max(name: str, expr: Column, exclusive: bool = False) -> Running:
    return Running(name, "max", expr, exclusive)


def running_min(name: str, expr: Column, exclusive: bool = False) -> Running:
    return Running(name, "min", expr, exclusive)


@dataclass(frozen=True)
class Layout:
    """Where the arrival axis is cut, and the hashes of the keys that are cut there."""

    edges: list[float] = field(default_factory=list)
    frequent: list[int] = field(default_factory=list)


def arrival_layout(df: DataFrame, keys: Sequence[str], order: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Layout:
    """Find the keys with more than ``rows_per_bucket`` rows, and quantiles of ``order`` to cut them at.

    One aggregate of a bounded size counts rows and frequent keys; a second one
    takes the quantiles, only where something has to be cut.
    """
    counts = [F.count(F.lit(1)).alias("n")]
    if keys:
        top = F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(TRACKED_KEYS // 2), F.lit(TRACKED_KEYS))
        counts.append(top.alias("top"))
    found = df.agg(*counts).first()
    if found["n"] <= rows_per_bucket:
        return Layout()
    frequent = [t["item"] for t in found["top"] or [] if t["count"] > rows_per_bucket] if keys else []
    if keys and not frequent:
        return Layout()
    buckets = min(-(-found["n"] // rows_per_bucket), MAX_BUCKETS)
    cuts = ", ".join(f"{i / buckets:.9f}D" for i in range(1, buckets))
    edges = df.agg(F.expr(f"percentile_approx(`{order}`, array({cuts}), {max(10_000, 4 * buckets)})")).first()[0]
    return Layout(sorted({float(e) for e in edges or []}), frequent)


def _bucketed(df: DataFrame, order: str, layout: Layout) -> DataFrame:
    """Add the arrival bucket of each row; rows without an ``order`` value share one, before all others."""
    if not layout.edges:
        return df.withColumn(BUCKET, F.lit(0))
    place = Bucketizer(splits=[float("-inf"), *layout.edges, float("inf")], inputCol="_place", outputCol=BUCKET)
    placed = place.transform(df.withColumn("_place", F.col(order).cast("double"))).drop("_place")
    return placed.withColumn(BUCKET, F.col(BUCKET).cast("int"))


def _by_frequency(df: DataFrame, keys: Sequence[str], order: str, layout: Layout | None, rows_per_bucket: int,
                  whole, split) -> DataFrame:
    """``whole(rows)`` for keys that fit a task and ``split(rows with their bucket)`` for the others, together."""
    if layout is None:
        layout = arrival_layout(df, keys, order, rows_per_bucket)
    if not keys:
        return split(_bucketed(df, order, layout))
    if not layout.frequent:
        return whole(df)
    often = F.xxhash64(*keys).isin(layout.frequent)
    return whole(df.where(~often)).unionByName(split(_bucketed(df.where(often), order, layout)))


def _frame(window: WindowSpec, exclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)


def _first_copies(rows: DataFrame, upto: WindowSpec, place: Column) -> DataFrame:
    """Rows whose ``place`` isn't that of the row before: copies are neighbours in the order that the aggregates need anyway."""
    return rows.withColumn("_before", F.lag(place).over(upto)).where(~F.col("_before").eqNullSafe(place)).drop("_before")


def with_running(df: DataFrame, keys: Sequence[str], order: str | Sequence[str], aggs: Sequence[Running],
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, distinct_order: bool = False,
                 layout: Layout | None = None) -> DataFrame:
    """Add one column per ``Running`` aggregate, computed per key in ``order``.

    ``keys`` may be empty for a prefix over the whole table. Null keys form one
    group. ``order`` may list several columns (say payroll id, then position):
    rows sort by all of them, nulls first, and the first, which must be numeric,
    gives the buckets. It must be unique per row unless ``distinct_order`` is set, in
    which case rows repeating an ``order`` value must be whole copies and are
    kept once (copies are neighbours in ``order``, so this costs no extra exchange or sort).
    ``layout`` is what ``arrival_layout`` found for these rows, or for rows that
    contain them; without it, it is found here.
    """
    keys, cols = list(keys), df.columns
    orders = [order] if isinstance(order, str) else list(order)

    def whole(rows: DataFrame) -> DataFrame:
        upto = Window.partitionBy(*keys).orderBy(*orders)
        rows = _first_copies(rows, upto, F.struct(*orders)) if distinct_order else rows
        return rows.select(*cols, *[_AGG[a.kind](a.expr).over(_frame(upto, a.exclusive)).alias(a.name) for a in aggs])

    def split(rows: DataFrame) -> DataFrame:
        # A struct is never null itself, so it is a safe grouping and partition key even for null keys.
        rows = rows.withColumn(KEY, F.struct(*keys) if keys else F.lit(0))
        group = [KEY, BUCKET]
        values = [a.expr.alias(f"_v{i}") for i, a in enumerate(aggs)]
        narrow = rows.select(*group, *orders, *values)
        if distinct_order and any(a.kind == "sum" for a in aggs):  # copies don't change an extreme
            narrow = narrow.distinct()
        partial = narrow.groupBy(*group).agg(*[_AGG[a.kind](f"_v{i}").alias(f"_p{i}") for i, a in enumerate(aggs)])
        earlier = _frame(Window.partitionBy(KEY).orderBy(BUCKET), exclusive=True)
        carried = partial.select(*group, *[
            _AGG[a.kind](f"_p{i}").over(earlier).alias(f"_v{i}") for i, a in enumerate(aggs)])

        main = rows.repartition(BUCKET)
        lead = carried.repartition(BUCKET).select(
            *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols], *group,
            *[f"_v{i}" for i in range(len(aggs))], F.lit(0).alias("_kind"))
        both = main.select(*cols, *group, *values, F.lit(1).alias("_kind")).unionByName(lead)
        upto = Window.partitionBy(*group).orderBy("_kind", *orders)
        both = _first_copies(both, upto, F.struct("_kind", *orders)) if distinct_order else both
        ran = [_AGG[a.kind](f"_v{i}").over(_frame(upto, a.exclusive)).alias(a.name) for i, a in enumerate(aggs)]
        return both.select(*cols, *ran, "_kind").where("_kind = 1").drop("_kind")

    return _by_frequency(df, keys, orders[0], layout, rows_per_bucket, whole, split)


def with_previous_and_drops(df: DataFrame, keys: Sequence[str], order: str, value: str,
                            prev_out: str = "previous", drops_out: str = "drops_before",
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, layout: Layout | None = None) -> DataFrame:
    """Per key in ``order``: the previous ``value`` and how many strict drops came before the row.

    A drop is a row whose value is below its predecessor's. The count depends on
    the previous value, so for a frequent key two chained prefixes would read
    their input twice over; here one pass does both. Per ``(key, bucket)`` the
    rows give the first and last value and the drops inside the bucket; over
    those partials a lag gives each bucket the last value before it, which
    settles whether the bucket's first row is a drop, and a running sum gives
    the drops before the bucket. ``value`` must not be null.
    """
    keys, cols = list(keys), df.columns

    def is_drop(previous: str) -> Column:
        return F.coalesce((F.col(value) < F.col(previous)).cast("bigint"), F.lit(0))

    def whole(rows: DataFrame) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy(order)
        before = F.sum(is_drop(prev_out)).over(_frame(ordered, exclusive=True))
        return (rows.select(*cols, F.lag(value).over(ordered).alias(prev_out))
                .select(*cols, prev_out, F.coalesce(before, F.lit(0)).alias(drops_out)))

    def split(rows: DataFrame) -> DataFrame:
        group = [KEY, BUCKET]
        main = rows.withColumn(KEY, F.struct(*keys) if keys else F.lit(0)).repartition(BUCKET)
        inside = Window.partitionBy(*group).orderBy(order)
        lagged = main.select(*group, order, F.col(value).alias("_x"), F.lag(value).over(inside).alias("_lag"))
        partial = lagged.groupBy(*group).agg(
            F.min(F.struct(order, "_x")).alias("_first"), F.max(F.struct(order, "_x")).alias("_last"),
            F.coalesce(F.sum((F.col("_x") < F.col("_lag")).cast("bigint")), F.lit(0)).alias("_d"))
        buckets = Window.partitionBy(KEY).orderBy(BUCKET)
        partial = partial.select(*group, "_first", "_d", F.lag("_last").over(buckets).alias("_before"))
        boundary = F.coalesce((F.col("_first._x") < F.col("_before._x")).cast("bigint"), F.lit(0))
        carried = partial.select(*group, F.col("_before._x").alias("_lastv"),
                                 F.sum(F.col("_d") + boundary).over(_frame(buckets, exclusive=True)).alias("_c"))
        lead = carried.repartition(BUCKET).select(
            *[(F.col("_lastv") if c == value else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in cols],
            *group, "_c", F.lit(0).alias("_kind"))
        both = main.select(*cols, *group, F.lit(None).cast("bigint").alias("_c"), F.lit(1).alias("_kind")).unionByName(lead)
        ordered = Window.partitionBy(*group).orderBy("_kind", order)
        both = both.select("*", F.lag(value).over(ordered).alias(prev_out))
        before = F.sum(F.coalesce("_c", is_drop(prev_out))).over(_frame(ordered, exclusive=True))
        return (both.select(*cols, prev_out, F.coalesce(before, F.lit(0)).alias(drops_out), "_kind")
                .where("_kind = 1").drop("_kind"))

    return _by_frequency(df, keys, order, layout, rows_per_bucket, whole, split)
