"""User-supplied code: scalar functions, flat maps, per-key folds and keyed processors.

These are the slow path, for logic column expressions cannot state. Rows
travel to Python in Arrow batches (``pandas_udf``, ``mapInPandas``), never one
at a time. Per-key folds and processors see a key's rows in arrival order as a
stream of batches, so memory stays bounded by the batch size, not the key size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tidemark.session import ship_package

# --- scalar -----------------------------------------------------------------


def scalar_function(fn: Callable[..., pd.Series], return_type: DataType) -> Callable[..., Column]:
    """Wrap ``fn(series, ...) -> series`` as a vectorised column function.

    The result works as a mapping in ``select``, a predicate in ``filter``
    (``return_type='boolean'``) or a key function in ``groupBy``.
    """
    return F.pandas_udf(fn, return_type)


# --- flat map ---------------------------------------------------------------


def flat_map(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """Apply ``fn(row) -> rows`` to every row; each input row gives zero or more output rows.

    Runs per Arrow batch with ``mapInPandas``; ``fn`` sees rows as dicts.
    """
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in batch.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_schema)


def _schema(df: DataFrame, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


# --- per-key fold -----------------------------------------------------------


#: Groups of keys whose rows are packed together; a task reads one or more of them.
KEY_GROUPS = 1024


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows of a key group: the group, the run's place in the whole order, and its rows, compressed."""
    place = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        if not batch.num_rows:
            continue
        groups, rows = batch.column("_group").to_numpy(), batch.drop_columns("_group")
        starts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        runs = []
        for start, end in zip(starts, starts[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows.slice(start, end - start))
            runs.append((int(groups[start]), place, sink.getvalue().to_pybytes()))
            place += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), (pa.int32(), pa.int64(), pa.binary()))],
                                         ["group", "place", "rows"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def _sorted_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows of a key in one partition, one key after the other (null is a key), each in ``order``.

    A key may have a large part of all rows, too many for one task to sort. So rows
    are sorted in ranges of about equal size, which may cut a key, and packed; the
    task that reads the key only puts its packed runs in order. Without ``order``
    rows come as they were read.
    """
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int"))
    if not order:
        grouped, order = grouped.withColumn("_read", F.monotonically_increasing_id()), ["_read"]
    ranges = grouped.repartitionByRange("_group", *keys, *order).sortWithinPartitions("_group", *keys, *order)
    runs = ranges.drop("_read").mapInArrow(_packed, "group int, place bigint, rows binary")
    return runs.repartition("group").sortWithinPartitions("group", "place").mapInArrow(_unpacked, df.schema)


def _key_of(rec: dict[str, Any], keys: Sequence[str]) -> tuple:
    return tuple(None if _isnull(rec[k]) else rec[k] for k in keys)


def _isnull(v: Any) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def fold_per_key(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
                 combine: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]],
                 schema: str | StructType) -> DataFrame:
    """Left fold of each key's rows in arrival order, emitting the accumulator after every row.

    The accumulator starts as the key's first row; ``combine(acc, row)`` returns
    the next one. A fold is not associative in general, so a key's rows are
    folded in one task, streamed in sorted Arrow batches with the accumulator
    carried across batch boundaries; memory does not grow with the key.
    """
    order = [order] if isinstance(order, str) else list(order)
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key: tuple | None = None
        acc: dict[str, Any] | None = None
        for batch in batches:
            out = []
            for rec in batch.to_dict("records"):
                k = _key_of(rec, keys)
                if acc is None or k != current_key:
                    current_key, acc = k, dict(rec)
                else:
                    acc = combine(acc, rec)
                out.append({**{n: acc.get(n) for n in names}, **{o: rec[o] for o in order if o in names}})
            yield pd.DataFrame.from_records(out, columns=names)

    ship_package(df.sparkSession)
    return _sorted_by_key(df, keys, order).mapInPandas(run, out_schema)


def table_function_per_key(df: DataFrame, function: type, keys: Sequence[str], order: str | Sequence[str],
                           schema: str | StructType) -> DataFrame:
    """Run a caller's table function over each key's rows in order; it may return any number of rows.

    A new object of the class ``function`` reads one key: ``eval(rows)`` is called with
    Arrow batches of the key's rows, one after the other, and ``terminate()`` after the
    last one. Both give tuples of ``schema``. Memory doesn't grow with the key, but
    a key is read by one task, so ``eval`` should work on columns rather than
    row by row. Null keys are one key.
    """
    order = [order] if isinstance(order, str) else list(order)
    out_schema, keys = _schema(df, schema), list(keys)
    types = to_arrow_schema(out_schema)

    def table(rows: Iterable[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            out: list[tuple] = []
            codes = [batch.column(k).dictionary_encode("encode").indices.to_numpy() for k in keys]
            starts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in codes], axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                key = tuple(batch.column(k)[start].as_py() for k in keys)
                if reader is None or key != current:
                    out.extend(reader.terminate() if reader else ())
                    current, reader = key, function()
                out.extend(reader.eval(batch.slice(start, end - start)))
            yield table(out)
        if reader:
            yield table(reader.terminate())

    ship_package(df.sparkSession)
    return _sorted_by_key(df, keys, order).mapInArrow(run, out_schema)


# --- keyed processor --------------------------------------------------------


class KeyedProcessor:
    """Per-key processing in arrival order: override ``process``; state lives on ``self.state``.

    ``open`` is called when a new key starts, ``process`` for every row and
    returns output rows (dicts), and ``finish`` after the key's last row.
    """

    def open(self, key: tuple) -> None:
        self.state: dict[str, Any] = {}

    def process(self, key: tuple, row: dict[str, Any]) -> Iterable[dict[str, Any]]:
        return ()

    def finish(self, key: tuple) -> Iterable[dict[str, Any]]:
        return ()


def silent_processor() -> KeyedProcessor:
    """A processor that keeps no state and emits nothing."""
    return KeyedProcessor()


def keyed_process(df: DataFrame, keys: Sequence[str], make_processor: Callable[[], KeyedProcessor],
                  schema: str | StructType, order: str | Sequence[str] | None = None) -> DataFrame:
    """Run a fresh processor per key over the key's rows in ``order`` (every row passes through it)."""
    order = [] if order is None else ([order] if isinstance(order, str) else list(order))
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = make_processor()
        current: tuple | None = None
        started = False
        for batch in batches:
            out: list[dict[str, Any]] = []
            for rec in batch.to_dict("records"):
                k = _key_of(rec, keys)
                if not started or k != current:
                    if started:
                        out.extend(proc.finish(current))
                    current, started = k, True
                    proc.open(k)
                out.extend(proc.process(k, rec))
            yield pd.DataFrame.from_records(out, columns=names)
        if started:
            tail = list(proc.finish(current))
            if tail:
                yield pd.DataFrame.from_records(tail, columns=names)

    ship_package(df.sparkSession)
    return _sorted_by_key(df, keys, order).mapInPandas(run, out_schema)
