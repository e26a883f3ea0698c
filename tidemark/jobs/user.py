"""User-function jobs: the slow path for logic that column expressions cannot state.

Each job runs user code through Arrow batches. Tests compare each one with
its built-in twin, which is what a user should reach for first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tidemark.operators.dedup import distinct_deliveries
from tidemark.operators.user import flat_map, fold_per_key, scalar_function, table_function_per_key
from tidemark.session import ship_package
from tidemark.sources import tables


def _normalise_word(words: pd.Series) -> pd.Series:
    # User mapping: trim edge spaces and lower-case, keeping nulls.
    return words.map(lambda w: None if w is None else w.strip(" ").lower())


def _positive(freq: pd.Series) -> pd.Series:
    # User predicate.
    return freq > 0


normalise_word = scalar_function(_normalise_word, StringType())
positive = scalar_function(_positive, BooleanType())


def user_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code as mapping, predicate and key function over word records.

    Maps each word to a normalised key, keeps records with a positive
    frequency, and totals frequency per normalised key.
    """
    ship_package(spark)
    records = tables.word_records(spark, data_dir)
    kept = records.filter(positive("frequency"))
    return kept.groupBy(normalise_word("word").alias("word_key")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("frequency").cast("bigint")).alias("frequency_total"))


def _sentence_tokens(row: dict[str, Any]):
    # User flat map: one output row per space-separated token, numbered from 1.
    line = row["line"]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces.pop()
    if pieces == [""] and line != "":
        pieces = []
    for i, tok in enumerate(pieces, start=1):
        yield (row["seq"], i, tok)


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code turning every text line into its numbered space-separated tokens."""
    lines = tables.text_lines(spark, data_dir)
    return flat_map(lines, _sentence_tokens, "seq bigint, pos int, token string")


def _running_sum(acc: dict[str, Any], row: dict[str, Any]) -> dict[str, Any]:
    # User combine: keep the first record's fields and add up frequency.
    return {**acc, "frequency": int(acc["frequency"]) + int(row["frequency"])}


def user_fold_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user fold per count value in arrival order: the first record with a running frequency sum."""
    records = tables.word_records(spark, data_dir).withColumn("frequency", F.col("frequency").cast("bigint"))
    return fold_per_key(records, ["count"], "seq", _running_sum,
                        "seq bigint, count int, word string, frequency bigint")


class StuckSpans:
    """User table function: runs of at least ``LEAST`` equal temperatures among one sensor's readings."""

    LEAST = 5

    def __init__(self) -> None:
        self.span: tuple | None = None

    def eval(self, rows: pa.RecordBatch) -> Iterator[tuple]:
        temperature, seq = (rows.column(c).to_numpy() for c in ("temperature", "seq"))
        starts = np.flatnonzero(np.append(True, temperature[1:] != temperature[:-1]))
        ends = np.append(starts[1:], len(seq))
        # Short spans are over unless they touch an edge of the batch.
        kept = np.flatnonzero(ends - starts >= self.LEAST).tolist()
        for at in sorted({0, *kept, len(starts) - 1}):
            start, end = int(starts[at]), int(ends[at])
            times = pc.min_max(rows.column("event_time").slice(start, end - start)).as_py()
            span = (rows.column("id")[start].as_py(), int(seq[start]), int(seq[end - 1]), int(temperature[start]), end - start,
                    times["min"], times["max"])
            if at == 0 and self.span and self.span[3] == span[3]:
                self.span = self._joined(self.span, span)
            else:
                yield from self.terminate()
                self.span = span

    @staticmethod
    def _joined(a: tuple, b: tuple) -> tuple:
        times = [t for t in (*a[5:], *b[5:]) if t is not None]
        return (*a[:2], b[2], a[3], a[4] + b[4], min(times, default=None), max(times, default=None))

    def terminate(self) -> Iterator[tuple]:
        if self.span and self.span[4] >= self.LEAST:
            yield self.span


def sensor_stuck_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that report the same temperature five times or more in a row, with the span's bounds."""
    readings = distinct_deliveries(tables.sensor_readings(spark, data_dir)).where("temperature IS NOT NULL")
    return table_function_per_key(readings, StuckSpans, ["id"], "seq", (
        "id string, first_seq bigint, last_seq bigint, temperature bigint, readings bigint, start_ms bigint, end_ms bigint"))


SENSOR_STUCK_SPANS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings WHERE temperature IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq)
                - row_number() OVER (PARTITION BY id, temperature ORDER BY seq) AS span FROM d)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, temperature, count(*) AS readings,
       min(event_time) AS start_ms, max(event_time) AS end_ms
FROM n GROUP BY id, temperature, span HAVING count(*) >= 5
"""
