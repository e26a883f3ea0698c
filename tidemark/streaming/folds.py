"""A caller's fold over stored history and then over a live stream, as if they were one table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.user import fold_per_key
from tidemark.session import fresh_dir, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import run_to_end
from tidemark.streaming.keyed import keyed_rows
from tidemark.streaming.sources import replay

Record = dict[str, Any]
#: Rows of a key that are folded and handed on at once.
SLICE_ROWS = 10_000


class FoldProcessor(StatefulProcessor):
    """Keeps each key's accumulator, a record of ``schema``, and emits it after every row."""

    def __init__(self, combine: Callable[[Record, Record], Record], order: str, schema: str) -> None:
        self.combine, self.order, self.schema = combine, order, schema
        self.names = [column.split()[0] for column in schema.split(",")]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.so_far = handle.getValueState("so_far", self.schema)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = initialState[self.names].astype(object)
        self.so_far.update(tuple(rows.where(rows.notna(), None).iloc[0]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat([part[self.names] for part in rows], ignore_index=True)
        places = batch[self.order].to_numpy().argsort()
        so_far = dict(zip(self.names, self.so_far.get())) if self.so_far.exists() else None
        # Records take far more memory than columns, so only some rows are records at once.
        for at in range(0, len(places), SLICE_ROWS):
            part, told = batch.iloc[places[at:at + SLICE_ROWS]].astype(object), []
            for row in part.where(part.notna(), None).to_dict("records"):
                so_far = row if so_far is None else self.combine(so_far, row)
                told.append(so_far)
            yield pd.DataFrame(told, columns=self.names, dtype=object)
        self.so_far.update(tuple(so_far[name] for name in self.names))

    def close(self) -> None:
        pass


def run_fold_with_history(history: DataFrame, stream: DataFrame, keys: Sequence[str], order: str,
                          combine: Callable[[Record, Record], Record], schema: str, output_root: str,
                          checkpoint_path: str) -> DataFrame:
    """Fold each key's rows of ``history`` and then those of ``stream``; returns the accumulator after every row.

    Rows have the columns of ``schema``. A key's accumulator is its first row, and
    ``combine(accumulator, row)`` gives the next one. Where ``output_root`` has no
    folded history yet, it is written first: every row's result to ``history``, and
    each key's last one to ``state``, which the stream starts from. Afterwards
    Spark keeps the accumulators. The stream must hold later rows than the
    history, in order of ``order`` from batch to batch.
    """
    spark = history.sparkSession
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_root}/state/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        fold_per_key(history, keys, order, combine, schema).write.mode("overwrite").parquet(f"{output_root}/history")
        folded = spark.read.schema(schema).parquet(f"{output_root}/history")
        last = folded.groupBy(*keys).agg(F.max_by(F.struct(*folded.columns), order).alias("last"))
        last.select("last.*").write.mode("overwrite").parquet(f"{output_root}/state")
    state = spark.read.schema(schema).parquet(f"{output_root}/state")
    live = keyed_rows(stream, keys, FoldProcessor(combine, order, schema), schema, initial=state)
    run_to_end(live.writeStream.format("parquet").option("checkpointLocation", checkpoint_path), f"{output_root}/live")
    return spark.read.schema(schema).parquet(f"{output_root}/history", f"{output_root}/live")


SMOOTHED = "seq bigint, id string, temperature bigint, readings bigint, smoothed double"


def smooth(so_far: Record, reading: Record) -> Record:
    """Exponential smoothing that gives a new reading a tenth of the weight."""
    return {**reading, "readings": so_far["readings"] + 1,
            "smoothed": 0.9 * so_far["smoothed"] + 0.1 * reading["temperature"]}


def smoothing_rows(readings: DataFrame) -> DataFrame:
    """Readings with a temperature, each as the accumulator it would start."""
    return readings.where("temperature IS NOT NULL").dropDuplicates(["seq"]).select(
        "seq", "id", "temperature", F.lit(1).cast("bigint").alias("readings"), F.col("temperature").cast("double").alias("smoothed"))


def run_sensor_smoothing(spark: SparkSession, history_path: str, live_path: str, since: int, output_root: str, checkpoint_path: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Smooth temperatures by sensor: stored readings with ``seq`` below ``since``, then live ones from there on."""
    stored = spark.read.schema(schemas.SENSOR_READINGS).parquet(history_path).where(F.col("seq") < since)
    live = replay(spark, live_path, schemas.SENSOR_READINGS, files_per_trigger).where(F.col("seq") >= since)
    return run_fold_with_history(smoothing_rows(stored), smoothing_rows(live), ["id"], "seq", smooth, SMOOTHED,
                                 output_root, checkpoint_path)


def sensor_smoothing_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower half of the stored readings is history, the rest is replayed as a stream."""
    base, readings = fresh_dir(spark, "sensor-smoothing"), table_path(data_dir, "sensor_readings")
    middle = spark.read.parquet(readings).agg(F.percentile_approx("seq", 0.5)).first()[0] or 0
    return run_sensor_smoothing(spark, readings, readings, middle, f"{base}/output", f"{base}/checkpoint")


SENSOR_SMOOTHING_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE temperature IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS readings FROM d),
s AS (SELECT seq, id, temperature, readings, CAST(temperature AS DOUBLE) AS smoothed FROM n WHERE readings = 1
      UNION ALL
      SELECT n.seq, n.id, n.temperature, n.readings, CAST(0.9 AS DOUBLE) * s.smoothed + CAST(0.1 AS DOUBLE) * n.temperature
      FROM s JOIN n ON n.id IS NOT DISTINCT FROM s.id AND n.readings = s.readings + 1)
SELECT * FROM s
"""
