"""Per-key processors supplied by the caller, run over a stream with state that Spark keeps."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from tidemark.session import fresh_dir, prepare_streaming, ship_package, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import run_to_end
from tidemark.streaming.processors import TREND_ROW, TrendProcessor
from tidemark.streaming.sources import replay
from tidemark.streaming.store import BatchStore


#: Stored bytes in a micro-batch for processors, which hold a key's rows of a batch, and are called once for each key in it.
BATCH_BYTES = 128 << 20


def keyed_rows(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, output: StructType | str,
               event_time: str | None = None, lateness: str = "25 hours", initial: DataFrame | None = None) -> DataFrame:
    """The stream of rows that ``processor`` makes for each key of ``stream``; see ``run_keyed_process``.

    ``initial`` has a row for each key that has state before the stream begins, which
    the processor gets in ``handleInitialState``.
    """
    spark = stream.sparkSession
    prepare_streaming(spark)
    ship_package(spark)
    # The stateful runner may not see shipped files, so the processor's code travels by value.
    for kind in type(processor).__mro__:
        if kind.__module__.split(".")[0] not in ("abc", "builtins", "pyspark", "__main__"):
            cloudpickle.register_pickle_by_value(sys.modules[kind.__module__])
    if event_time:
        stream = stream.withColumn("_event_ts", F.timestamp_millis(event_time)).withWatermark("_event_ts", lateness)
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode="Append",
        timeMode="EventTime" if event_time else "None", initialState=None if initial is None else initial.groupBy(*keys))


def run_keyed_process(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, output: StructType | str,
                      output_path: str, checkpoint_path: str, event_time: str | None = None,
                      lateness: str = "25 hours") -> None:
    """Run ``processor`` for each key of ``stream`` and append its rows, of schema ``output``, to a Parquet table.

    ``event_time`` names a column of epoch milliseconds; with it the processor
    can set event-time timers, which expire once the watermark (the largest
    event time less ``lateness``) passes them. Without it there are no timers.
    Each key's rows of a micro-batch reach the processor in one task, so limit
    the files a batch takes where one key is very frequent.
    """
    rows = keyed_rows(stream, keys, processor, output, event_time, lateness)
    run_to_end(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_path), output_path)


def run_sensor_trend(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Each reading's trend with its sensor's average and hottest reading so far; null temperatures are ignored.

    Repeated deliveries are told by the ``seq`` numbers really seen. A reading
    that arrives behind its sensor's latest without having been delivered
    before has missed its place; such readings go to the ``late`` table.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    stream = replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger, BATCH_BYTES).where("temperature IS NOT NULL")
    rows = keyed_rows(stream.dropDuplicates(["id", "seq"]), ["id"], TrendProcessor(), f"{TREND_ROW}, late boolean")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.save("trend_rows", batch_id, batch)  # runs the processor once for both uses below
        batch = store.previous("trend_rows", batch_id + 1, batch.schema)
        store.emit("trend", batch_id, batch.where("NOT late").drop("late"))
        store.emit("late", batch_id, batch.where("late").select("seq", "id", "temperature"))

    run_to_end(rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write))
    return store.output("trend", TREND_ROW)


def sensor_trend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sensor-trend")
    return run_sensor_trend(spark, table_path(data_dir, "sensor_readings"), f"{base}/output", f"{base}/checkpoint")


SENSOR_TREND_STREAM_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE temperature IS NOT NULL),
r AS (SELECT *, lag(temperature) OVER w AS previous_temperature, count(*) OVER w AS readings,
             sum(temperature) OVER w AS total, max({'t': temperature, 's': -seq}) OVER w AS best
      FROM d WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, temperature, previous_temperature,
       CASE WHEN previous_temperature IS NULL THEN 'first' WHEN temperature > previous_temperature THEN 'rise'
            WHEN temperature < previous_temperature THEN 'drop' ELSE 'equal' END AS trend,
       readings, CAST(sign(total) * (abs(total) // readings) AS BIGINT) AS avg_temperature,
       -best.s AS best_seq, best.t AS best_temperature
FROM r
"""
