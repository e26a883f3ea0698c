"""Hourly summaries of sensors, each published once event time has passed its hour.

A reading meets the watermark that earlier readings have set: the latest event
time among them, less a second. If that has reached the end of the reading's
hour, the hour is closed and the reading goes to a side table. So an hour can be
published, and leave the state, as soon as the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.sensors import WATERMARK_DELAY_MS
from tidemark.operators.event_time import with_watermark
from tidemark.session import fresh_dir, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import fresh_rows, run_ordered, save_seen
from tidemark.streaming.sources import replay
from tidemark.streaming.store import BatchStore, KeyedState

HOUR_MS = 3_600_000
EDGE = "struct<event_time:bigint,seq:bigint,temperature:bigint>"
OPEN_HOUR = f"id string, hour bigint, readings bigint, first {EDGE}, last {EDGE}, high bigint, low bigint"
SENSOR_HOUR = ("id string, hour_start timestamp, readings bigint, open_temperature bigint, max_temperature bigint, "
               "min_temperature bigint, close_temperature bigint")


def _published(hours: DataFrame) -> DataFrame:
    return hours.select("id", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "readings",
                        F.col("first.temperature").alias("open_temperature"), F.col("high").alias("max_temperature"),
                        F.col("low").alias("min_temperature"), F.col("last.temperature").alias("close_temperature"))


def run_sensor_hours(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                     files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Publish every sensor's hours from a stream of readings; returns all hours published so far.

    Only open hours are carried, stored by hour. Readings of closed hours go to
    the ``too_late`` table, and those that arrive behind their place to ``late``.
    With ``finish`` the input is complete once the stream has caught up, and
    hours still open are published then; otherwise a later run carries them on.
    Where batches are cut changes no row.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    opened = KeyedState(store, "open", OPEN_HOUR, ["id"], F.col("hour"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, batch, batch_id)
        kept = rows.where("event_time IS NOT NULL AND temperature IS NOT NULL").select("seq", "id", "temperature", "event_time")
        clock = store.previous("clock", batch_id, "latest bigint").agg(F.max("latest")).first()[0]
        met = with_watermark(kept, "seq", "event_time", WATERMARK_DELAY_MS, out="_in_batch", distinct_order=True).withColumn(
            "watermark_ms", F.greatest("_in_batch", F.lit(clock).cast("bigint") - WATERMARK_DELAY_MS)).drop("_in_batch")
        met = met.withColumn("hour", F.floor(F.col("event_time") / HOUR_MS))
        met.persist()
        too_late = F.coalesce(F.col("watermark_ms") >= (F.col("hour") + 1) * HOUR_MS, F.lit(False))
        store.emit("too_late", batch_id, met.where(too_late).drop("hour"))

        edge = F.struct("event_time", "seq", "temperature")
        new = met.where(~too_late).groupBy("id", "hour").agg(
            F.count("*").alias("readings"), F.min(edge).alias("first"), F.max(edge).alias("last"),
            F.max("temperature").alias("high"), F.min("temperature").alias("low"))
        now = met.agg(F.greatest(F.max("event_time"), F.lit(clock).cast("bigint"))).first()[0]
        closed = -1 if now is None else (now - WATERMARK_DELAY_MS) // HOUR_MS
        hours = opened.of(new, batch_id, also=lambda hour: int(hour) < closed).unionByName(new).groupBy("id", "hour").agg(
            F.sum("readings").alias("readings"), F.min("first").alias("first"), F.max("last").alias("last"),
            F.max("high").alias("high"), F.min("low").alias("low"))
        hours.persist()
        store.emit("hours", batch_id, _published(hours.where(F.col("hour") < closed)))
        opened.save(batch_id, hours.where(F.col("hour") >= closed))
        store.save("clock", batch_id, spark.createDataFrame([(now,)], "latest bigint"))
        save_seen(store, batch_id, rows, last)
        hours.unpersist()
        met.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger), checkpoint_path, process, copies=True)
    hours = store.output("hours", SENSOR_HOUR)
    return hours.unionByName(_published(opened.all())) if finish else hours


def sensor_hour_close_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sensor-hours")
    return run_sensor_hours(spark, table_path(data_dir, "sensor_readings"), f"{base}/output", f"{base}/checkpoint")


SENSOR_HOURS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE temperature IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT *, event_time // 3600000 AS hour,
             max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark FROM d)
SELECT id, make_timestamp(hour * 3600000000) AS hour_start, count(*) AS readings,
       min({'e': event_time, 's': seq, 't': temperature}).t AS open_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, max({'e': event_time, 's': seq, 't': temperature}).t AS close_temperature
FROM w WHERE watermark IS NULL OR watermark < (hour + 1) * 3600000 GROUP BY id, hour
"""
