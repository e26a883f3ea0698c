"""Streaming rising-temperature alerts.

``run_sensor_alerts`` gives exactly the batch result of the alert rule on a
stream: per-row watermarks (largest earlier event time of any sensor, less
1 s) and per-sensor runs between strict drops. Each micro-batch runs the batch
operators seeded by carried state: the largest event time so far, and per
sensor the last temperature and the open run's alert (armed seq, deadline,
already fired). Armed alerts are also kept by the hour of their deadline, so
only sensors with new readings or a deadline that has passed enter a batch. An alert is emitted by the batch in which its fate is known;
those still pending when the input ends are emitted by ``finish_sensor_alerts``
as fired at end of input.

``user_keyed_process`` shows the same idea as a user-supplied per-key
processor with event-time timers: each sensor's own event times decide, and a
timer per armed alert covers sensors that fall silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.sensors import ALERT_HORIZON_MS, WATERMARK_DELAY_MS
from tidemark.operators import event_time as et
from tidemark.plans import prefix
from tidemark.session import fresh_dir, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import fresh_rows, run_ordered, save_seen
from tidemark.streaming.keyed import BATCH_BYTES, run_keyed_process
from tidemark.streaming.processors import ALERT_ROW, RisingTemperatureProcessor
from tidemark.streaming.sources import replay
from tidemark.streaming.store import BatchStore, KeyedState

IDS_SCHEMA = ("id string, last_seq bigint, last_temp bigint, armed_seq bigint, deadline_ms bigint, "
              "fired boolean")
ALERT_SCHEMA = "id string, armed_seq bigint, deadline_ms bigint, fired_at_end boolean"
PENDING_SCHEMA = "id string, armed_seq bigint, deadline_ms bigint"
HOUR_MS = 3_600_000
READINGS_SCHEMA = ("seq bigint, id string, temperature bigint, event_time bigint, watermark_ms bigint, "
                   "is_late boolean")


def sensor_states(store: BatchStore) -> tuple[KeyedState, KeyedState]:
    """Every sensor's carried row, and the armed alerts by the hour of their deadline."""
    return (KeyedState(store, "ids", IDS_SCHEMA, ["id"]),
            KeyedState(store, "pending", PENDING_SCHEMA, ["id"], F.floor(F.col("deadline_ms") / HOUR_MS)))


def alert_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Process one micro-batch of readings: side output, alerts decided now, carried state.

    Each sensor seen before that has new readings, or an alert whose deadline
    the watermark has passed, enters the batch as one leading row (its last
    reading, flagged as carried). So "the previous temperature" and the open
    run continue across the boundary through the same prefixes the batch rule
    uses, and alerts of silent sensors are decided too.
    """
    sensors, pending = sensor_states(store)
    rows, last_seq = fresh_rows(store, batch, batch_id)
    kept = rows.filter(F.col("temperature").isNotNull() & F.col("event_time").isNotNull()) \
        .select("seq", "id", "temperature", "event_time")
    clock = store.previous("clock", batch_id, "max_event_time bigint").agg(F.max("max_event_time")).first()[0]
    carried_wm = F.lit(None if clock is None else clock - WATERMARK_DELAY_MS).cast("bigint")

    marked = et.with_watermark(kept, "seq", "event_time", WATERMARK_DELAY_MS, out="_in_batch", distinct_order=True)
    marked = marked.select("seq", "id", "temperature", "event_time",
                           F.greatest(F.col("_in_batch"), carried_wm).alias("watermark_ms"))
    marked.persist()
    store.emit("readings", batch_id, marked.select("*", et.late_flag("event_time", "watermark_ms").alias("is_late")))
    # Watermarks never fall, so the largest is the one the batch's last reading met.
    reached = marked.agg(F.max("watermark_ms")).first()[0]
    last_wm, passed = F.lit(reached).cast("bigint"), -1 if reached is None else reached

    due = lambda hour: int(hour) <= passed // HOUR_MS
    none = store.spark.createDataFrame([], PENDING_SCHEMA)
    waiting = pending.of(none, batch_id, also=due)
    involved = marked.select("id").union(waiting.where(F.col("deadline_ms") <= passed).select("id")).distinct()
    involved.persist()
    carried_ids = sensors.of(involved, batch_id)
    same = carried_ids["id"].eqNullSafe(involved["id"])
    ids, others = carried_ids.join(involved, same, "left_semi"), carried_ids.join(involved, same, "left_anti")
    lead = ids.select(F.col("last_seq").alias("seq"), "id", F.col("last_temp").alias("temperature"),
                      F.lit(None).cast("bigint").alias("watermark_ms"), F.lit(True).alias("_carried"))
    both = marked.select("seq", "id", "temperature", "watermark_ms", F.lit(False).alias("_carried")) \
        .unionByName(lead)
    runs = prefix.with_previous_and_drops(both, ["id"], "seq", "temperature", prev_out="_prev", drops_out="_run")
    prev = F.col("_prev")
    runs = runs.withColumn("_is_drop", F.coalesce((F.col("temperature") < prev).cast("bigint"), F.lit(0)))
    runs = runs.withColumn("_is_rise", F.coalesce(F.col("temperature") > prev, F.lit(False)))
    per_run = runs.groupBy("id", F.coalesce(F.col("_run"), F.lit(0)).alias("_run")).agg(
        F.min(F.when(F.col("_is_rise"), F.col("seq"))).alias("_rise_seq"),
        F.min(F.when(F.col("_is_rise"), F.col("watermark_ms"))).alias("_rise_wm"),
        F.min(F.when(F.col("_is_drop") == 1, F.col("watermark_ms"))).alias("_close_wm"),
        F.max(F.when(F.col("_is_drop") == 1, F.lit(True))).alias("_closed"),
        F.max(F.struct("seq", "temperature")).alias("_last"))
    carried = ids.select(F.col("id").alias("_c_id"), F.col("armed_seq").alias("_c_seq"),
                         F.col("deadline_ms").alias("_c_deadline"), F.col("fired").alias("_c_fired"))
    per_run = per_run.join(carried, per_run["id"].eqNullSafe(carried["_c_id"]), "left").drop("_c_id")
    continues = (F.col("_run") == 0) & F.col("_c_seq").isNotNull()
    closed = F.coalesce(F.col("_closed"), F.lit(False))
    decided = per_run.select(
        "id", "_run", "_last", closed.alias("_closed"),
        F.when(continues, F.col("_c_seq")).otherwise(F.col("_rise_seq")).alias("armed_seq"),
        F.when(continues, F.col("_c_deadline")).otherwise(F.col("_rise_wm") + ALERT_HORIZON_MS).alias("deadline_ms"),
        F.when(continues, F.col("_c_fired")).otherwise(F.lit(False)).alias("_already"),
        "_close_wm")
    fires = F.coalesce(F.when(F.col("_closed"), F.col("_close_wm") >= F.col("deadline_ms"))
                        .otherwise(last_wm >= F.col("deadline_ms")), F.lit(False))
    decided = decided.withColumn("_fires", F.col("armed_seq").isNotNull() & fires)
    decided.persist()
    store.emit("alerts", batch_id, decided.filter(F.col("_fires") & ~F.col("_already")).select(
        "id", "armed_seq", "deadline_ms", F.lit(False).alias("fired_at_end")))

    # New state per sensor: its last reading, and the alert of its last run unless a drop closed it.
    final = decided.groupBy("id").agg(
        F.max("_last").alias("_last"),
        F.max(F.struct("_run", "_closed", "armed_seq", "deadline_ms", "_already", "_fires")).alias("_top"))
    open_run = ~F.col("_top._closed")
    new_state = final.select(
        "id", F.col("_last.seq").alias("last_seq"), F.col("_last.temperature").alias("last_temp"),
        F.when(open_run, F.col("_top.armed_seq")).alias("armed_seq"),
        F.when(open_run, F.col("_top.deadline_ms")).alias("deadline_ms"),
        F.when(open_run, F.col("_top._already") | F.col("_top._fires")).alias("fired"))
    new_state.persist()
    sensors.save(batch_id, new_state.unionByName(others))
    armed = new_state.where("armed_seq IS NOT NULL AND NOT fired").select("id", "armed_seq", "deadline_ms")
    queued = pending.of(armed, batch_id, also=due).where(F.col("deadline_ms") > passed)
    pending.save(batch_id, queued.union(armed).distinct())
    top = kept.agg(F.max("event_time").alias("m")).select(
        F.greatest(F.col("m"), F.lit(clock).cast("bigint")).alias("max_event_time"))
    store.save("clock", batch_id, top)
    save_seen(store, batch_id, rows, last_seq)
    for used in (decided, marked, involved, new_state):
        used.unpersist()


def finish_sensor_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """End of input: every alert still armed and not fired fires now (``fired_at_end``)."""
    store = BatchStore(spark, output_root)
    pending = sensor_states(store)[0].all().filter(F.col("armed_seq").isNotNull() & ~F.coalesce(F.col("fired"), F.lit(False)))
    store.emit("alerts_at_end", 0, pending.select("id", "armed_seq", "deadline_ms", F.lit(True).alias("fired_at_end")))
    return sensor_alert_results(spark, output_root)


def sensor_alert_results(spark: SparkSession, output_root: str) -> DataFrame:
    store = BatchStore(spark, output_root)
    return store.output("alerts", ALERT_SCHEMA).unionByName(store.output("alerts_at_end", ALERT_SCHEMA))


def run_sensor_alerts(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                      files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Watch readings (declared schema, event time from ``event_time``, 1 s out-of-orderness) for alerts.

    Every kept reading goes to the ``readings`` side output with its watermark
    and late flag. With ``finish`` the input is taken as complete when the
    stream has caught up, and pending alerts fire at end of input.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    stream = replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger)
    run_ordered(store, stream, checkpoint_path, lambda batch, batch_id: alert_batch(store, batch, batch_id), copies=True)
    if finish:
        return finish_sensor_alerts(spark, output_root)
    return sensor_alert_results(spark, output_root)


def sensor_alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sensor-alerts")
    return run_sensor_alerts(spark, table_path(data_dir, "sensor_readings"), f"{base}/output",
                             f"{base}/checkpoint")


def run_user_keyed_process(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Run the rising-temperature processor per sensor over the reading stream."""
    stream = replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger, BATCH_BYTES).filter(
        F.col("temperature").isNotNull() & F.col("event_time").isNotNull())
    run_keyed_process(stream, ["id"], RisingTemperatureProcessor(), ALERT_ROW, output_path, checkpoint_path, "event_time")
    return spark.read.schema(ALERT_ROW).parquet(output_path)


def user_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "user-keyed-process")
    return run_user_keyed_process(spark, table_path(data_dir, "sensor_readings"), f"{base}/output",
                                  f"{base}/checkpoint")
