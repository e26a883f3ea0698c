"""Alerts for sensors that fall silent while others still report.

A reading is new if it is later than all earlier ones of its sensor. A sensor is
silent once the watermark (the latest event time of any sensor, less a second)
has passed its last new reading by an hour. The watermark rises with every
reading, so batches can't decide it as a whole: within a batch, each new
reading knows how far the watermark had come just before it, which tells
whether the silence it ends had lasted long enough.

Two tables are carried. ``latest`` has each sensor's last new reading, of which a
batch touches only the sensors in it. ``waiting`` has the same readings by the
hour of their deadline, so a risen watermark finds those that are due without
looking at all sensors; readings that were followed by others are dropped when
their hour comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.sensors import WATERMARK_DELAY_MS
from tidemark.plans import prefix
from tidemark.session import fresh_dir, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import fresh_rows, run_ordered, save_seen
from tidemark.streaming.sources import replay
from tidemark.streaming.store import BatchStore, KeyedState

SILENCE_MS = 3_600_000
HOUR_MS = 3_600_000
LAST_READING = "id string, last_seq bigint, last_event_time bigint"


def new_readings(kept: DataFrame, clock: int | None) -> DataFrame:
    """Readings later than all earlier ones of their sensor in ``kept``: seq, id, event_time.

    ``reached`` is the watermark just before the reading, given the latest event time
    ``clock`` before ``kept``; ``before`` is the sensor's new reading before it.
    """
    reading = F.struct("event_time", (-F.col("seq")).alias("_order"))
    ran = prefix.with_running(kept, [], "seq", [prefix.running_max("_all", F.col("event_time"), exclusive=True)])
    # Looking for frequent sensors in ``ran`` would work out the first prefix again.
    ran = prefix.with_running(ran, ["id"], "seq", [prefix.running_max("_own", reading, exclusive=True)],
                              layout=prefix.arrival_layout(kept, ["id"], "seq"))
    reached = F.greatest("_all", F.lit(clock).cast("bigint")) - WATERMARK_DELAY_MS
    return ran.where("_own IS NULL OR event_time > _own.event_time").select(
        "seq", "id", "event_time", reached.alias("reached"),
        F.when(F.col("_own").isNotNull(), F.struct((-F.col("_own._order")).alias("last_seq"), F.col("_own.event_time").alias("last_event_time")))
        .alias("before"))


def _same_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on null-safe ids, keeping the left one."""
    right = right.withColumnRenamed("id", "_id")
    joined = left.join(right, F.col("id").eqNullSafe(F.col("_id")), how)
    return joined if how == "left_anti" else joined.drop("_id")


def run_sensor_silence(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                       silence_ms: int = SILENCE_MS, files_per_trigger: int | None = None) -> DataFrame:
    """Watch a stream of readings for silent sensors; returns all alerts so far.

    The ``alerts`` table gets a row as soon as a sensor is silent, and the
    ``resumed`` table one when it reports again. Repeated deliveries and
    readings without event time are ignored; readings that arrive behind their
    place go to the ``late`` table. Where batches are cut changes no row.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    latest = KeyedState(store, "latest", LAST_READING, ["id"])
    deadline = F.col("last_event_time") + silence_ms
    waiting = KeyedState(store, "waiting", LAST_READING, ["id"], F.floor(deadline / HOUR_MS))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, batch, batch_id)
        kept = rows.where("event_time IS NOT NULL").select("seq", "id", "event_time")
        clock = store.previous("clock", batch_id, "latest bigint").agg(F.max("latest")).first()[0]
        now = kept.agg(F.greatest(F.max("event_time"), F.lit(clock).cast("bigint"))).first()[0]
        if now is None:
            save_seen(store, batch_id, rows, last)
            return
        passed = now - WATERMARK_DELAY_MS

        # The first new reading of a sensor in this batch follows its carried one, if it is later than that.
        new = new_readings(kept, clock)
        new.persist()
        carried = latest.of(new, batch_id)
        carried.persist()
        follows = _same_id(new, carried, "left").where("last_event_time IS NULL OR event_time > last_event_time")
        # Within the batch, readings up to the carried one's time aren't new, so they can't be what was there before.
        in_batch = F.col("before").isNotNull() & F.coalesce(F.col("before.last_event_time") > F.col("last_event_time"), F.lit(True))
        ended = follows.select("seq", "id", "event_time", "reached", in_batch.alias("in_batch"), *[
            F.when(in_batch, F.col(f"before.{c}")).otherwise(F.col(c)).alias(c) for c in ("last_seq", "last_event_time")])
        ended.persist()
        silent = ended.where(F.col("reached") >= deadline)
        told = ~F.col("in_batch") & F.coalesce(F.lit(clock).cast("bigint") - WATERMARK_DELAY_MS >= deadline, F.lit(False))

        newest = ended.groupBy("id").agg(F.max(F.struct("event_time", "seq")).alias("n")).select(
            "id", F.col("n.seq").alias("last_seq"), F.col("n.event_time").alias("last_event_time"))
        newest.persist()
        latest.save(batch_id, newest.unionByName(_same_id(carried, newest.select("id"), "left_anti")))

        # Readings whose deadline has passed count if they are still their sensors' last.
        queued = waiting.of(newest, batch_id, also=lambda hour: int(hour) <= passed // HOUR_MS).unionByName(newest)
        queued.persist()
        due = queued.where(deadline <= passed)
        current = KeyedState(store, "latest", LAST_READING, ["id"]).of(due, batch_id + 1)
        still = due.join(current.select("last_seq"), "last_seq", "left_semi").select("id", "last_seq", "last_event_time")
        store.emit("alerts", batch_id, silent.where(~told).select("id", "last_seq", "last_event_time").unionByName(still))
        store.emit("resumed", batch_id, silent.select("last_seq", F.col("seq").alias("resumed_seq")))
        waiting.save(batch_id, queued.where(deadline > passed))
        store.save("clock", batch_id, spark.createDataFrame([(now,)], "latest bigint"))
        save_seen(store, batch_id, rows, last)
        for used in (new, carried, ended, newest, queued):
            used.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.SENSOR_READINGS, files_per_trigger), checkpoint_path, process)
    return sensor_silences(spark, output_root)


def sensor_silences(spark: SparkSession, output_root: str) -> DataFrame:
    """All alerts in ``output_root``, with the reading that ended each silence, if one has."""
    store = BatchStore(spark, output_root)
    resumed = store.output("resumed", "last_seq bigint, resumed_seq bigint")
    return store.output("alerts", LAST_READING).join(resumed, "last_seq", "left").select(
        "id", "last_seq", "last_event_time", "resumed_seq")


def sensor_silence_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "sensor-silence")
    return run_sensor_silence(spark, table_path(data_dir, "sensor_readings"), f"{base}/output", f"{base}/checkpoint")


SENSOR_SILENCE_SQL = """
WITH d AS (SELECT DISTINCT seq, id, event_time FROM sensor_readings WHERE event_time IS NOT NULL),
w AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS reached,
             max(event_time) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own
      FROM d),
n AS (SELECT *, lead(seq) OVER k AS resumed_seq, lead(reached) OVER k AS reached_next
      FROM w WHERE own IS NULL OR event_time > own WINDOW k AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS last_seq, event_time AS last_event_time, resumed_seq FROM n
WHERE coalesce(reached_next, (SELECT max(event_time) - 1000 FROM d)) >= event_time + 3600000
"""
