"""Sensor-reading jobs: loading, de-duplication, watermarks, trends, windows and alerts.

Deliveries sharing a ``seq`` are copies and count once. Ids are compared
exactly as written and a null id is one sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import best_key
from tidemark.functions.render import alert_reading_line
from tidemark.operators import event_time as et
from tidemark.operators import rolling, windows
from tidemark.operators.dedup import distinct_deliveries, first_arrivals
from tidemark.plans import prefix
from tidemark.sources import sinks, tables

WATERMARK_DELAY_MS = 1000   # out-of-orderness allowed before a reading is late
ALERT_HORIZON_MS = 10_000   # a rise must not drop again within this much watermark time
COUNT_WINDOW = 5            # readings per count window


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sensor_readings(spark, data_dir)


# --- loading and quarantine -------------------------------------------------

def split_valid_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) distinct deliveries; valid ones carry ``event_ts`` as a UTC timestamp.

    A delivery is valid when id, temperature and event_time are all present;
    otherwise its reason is the first missing column in that order.
    """
    distinct = distinct_deliveries(readings)
    reason = (F.when(F.col("id").isNull(), F.lit("id"))
               .when(F.col("temperature").isNull(), F.lit("temperature"))
               .when(F.col("event_time").isNull(), F.lit("event_time")))
    staged = distinct.withColumn("reason", reason)
    valid = staged.filter(F.col("reason").isNull()).select(
        "seq", "id", "temperature", "event_time",
        F.timestamp_millis("event_time").alias("event_ts"))
    quarantined = staged.filter(F.col("reason").isNotNull()).select(
        "seq", "id", "temperature", "event_time", "reason")
    return valid, quarantined


def run_sensor_readings_load(spark: SparkSession, input_path: str, output_path: str,
                             quarantine_path: str) -> DataFrame:
    """Load readings with the declared schema (failing on a mismatch), write valid and quarantined rows."""
    readings = tables.read_table(spark, input_path, tables.schemas.SENSOR_READINGS, strict=True)
    valid, quarantined = split_valid_readings(readings)
    sinks.write_table(quarantined, quarantine_path)
    sinks.write_table(valid, output_path)
    return spark.read.parquet(output_path)


def sensor_readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings: one row per valid delivery, with ``event_ts``."""
    valid, quarantined = split_valid_readings(_readings(spark, data_dir))
    sinks.written_table(quarantined, "readings-quarantine")
    return sinks.written_table(valid, "readings")


SENSOR_READINGS_LOAD_SQL = """
SELECT DISTINCT seq, id, temperature, event_time,
       make_timestamp(event_time * 1000) AS event_ts
FROM sensor_readings
WHERE id IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL
"""


def sensor_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading (id, temperature, event_time) once, at its earliest arrival."""
    once = first_arrivals(_readings(spark, data_dir), ["id", "temperature", "event_time"])
    return sinks.written_table(once, "distinct-readings")


SENSOR_READINGS_DEDUP_SQL = """
SELECT min(seq) AS seq, id, temperature, event_time
FROM sensor_readings GROUP BY id, temperature, event_time
"""


def run_sensor_readings_dedup(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    readings = tables.read_table(spark, input_path, tables.schemas.SENSOR_READINGS)
    sinks.write_table(first_arrivals(readings, ["id", "temperature", "event_time"]), output_path)
    return spark.read.parquet(output_path)


# --- watermarks and lateness ------------------------------------------------

def readings_with_watermark(readings: DataFrame, **plan) -> DataFrame:
    """Distinct deliveries with ``watermark_ms``: largest earlier event time of any sensor, less 1 s."""
    return et.with_watermark(readings, "seq", "event_time", WATERMARK_DELAY_MS,
                             distinct_order=True, **plan)


def sensor_watermark_trace(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    marked = readings_with_watermark(_readings(spark, data_dir), **plan)
    return marked.select("seq", "id", "event_time", "watermark_ms")


_WATERMARK_CTE = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings),
w AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 1000 AS watermark_ms FROM d)
"""

SENSOR_WATERMARK_TRACE_SQL = _WATERMARK_CTE + "SELECT seq, id, event_time, watermark_ms FROM w"


def sensor_late_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = readings_with_watermark(_readings(spark, data_dir))
    return marked.select("seq", "id", "temperature", "event_time", "watermark_ms",
                         et.late_flag("event_time", "watermark_ms").alias("is_late"))


SENSOR_LATE_PASSTHROUGH_SQL = _WATERMARK_CTE + """
SELECT seq, id, temperature, event_time, watermark_ms,
       CASE WHEN event_time IS NULL THEN NULL WHEN watermark_ms IS NULL THEN false
            ELSE event_time <= watermark_ms END AS is_late
FROM w
"""


def sensor_late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings with a time, how many were late, and the largest lateness."""
    marked = readings_with_watermark(_readings(spark, data_dir)).filter(F.col("event_time").isNotNull())
    late = F.col("event_time") <= F.col("watermark_ms")
    return marked.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, F.lit(1))).alias("late_readings"),
        F.max(F.when(late, F.col("watermark_ms") - F.col("event_time"))).alias("max_lateness_ms"))


SENSOR_LATE_ROWS_REPORT_SQL = _WATERMARK_CTE + """
SELECT id, count(*) AS readings,
       count(*) FILTER (WHERE event_time <= watermark_ms) AS late_readings,
       max(watermark_ms - event_time) FILTER (WHERE event_time <= watermark_ms) AS max_lateness_ms
FROM w WHERE event_time IS NOT NULL GROUP BY id
"""


# --- trends -----------------------------------------------------------------

def readings_with_trend(readings: DataFrame, **plan) -> DataFrame:
    """Kept readings (non-null temperature) with the sensor's previous one and the trend."""
    kept = readings.filter(F.col("temperature").isNotNull())
    prev = rolling.with_previous(kept, ["id"], "seq", "temperature", out="previous_temperature",
                                 distinct_order=True, **plan)
    return prev.withColumn("trend", rolling.classify_trend("temperature", "previous_temperature"))


def sensor_reading_trend(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    return readings_with_trend(_readings(spark, data_dir), **plan).select(
        "seq", "id", "temperature", "previous_temperature", "trend")


_TREND_CTE = """
WITH d AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings WHERE temperature IS NOT NULL),
t AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature FROM d)
"""

SENSOR_READING_TREND_SQL = _TREND_CTE + """
SELECT seq, id, temperature, previous_temperature,
       CASE WHEN previous_temperature IS NULL THEN 'first'
            WHEN temperature > previous_temperature THEN 'rise'
            WHEN temperature < previous_temperature THEN 'drop' ELSE 'equal' END AS trend
FROM t
"""


def sensor_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = readings_with_trend(_readings(spark, data_dir))
    return trend.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("trend") == "rise", 1)).alias("rises"),
        F.count(F.when(F.col("trend") == "drop", 1)).alias("drops"),
        F.count(F.when(F.col("trend") == "equal", 1)).alias("equals"))


SENSOR_TREND_COUNTS_SQL = _TREND_CTE + """
SELECT id, count(*) AS readings,
       count(*) FILTER (WHERE temperature > previous_temperature) AS rises,
       count(*) FILTER (WHERE temperature < previous_temperature) AS drops,
       count(*) FILTER (WHERE temperature = previous_temperature) AS equals
FROM t GROUP BY id
"""


# --- windows ----------------------------------------------------------------

def _timed(readings: DataFrame, copies_matter: bool = True) -> DataFrame:
    """Readings with a time and a temperature; copies of a delivery are dropped only
    when they could change the result (a maximum cannot change, so no exchange is spent)."""
    timed = readings.filter(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    return distinct_deliveries(timed) if copies_matter else timed


def sensor_minute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and one-minute event-time window, the hottest reading (earliest on ties)."""
    timed = _timed(_readings(spark, data_dir), copies_matter=False)
    return windows.tumbling_best(timed, ["id"], F.timestamp_millis("event_time"), "1 minute",
                                 "temperature", "seq", ["seq", "temperature", "event_time"], packed=True)


_MINUTE_CTE = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE event_time IS NOT NULL AND temperature IS NOT NULL),
m AS (SELECT *, (event_time // 60000) * 60000 AS ws FROM d)
"""

SENSOR_MINUTE_MAX_SQL = _MINUTE_CTE + """
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       seq, temperature, event_time
FROM m QUALIFY row_number() OVER (PARTITION BY id, ws ORDER BY temperature DESC, seq) = 1
"""


def sensor_minute_max_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute event-time window, the hottest reading across all sensors."""
    timed = _timed(_readings(spark, data_dir), copies_matter=False)
    best = windows.tumbling_best(timed, [], F.timestamp_millis("event_time"), "1 minute",
                                 "temperature", "seq", ["id", "seq", "temperature", "event_time"], packed=True)
    return best.select("window_start", "window_end", "id", "seq", "temperature", "event_time")


SENSOR_MINUTE_MAX_ALL_SQL = _MINUTE_CTE + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       id, seq, temperature, event_time
FROM m QUALIFY row_number() OVER (PARTITION BY ws ORDER BY temperature DESC, seq) = 1
"""


def sensor_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour of event time: count, min, max and truncated mean temperature."""
    timed = _timed(_readings(spark, data_dir))
    hour_ms = 3_600_000
    staged = timed.select("id", (F.floor(F.col("event_time") / hour_ms) * hour_ms).alias("_h"),
                          "temperature")
    agg = staged.groupBy("id", "_h").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.sum("temperature").alias("_sum"))
    return agg.select("id", F.timestamp_millis(F.col("_h").cast("bigint")).alias("hour_start"),
                      "readings", "min_temperature", "max_temperature",
                      F.expr("_sum div readings").alias("avg_temperature"))


SENSOR_HOURLY_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE event_time IS NOT NULL AND temperature IS NOT NULL)
SELECT id, make_timestamp((event_time // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CAST(trunc(sum(temperature) / count(*)) AS BIGINT) AS avg_temperature
FROM d GROUP BY id, event_time // 3600000
"""


def sensor_count_window_max(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """Per sensor, readings in arrival order in groups of five; the hottest of each full group."""
    readings = _readings(spark, data_dir)
    best = windows.count_window_best(readings, ["id"], "seq", COUNT_WINDOW, "temperature",
                                     ["seq", "temperature", "event_time"],
                                     distinct_order=True, **plan)
    return best.select("id", "window_no", "seq", "temperature", "event_time")


SENSOR_COUNT_WINDOW_MAX_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings),
n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS window_no FROM d),
full_windows AS (SELECT id, window_no FROM n GROUP BY id, window_no HAVING count(*) = 5)
SELECT n.id, n.window_no, seq, temperature, event_time
FROM n JOIN full_windows f ON n.id IS NOT DISTINCT FROM f.id AND n.window_no = f.window_no
QUALIFY row_number() OVER (PARTITION BY n.id, n.window_no
                           ORDER BY temperature DESC NULLS LAST, seq) = 1
"""


# --- rolling ----------------------------------------------------------------

def sensor_running_max_by(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """For every reading, the whole hottest reading of its sensor so far."""
    raw = _readings(spark, data_dir)
    best = rolling.rolling_best(raw, ["id"], "seq", "temperature", ["temperature", "event_time"],
                                distinct_order=True, **plan)
    return best.select("seq", "id", "best_seq", "best_temperature", "best_event_time")


SENSOR_RUNNING_MAX_BY_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings),
b AS (SELECT seq, id,
        max({'t': temperature IS NOT NULL, 'v': temperature, 'o': -seq, 's': seq, 'e': event_time})
          OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best FROM d)
SELECT seq, id, best.s AS best_seq, best.v AS best_temperature, best.e AS best_event_time FROM b
"""


def sensor_rolling_average(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    raw = _readings(spark, data_dir)
    avg = rolling.rolling_int_average(raw, ["id"], "seq", "temperature", out="avg_temperature",
                                      distinct_order=True, **plan)
    return avg.select("seq", "id", "avg_temperature")


SENSOR_ROLLING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature FROM sensor_readings),
r AS (SELECT seq, id,
        sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s,
        count(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n FROM d)
SELECT seq, id, CASE WHEN n > 0 THEN CAST(trunc(s / n) AS BIGINT) END AS avg_temperature FROM r
"""


# --- alerts -----------------------------------------------------------------

def _alert_input(readings: DataFrame) -> DataFrame:
    # Copies of a delivery are dropped inside the first prefix (distinct_order).
    return readings.filter(F.col("temperature").isNotNull() & F.col("event_time").isNotNull())


def rising_temperature_alerts(readings: DataFrame, **plan) -> DataFrame:
    """Alerts under one watermark shared by all sensors (the streaming alert job's result).

    Columns: id, armed_seq, deadline_ms, fired_at_end.
    """
    kept = et.with_watermark(_alert_input(readings), "seq", "event_time", WATERMARK_DELAY_MS,
                             distinct_order=True, **plan)
    alerts = et.rising_alerts(kept, ["id"], "seq", "temperature", "watermark_ms", ALERT_HORIZON_MS,
                              **plan)
    return et.mark_fired_at_end(alerts, final_watermark(_alert_input(readings)))


def final_watermark(kept: DataFrame):
    """The watermark after the last row: largest event time of all rows but the last, less the delay.

    Two scalar aggregates over the stored columns; no prefix is needed.
    """
    last_seq = kept.agg(F.max("seq")).scalar()
    return kept.filter(F.col("seq") < last_seq).agg(F.max("event_time")).scalar() - F.lit(WATERMARK_DELAY_MS)


def sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_temperature_alerts(_readings(spark, data_dir))


def sensor_alert_incidents(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """Each rising-temperature alert with where the rise began, how hot it got and which reading ended it."""
    marked = et.with_watermark(_alert_input(_readings(spark, data_dir)), "seq", "event_time", WATERMARK_DELAY_MS,
                               distinct_order=True, **plan)
    found = et.alert_incidents(marked, ["id"], "seq", "temperature", "watermark_ms", ALERT_HORIZON_MS, **plan)
    return found.select("id", "armed_seq", "deadline_ms", F.col("from_value").alias("from_temperature"),
                        F.col("peak_value").alias("peak_temperature"), F.col("rows").alias("readings"), "cleared_seq")


SENSOR_ALERT_INCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE temperature IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM d),
r AS (SELECT *, coalesce(sum(CAST(temperature < previous AS INT)) OVER (PARTITION BY id ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM w),
a AS (SELECT id, run, min(seq) FILTER (WHERE temperature > previous) AS armed_seq,
             min(watermark) FILTER (WHERE temperature > previous) + 10000 AS deadline_ms,
             min(seq) FILTER (WHERE temperature < previous) AS cleared_seq,
             min(watermark) FILTER (WHERE temperature < previous) AS cleared_at FROM r GROUP BY id, run)
SELECT a.id, armed_seq, deadline_ms, min(r.previous) AS from_temperature, max(r.temperature) AS peak_temperature,
       count(*) AS readings, cleared_seq
FROM a JOIN r ON r.id IS NOT DISTINCT FROM a.id AND r.run = a.run AND r.seq >= armed_seq AND (cleared_seq IS NULL OR r.seq < cleared_seq)
WHERE cleared_seq IS NULL OR cleared_at >= deadline_ms GROUP BY ALL
"""


def sensor_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day of the deadline: alerts fired, and those fired only at end of input."""
    alerts = rising_temperature_alerts(_readings(spark, data_dir))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("deadline_ms") / 86_400_000).cast("int"))
    return alerts.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("fired_at_end"), 1)).alias("alerts_at_end"))


def sensor_alert_key_clock(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """The alert with each sensor's own event-time clock (its own largest earlier time less 1 s)."""
    timed = _alert_input(_readings(spark, data_dir))
    if "layout" not in plan:  # found once on the stored rows, for both prefixes
        plan["layout"] = prefix.arrival_layout(timed, ["id"], "seq", plan.get("rows_per_bucket", prefix.DEFAULT_ROWS_PER_BUCKET))
    kept = et.with_watermark(timed, "seq", "event_time", WATERMARK_DELAY_MS,
                             keys=["id"], out="clock_ms", distinct_order=True, **plan)
    alerts = et.rising_alerts(kept, ["id"], "seq", "temperature", "clock_ms", ALERT_HORIZON_MS, **plan)
    final = kept.groupBy("id").agg(F.max("clock_ms").alias("final_clock"))
    return et.mark_fired_at_end(alerts, final, ["id"])


def _alert_sql(clock_partition: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE temperature IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT *, max(event_time) OVER ({clock_partition} ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS clock FROM d),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev FROM w),
r AS (SELECT *, sum(CASE WHEN temperature < prev THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM p),
runs AS (SELECT id, run, arg_min(seq, seq) FILTER (WHERE temperature > prev) AS armed_seq,
                arg_min(clock, seq) FILTER (WHERE temperature > prev) AS arm_clock,
                arg_min(clock, seq) AS open_clock
         FROM r GROUP BY id, run),
fin AS (SELECT id, max(clock) AS final_clock FROM w GROUP BY id),
overall AS (SELECT max(clock) AS final_clock FROM w)
SELECT a.id, a.armed_seq, a.arm_clock + 10000 AS deadline_ms,
       coalesce({{final}} < a.arm_clock + 10000, true) AS fired_at_end
FROM runs a LEFT JOIN runs n ON a.id IS NOT DISTINCT FROM n.id AND n.run = a.run + 1
LEFT JOIN fin ON fin.id IS NOT DISTINCT FROM a.id, overall
WHERE a.armed_seq IS NOT NULL AND (n.open_clock IS NULL OR n.open_clock >= a.arm_clock + 10000)
"""


SENSOR_ALERTS_SQL = _alert_sql("").replace("{final}", "overall.final_clock")
SENSOR_ALERT_KEY_CLOCK_SQL = _alert_sql("PARTITION BY id").replace("{final}", "fin.final_clock")
SENSOR_ALERTS_DAILY_SQL = f"""
WITH alerts AS ({SENSOR_ALERTS_SQL})
SELECT id, CAST(make_timestamp(deadline_ms * 1000) AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (WHERE fired_at_end) AS alerts_at_end
FROM alerts GROUP BY ALL
"""


# --- rendering --------------------------------------------------------------

def render_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivery as the line the alert job prints for it."""
    readings = distinct_deliveries(_readings(spark, data_dir))
    return sinks.written_lines(readings.select("seq", alert_reading_line("id", "temperature").alias("text")), "readings")


RENDER_SENSOR_READINGS_SQL = """
SELECT DISTINCT seq, 'id : ' || coalesce(id, 'null') || ' temperature: '
       || coalesce(CAST(temperature AS VARCHAR), 'null') AS text
FROM sensor_readings
"""


def run_render_sensor_readings(spark: SparkSession, input_path: str, output_path: str) -> str:
    readings = tables.read_table(spark, input_path, tables.schemas.SENSOR_READINGS)
    lines = distinct_deliveries(readings).select(alert_reading_line("id", "temperature").alias("text"))
    return sinks.write_text(lines, output_path)


# --- sessions -----------------------------------------------------------------

SESSION_GAP_MS = 30 * 60 * 1000


def sensor_sessions(readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per sensor, runs of readings at most ``gap_ms`` of event time apart, with their count and hottest reading.

    Readings in one time slot as long as the gap always share a session, so
    they are combined first. What then has to be put in order is a few rows per
    sensor and day, however many readings a sensor sends.
    """
    kept = distinct_deliveries(readings.where("event_time IS NOT NULL AND temperature IS NOT NULL"))
    hottest = best_key("temperature", "seq", {c: F.col(c) for c in ("seq", "temperature", "event_time")})
    slots = kept.groupBy("id", (F.col("event_time") - F.pmod("event_time", F.lit(gap_ms))).alias("slot")).agg(
        F.min("event_time").alias("start_ms"), F.max("event_time").alias("end_ms"), F.count("*").alias("readings"),
        F.max(hottest).alias("best"))
    in_time = Window.partitionBy("id").orderBy("slot")
    begins = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_time) > gap_ms, F.lit(True))
    sessions = (slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_time))
                .groupBy("id", "session").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
                                              F.sum("readings").alias("readings"), F.max("best").alias("best")))
    return sessions.select("id", "start_ms", "end_ms", "readings", "best.seq", "best.temperature", "best.event_time")


def sensor_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_sessions(_readings(spark, data_dir))


SENSOR_SESSION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, temperature, event_time FROM sensor_readings
           WHERE event_time IS NOT NULL AND temperature IS NOT NULL),
b AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY id ORDER BY event_time, seq) > 1800000 AS begins FROM d),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY id ORDER BY event_time, seq) AS session FROM b),
g AS (SELECT id, min(event_time) AS start_ms, max(event_time) AS end_ms, count(*) AS readings,
             max({'t': temperature, 's': -seq, 'e': event_time}) AS best FROM s GROUP BY id, session)
SELECT id, start_ms, end_ms, readings, -best.s AS seq, best.t AS temperature, best.e AS event_time FROM g
"""
