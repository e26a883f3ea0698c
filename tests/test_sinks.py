"""Entry points that write tables and text files: what they write reads back as the job's result."""

import os

from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidemark.jobs import kv, payroll, sensors, words
from tidemark.sources.tables import SchemaMismatch, read_table
from tidemark.sources import schemas


def path(d, name):
    return os.path.join(d, f"{name}.parquet")


def test_load_splits_every_delivery_once(spark, scratch, tiny_dir):
    valid = sensors.run_sensor_readings_load(spark, path(tiny_dir, "sensor_readings"), f"{scratch}/valid",
                                             f"{scratch}/quarantine")
    assert_matches(valid, tiny_dir, sensors.SENSOR_READINGS_LOAD_SQL)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    raw = spark.read.parquet(path(tiny_dir, "sensor_readings"))
    assert valid.count() + bad.count() == raw.select("seq").distinct().count()
    assert valid.join(bad, "seq").count() == 0
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"id", "temperature", "event_time"}


def test_strict_read_refuses_a_drifted_schema(spark, tiny_dir):
    try:
        read_table(spark, path(tiny_dir, "kv_lines"), schemas.SENSOR_READINGS)
    except SchemaMismatch:
        return
    raise AssertionError("schema mismatch was not refused")


def test_quarantine_tables(spark, scratch, tiny_dir):
    rejected = kv.run_kv_quarantine(spark, path(tiny_dir, "kv_lines"), f"{scratch}/kv-bad")
    assert_matches(rejected, tiny_dir, kv.KV_REJECTED_LINES_SQL)
    faults = payroll.run_payroll_quarantine(spark, path(tiny_dir, "payrolls"), f"{scratch}/pay-bad")
    assert_matches(faults, tiny_dir, payroll.PAYROLL_QUARANTINE_SQL)


def test_dedup_is_idempotent(spark, scratch, tiny_dir):
    once = sensors.run_sensor_readings_dedup(spark, path(tiny_dir, "sensor_readings"), f"{scratch}/d1")
    twice = sensors.run_sensor_readings_dedup(spark, f"{scratch}/d1", f"{scratch}/d2")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_text_sinks_read_back(spark, scratch, tiny_dir):
    sensors.run_render_sensor_readings(spark, path(tiny_dir, "sensor_readings"), f"{scratch}/render")
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/render").collect())
    assert lines == sorted(r[0] for r in sensors.render_sensor_readings(spark, tiny_dir).select("text").collect())
    words.run_render_word_records(spark, path(tiny_dir, "word_records"), f"{scratch}/words")
    assert spark.read.text(f"{scratch}/words").count() == spark.read.parquet(path(tiny_dir, "word_records")).count()
    words.run_word_record_print(spark, path(tiny_dir, "word_records"), f"{scratch}/printed", "filter")
    printed = spark.read.text(f"{scratch}/printed")
    assert printed.count() == words.word_record_filter_job(spark, tiny_dir).count()
    assert printed.filter(~F.col("value").rlike(r"^\(-?\d+,.*,-?\d+\)$")).count() == 0
    words.run_word_record_rolling(spark, path(tiny_dir, "word_records"), f"{scratch}/rolling", "sum")
    assert spark.read.text(f"{scratch}/rolling").count() == spark.read.parquet(path(tiny_dir, "word_records")).count()
