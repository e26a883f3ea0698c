"""Streaming jobs over several micro-batches equal the batch result, and resume from checkpoints."""

import datetime
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_matches
from tests.stream_input import split_table
from tidemark.jobs import kv, payroll, sensors, text
from tidemark.sources import schemas
from tidemark.streaming import alerts, jobs, keyed, rolling

TABLES = "sf0.001"


def src(name):
    return os.path.join(data_root(), TABLES, f"{name}.parquet")


def data_dir():
    return os.path.join(data_root(), TABLES)


def test_replay_roundtrip_keeps_every_row_across_restart(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("sensor_readings"), inp, 4, first=2)
    jobs.run_replay_roundtrip(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    split_table(src("sensor_readings"), inp, 4, start=2)
    jobs.run_replay_roundtrip(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    out = spark.read.parquet(f"{scratch}/out")
    assert_matches(out.select("seq", "id", "temperature", "event_time"), data_dir(), jobs.REPLAY_ROUNDTRIP_SQL)


def test_sensor_latest_upsert_over_batches_and_restart(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("sensor_readings"), inp, 4, first=2)
    jobs.run_sensor_latest_upsert(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    split_table(src("sensor_readings"), inp, 4, start=2)
    result = jobs.run_sensor_latest_upsert(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    assert_matches(result, data_dir(), jobs.SENSOR_LATEST_SQL)


def test_word_count_upsert_over_batches(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("text_lines"), inp, 3)
    result = jobs.run_word_count_upsert(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    assert_matches(result, data_dir(), text.WORD_COUNT_LOWERCASE_SQL)


def test_shop_salary_upsert_over_batches_and_restart(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("payrolls"), inp, 4, order="payroll_id", first=1)
    jobs.run_shop_salary_upsert(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    split_table(src("payrolls"), inp, 4, order="payroll_id", start=1)
    result = jobs.run_shop_salary_upsert(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    assert_matches(result.select("shop_id", "employees", "total_salary", "avg_salary"), data_dir(),
                   payroll.SHOP_AVERAGE_SALARY_JOB_SQL)


def test_kv_running_total_over_batches_and_restart(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("kv_lines"), inp, 5, first=2)
    jobs.run_kv_running_total(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    split_table(src("kv_lines"), inp, 5, start=2)
    result = jobs.run_kv_running_total(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    assert_matches(result, data_dir(), jobs.KV_RUNNING_TOTAL_SQL)


def test_kv_count_windows_cross_batch_boundaries(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("kv_lines"), inp, 7)
    result = jobs.run_kv_count_window(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    assert_matches(result, data_dir(), kv.KV_COUNT_WINDOW_MAX_SQL)
    rejects = spark.read.parquet(f"{scratch}/out/rejects").drop("batch_id")
    assert_matches(rejects, data_dir(), kv.KV_REJECTED_LINES_SQL)


def test_kv_tumbling_and_sliding_windows_over_batches(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("kv_lines"), inp, 3)
    tumbling = jobs.run_kv_tumbling_window(spark, inp, f"{scratch}/t-out", f"{scratch}/t-ck", files_per_trigger=1)
    assert_matches(tumbling, data_dir(), kv.KV_TUMBLING_MAX_ALL_SQL)
    sliding = jobs.run_kv_sliding_window(spark, inp, f"{scratch}/s-out", f"{scratch}/s-ck", files_per_trigger=1)
    assert_matches(sliding, data_dir(), kv.KV_SLIDING_MAX_SQL)
    lines = spark.read.text(f"{scratch}/s-out/all_text")
    assert lines.filter(~F.col("value").startswith("all> (")).count() == 0


def test_labelled_export_reads_back_as_its_text(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("kv_lines"), inp, 3, first=1)
    jobs.run_labelled_export(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    split_table(src("kv_lines"), inp, 3, start=1)
    rows = jobs.run_labelled_export(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    assert_matches(rows, data_dir(), jobs.LABELLED_EXPORT_SQL)
    back = spark.read.text(f"{scratch}/out/text").select("value")
    assert sorted(r[0] for r in back.collect()) == sorted(r[0] for r in rows.select("text").collect())


def test_word_first_seen_laws(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("text_lines"), inp, 3, first=1)
    jobs.run_word_first_seen(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    split_table(src("text_lines"), inp, 3, start=1)
    out = jobs.run_word_first_seen(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    words = text.word_table(spark.read.parquet(src("text_lines")))
    assert out.count() == words.count()
    assert out.select("seq", "pos").distinct().count() == out.count()
    assert out.groupBy("word").agg(F.countDistinct("weight").alias("w")).filter("w != 1").count() == 0
    assert out.filter((F.col("weight") < 0) | (F.col("weight") >= 1)).count() == 0


def test_sensor_alert_stream_equals_batch_rule(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("sensor_readings"), inp, 6, first=3)
    alerts.run_sensor_alerts(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1, finish=False)
    split_table(src("sensor_readings"), inp, 6, start=3)
    result = alerts.run_sensor_alerts(spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    assert_matches(result, data_dir(), sensors.SENSOR_ALERTS_SQL)
    side = spark.read.parquet(f"{scratch}/out/readings").drop("batch_id")
    marked = sensors.readings_with_watermark(spark.read.parquet(src("sensor_readings"))).filter(
        "temperature IS NOT NULL AND event_time IS NOT NULL")
    assert side.count() == marked.count()


def test_table_bridge_passes_rows_with_processing_time(spark, scratch):
    inp = f"{scratch}/in"
    split_table(src("word_records"), inp, 2)
    jobs.run_table_bridge(spark, inp, f"{scratch}/out", f"{scratch}/ck")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["seq", "count", "frequency", "word", "pc"]
    assert out.count() == spark.read.parquet(src("word_records")).count()
    assert out.filter(F.col("pc").isNull()).count() == 0


def test_keyed_alerts_do_not_depend_on_batches(spark, scratch):
    results = []
    for parts in (1, 3):
        split_table(src("sensor_readings"), f"{scratch}/in{parts}", parts)
        out = alerts.run_user_keyed_process(spark, f"{scratch}/in{parts}", f"{scratch}/out{parts}", f"{scratch}/ck{parts}",
                                            files_per_trigger=1)
        results.append({(r.id, r.armed_seq, r.deadline_ms) for r in out.collect()})
        assert len(results[-1]) == out.count()
    assert results[0] == results[1] != set()
    times = {(r.id, r.seq): r.event_time for r in spark.read.parquet(src("sensor_readings")).collect()}
    assert all(deadline == times[sensor, seq] + 10_000 for sensor, seq, deadline in results[0])


def in_two_runs(table, folder, run):
    """Run a job on the first of three files, then again when the others have come."""
    split_table(src(table), folder, 3, first=1)
    run()
    split_table(src(table), folder, 3, start=1)
    return run()


def test_sensor_trend_over_batches_and_restart(spark, scratch):
    inp = f"{scratch}/in"
    result = in_two_runs("sensor_readings", inp, lambda: keyed.run_sensor_trend(
        spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1))
    assert_matches(result, data_dir(), keyed.SENSOR_TREND_STREAM_SQL)


def test_readings_behind_their_place_are_kept_apart(spark, scratch):
    """Made-up readings of one sensor: the second file has earlier ones, and one that was delivered before."""
    for seqs in ([10, 11], [1, 2, 11, 12]):
        rows = spark.createDataFrame([(s, "a", s, s) for s in seqs], schemas.SENSOR_READINGS)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        trend = keyed.run_sensor_trend(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r.seq, r.readings, r.trend) for r in trend.collect()) == [(10, 1, "first"), (11, 2, "rise"), (12, 3, "rise")]
    assert sorted((r.seq, r.temperature) for r in spark.read.parquet(f"{scratch}/out/late").collect()) == [(1, 1), (2, 2)]


def test_every_rolling_result_reaches_the_sink_once(spark, scratch):
    inp, got = f"{scratch}/in", {}
    in_two_runs("word_records", inp, lambda: rolling.run_word_rolling(
        spark, inp, f"{scratch}/out", f"{scratch}/ck", lambda rows, batch: got.update({batch: rows.collect()}), 1))
    assert len(got) == 3
    rows = spark.createDataFrame([r for batch in got.values() for r in batch], rolling.ROLLING_ROW)
    assert_matches(rows, data_dir(), rolling.WORD_ROLLING_SQL)


def test_key_totals_over_batches_and_restart(spark, scratch):
    inp = f"{scratch}/in"
    result = in_two_runs("kv_lines", inp, lambda: rolling.run_kv_key_totals(
        spark, inp, f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1))
    assert_matches(result, data_dir(), kv.KV_KEY_TOTALS_SQL)


def test_text_files_feed_count_windows(spark, scratch):
    os.makedirs(f"{scratch}/in")
    results = []
    for number, (age, text_) in enumerate([(0, "a,1\na,5\r\nb,5\n,,\n"), (900, "b,2\na,3\na,9\n")]):
        path = f"{scratch}/in/{number}.txt"
        with open(path, "w", newline="") as f:
            f.write(text_)
        os.utime(path, (time.time() - age * 86_400,) * 2)
        out = jobs.run_kv_text_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", n=2)
        results.append(sorted(tuple(r) for r in out.fillna("-").collect()))
    assert results[0] == [("all", "-", 0, "a", 5, 0, 1), ("keyed", "a", 0, "a", 5, 0, 1)]
    assert results[1] == [("all", "-", 0, "a", 5, 0, 1), ("all", "-", 1, "b", 5, 0, 2), ("all", "-", 2, "a", 9, 1, 2),
                          ("keyed", "a", 0, "a", 5, 0, 1), ("keyed", "a", 1, "a", 9, 1, 2), ("keyed", "b", 0, "b", 5, 0, 2)]


def unordered_files(folder, times=(0, -30)):
    """Two made-up files of lines: the second holds earlier ``seq`` numbers, one seen before, and an old date."""
    os.makedirs(folder, exist_ok=True)
    start = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    for number, (days, seqs) in enumerate(zip(times, ([10, 11], [1, 2, 11, 12]))):
        rows = {"seq": seqs, "line": [f"k,{s}" for s in seqs], "received_at": [start + datetime.timedelta(seconds=s) for s in seqs]}
        path = os.path.join(folder, f"part-{number}.parquet")
        if not os.path.exists(path):
            pq.write_table(pa.table(rows), path)
            stamp = time.time() + days * 86_400
            os.utime(path, (stamp, stamp))
            return


def test_old_and_unordered_files_lose_no_line(spark, scratch):
    runs = {"t": jobs.run_kv_tumbling_window, "s": jobs.run_kv_sliding_window, "l": jobs.run_labelled_export}
    for _ in range(2):
        unordered_files(f"{scratch}/in")
        results = {k: run(spark, f"{scratch}/in", f"{scratch}/{k}", f"{scratch}/{k}-ck") for k, run in runs.items()}
    assert sorted(r.value for r in results["t"].collect()) == [2, 12]
    assert sorted(r.seq for r in results["l"].collect()) == [1, 2, 10, 11, 12]
    for folder, table in (("t/window_text", results["t"]), ("s/all_text", results["s"].filter("branch = 'all'")),
                          ("s/keyed_text", results["s"].filter("branch = 'keyed'"))):
        assert spark.read.text(f"{scratch}/{folder}").count() == table.count()


def test_rows_behind_their_place_are_kept_apart(spark, scratch):
    for _ in range(2):
        unordered_files(f"{scratch}/in")
        totals = jobs.run_kv_running_total(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r.seq, r.running_total) for r in totals.collect()) == [(10, 10), (11, 21), (12, 33)]
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out/late").collect()) == [1, 2]


def test_a_used_output_folder_is_refused_to_a_new_stream(spark, scratch):
    unordered_files(f"{scratch}/in")
    jobs.run_kv_tumbling_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.run_kv_tumbling_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/other")
