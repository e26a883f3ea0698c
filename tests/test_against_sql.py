"""Every batch job against SQL stating the same result, run in DuckDB over the same tables.

Runs on the smallest generated tables and on the odd tables, which hold nulls,
repeated deliveries and repeated keys.
"""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches
from tidemark.jobs import kv, payroll, sensors, text, words

PAIRS = [
    (sensors.sensor_readings_load, sensors.SENSOR_READINGS_LOAD_SQL),
    (sensors.sensor_readings_dedup, sensors.SENSOR_READINGS_DEDUP_SQL),
    (sensors.sensor_watermark_trace, sensors.SENSOR_WATERMARK_TRACE_SQL),
    (sensors.sensor_late_passthrough, sensors.SENSOR_LATE_PASSTHROUGH_SQL),
    (sensors.sensor_late_rows_report, sensors.SENSOR_LATE_ROWS_REPORT_SQL),
    (sensors.sensor_reading_trend, sensors.SENSOR_READING_TREND_SQL),
    (sensors.sensor_trend_counts, sensors.SENSOR_TREND_COUNTS_SQL),
    (sensors.sensor_minute_max, sensors.SENSOR_MINUTE_MAX_SQL),
    (sensors.sensor_minute_max_all, sensors.SENSOR_MINUTE_MAX_ALL_SQL),
    (sensors.sensor_hourly_average, sensors.SENSOR_HOURLY_AVERAGE_SQL),
    (sensors.sensor_count_window_max, sensors.SENSOR_COUNT_WINDOW_MAX_SQL),
    (sensors.sensor_running_max_by, sensors.SENSOR_RUNNING_MAX_BY_SQL),
    (sensors.sensor_rolling_average, sensors.SENSOR_ROLLING_AVERAGE_SQL),
    (sensors.sensor_session_gaps, sensors.SENSOR_SESSION_GAPS_SQL),
    (sensors.sensor_alerts, sensors.SENSOR_ALERTS_SQL),
    (sensors.sensor_alerts_daily, sensors.SENSOR_ALERTS_DAILY_SQL),
    (sensors.sensor_alert_key_clock, sensors.SENSOR_ALERT_KEY_CLOCK_SQL),
    (sensors.sensor_alert_incidents, sensors.SENSOR_ALERT_INCIDENTS_SQL),
    (sensors.render_sensor_readings, sensors.RENDER_SENSOR_READINGS_SQL),
    (kv.kv_rejected_lines, kv.KV_REJECTED_LINES_SQL),
    (kv.kv_key_totals, kv.KV_KEY_TOTALS_SQL),
    (kv.kv_tumbling_keyed_max, kv.KV_TUMBLING_KEYED_MAX_SQL),
    (kv.kv_tumbling_sum_all, kv.KV_TUMBLING_SUM_ALL_SQL),
    (words.word_record_map_job, words.WORD_RECORD_MAP_JOB_SQL),
    (words.word_record_filter_job, words.WORD_RECORD_FILTER_JOB_SQL),
    (words.word_record_flat_map_job, words.WORD_RECORD_FLAT_MAP_JOB_SQL),
    (words.word_record_totals, words.WORD_RECORD_TOTALS_SQL),
    (words.word_record_composite_totals, words.WORD_RECORD_COMPOSITE_TOTALS_SQL),
    (words.word_record_best_per_word, words.WORD_RECORD_BEST_PER_WORD_SQL),
    (words.word_record_rolling_max_job, words.WORD_RECORD_ROLLING_MAX_JOB_SQL),
    (words.word_record_rolling_reduce_job, words.WORD_RECORD_ROLLING_REDUCE_JOB_SQL),
    (words.word_record_rolling_max_by, words.WORD_RECORD_ROLLING_MAX_BY_SQL),
    (words.word_record_rolling_average, words.WORD_RECORD_ROLLING_AVERAGE_SQL),
    (words.render_word_records, words.RENDER_WORD_RECORDS_SQL),
    (text.tokenize_space_tokens, text.TOKENIZE_SPACE_TOKENS_SQL),
    (text.word_count_batch_job, text.WORD_COUNT_BATCH_JOB_SQL),
    (text.text_file_export, text.TEXT_FILE_EXPORT_SQL),
    (text.word_count_lowercase, text.WORD_COUNT_LOWERCASE_SQL),
    (text.most_frequent_word, text.MOST_FREQUENT_WORD_SQL),
    (payroll.payroll_flatten, payroll.PAYROLL_FLATTEN_SQL),
    (payroll.payroll_quarantine, payroll.PAYROLL_QUARANTINE_SQL),
    (payroll.shop_average_salary_job, payroll.SHOP_AVERAGE_SALARY_JOB_SQL),
    (payroll.shop_rolling_average_salary, payroll.SHOP_ROLLING_AVERAGE_SALARY_SQL),
    (payroll.shop_top_salary, payroll.SHOP_TOP_SALARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, tables):
    data_dir = os.path.join(data_root(), tables)
    assert_matches(job(spark, data_dir), data_dir, sql)


# Small buckets force every prefix through many arrival buckets, so the
# carried partials are exercised, not only the in-bucket windows.
SPLIT_PAIRS = [
    (sensors.sensor_alert_incidents, sensors.SENSOR_ALERT_INCIDENTS_SQL),
    (sensors.sensor_running_max_by, sensors.SENSOR_RUNNING_MAX_BY_SQL),
    (sensors.sensor_rolling_average, sensors.SENSOR_ROLLING_AVERAGE_SQL),
    (sensors.sensor_count_window_max, sensors.SENSOR_COUNT_WINDOW_MAX_SQL),
    (sensors.sensor_alert_key_clock, sensors.SENSOR_ALERT_KEY_CLOCK_SQL),
    (sensors.sensor_watermark_trace, sensors.SENSOR_WATERMARK_TRACE_SQL),
    (sensors.sensor_reading_trend, sensors.SENSOR_READING_TREND_SQL),
    (words.word_record_rolling_max_job, words.WORD_RECORD_ROLLING_MAX_JOB_SQL),
    (words.word_record_rolling_reduce_job, words.WORD_RECORD_ROLLING_REDUCE_JOB_SQL),
    (words.word_record_rolling_max_by, words.WORD_RECORD_ROLLING_MAX_BY_SQL),
    (words.word_record_rolling_average, words.WORD_RECORD_ROLLING_AVERAGE_SQL),
    (payroll.shop_rolling_average_salary, payroll.SHOP_ROLLING_AVERAGE_SALARY_SQL),
]


@pytest.mark.parametrize("job,sql", SPLIT_PAIRS, ids=[p[0].__name__ for p in SPLIT_PAIRS])
def test_job_matches_sql_with_small_buckets(spark, job, sql):
    data_dir = os.path.join(data_root(), "odd")
    assert_matches(job(spark, data_dir, rows_per_bucket=97), data_dir, sql)
