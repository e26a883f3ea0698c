"""Declared schemas of the feeds the jobs read.

Schemas are fixed here rather than inferred, so a feed whose stored types drift
is refused instead of silently reinterpreted.
"""

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Temperature readings, one row per delivery; seq is the arrival position.
SENSOR_READINGS = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("temperature", LongType()),
    StructField("event_time", LongType()),
])

# Raw 'key,integer' lines with their receipt time.
KV_LINES = StructType([
    StructField("seq", LongType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampType()),
])

# Small (count, word, frequency) records.
WORD_RECORDS = StructType([
    StructField("seq", LongType()),
    StructField("count", IntegerType()),
    StructField("word", StringType()),
    StructField("frequency", IntegerType()),
])

# Lines of prose without their newline.
TEXT_LINES = StructType([
    StructField("seq", LongType()),
    StructField("line", StringType()),
])

EMPLOYMENT = StructType([
    StructField("shop_id", IntegerType()),
    StructField("salary", IntegerType()),
])

# Payroll batches, each listing employments at shops.
PAYROLLS = StructType([
    StructField("payroll_id", LongType()),
    StructField("submitted_at", TimestampType()),
    StructField("employments", ArrayType(EMPLOYMENT)),
])

BY_NAME = {
    "sensor_readings": SENSOR_READINGS,
    "kv_lines": KV_LINES,
    "word_records": WORD_RECORDS,
    "text_lines": TEXT_LINES,
    "payrolls": PAYROLLS,
}
