"""Jobs over raw 'key,integer' lines: parsing, quarantine, key totals and processing-time windows.

Lines sharing a ``seq`` are one delivery. A line is valid when, after trailing
empty fields are dropped, it has exactly two comma-separated fields and the
second is an optional sign and ASCII digits fitting a 32-bit signed integer.
Keys are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import trunc_div
from tidemark.functions.text import parse_kv
from tidemark.operators import windows
from tidemark.operators.dedup import distinct_deliveries
from tidemark.sources import sinks, tables


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``key``, ``value`` and ``reason`` (null when valid)."""
    return lines.select("*", parse_kv("line").alias("_p")).select(
        *lines.columns, F.col("_p.key").alias("key"), F.col("_p.value").alias("value"),
        F.col("_p.reason").alias("reason"))


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid lines as ``seq, key, value, received_at``."""
    parsed = parsed_lines(lines)
    return parsed.filter(F.col("reason").isNull()).select("seq", "key", "value", "received_at")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines as ``seq, line, reason`` (``field_count`` or ``bad_integer``)."""
    parsed = parsed_lines(lines)
    return parsed.filter(F.col("reason").isNotNull()).select("seq", "line", "reason")


# DuckDB statement of the parse: fields after trailing commas are dropped.
_PARSE_CTE = """
WITH d AS (SELECT DISTINCT seq, line, received_at FROM kv_lines),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM d),
p AS (SELECT *, CASE WHEN len(fields) <> 2 THEN 'field_count'
                     WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+')
                          OR TRY_CAST(fields[2] AS INTEGER) IS NULL THEN 'bad_integer' END AS reason
      FROM f),
v AS (SELECT seq, fields[1] AS key, CAST(fields[2] AS INTEGER) AS value, received_at
      FROM p WHERE reason IS NULL)
"""


def kv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parse first, then drop copies: only the rejected lines cross the exchange.
    return sinks.written_table(distinct_deliveries(rejected_lines(tables.kv_lines(spark, data_dir))), "kv-quarantine")


KV_REJECTED_LINES_SQL = _PARSE_CTE + "SELECT seq, line, reason FROM p WHERE reason IS NOT NULL"


def run_kv_quarantine(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    """Write the rejected lines of a stored feed as a quarantine table."""
    lines = distinct_deliveries(tables.read_table(spark, input_path, tables.schemas.KV_LINES))
    sinks.write_table(rejected_lines(lines), quarantine_path)
    return spark.read.parquet(quarantine_path)


def kv_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: valid lines, 64-bit total, largest value and truncated mean."""
    records = distinct_deliveries(valid_records(tables.kv_lines(spark, data_dir)))
    agg = records.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("value").cast("bigint")).alias("total_value"),
        F.max("value").alias("max_value"))
    return agg.select("key", "lines", "total_value", "max_value",
                      trunc_div("total_value", "lines").alias("avg_value"))


KV_KEY_TOTALS_SQL = _PARSE_CTE + """
SELECT key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total_value, max(value) AS max_value,
       CAST(trunc(sum(value) / count(*)) AS BIGINT) AS avg_value
FROM v GROUP BY key
"""


def kv_tumbling_keyed_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 10-second receipt window, the line with the largest value (earliest on ties).

    Copies of a delivery cannot change a maximum, so none are removed first.
    """
    records = valid_records(tables.kv_lines(spark, data_dir))
    best = windows.tumbling_best(records, ["key"], "received_at", "10 seconds", "value", "seq",
                                 ["value", "seq"])
    return best.select("key", "window_start", "window_end", "value", "seq")


def _window_sql(size_us: int) -> str:
    return f"(epoch_us(received_at) // {size_us}) * {size_us}"


KV_TUMBLING_KEYED_MAX_SQL = _PARSE_CTE + f"""
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, value, seq
FROM (SELECT *, {_window_sql(10_000_000)} AS ws FROM v)
QUALIFY row_number() OVER (PARTITION BY key, ws ORDER BY value DESC, seq) = 1
"""


def kv_tumbling_sum_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second receipt window: the 64-bit sum of all values, labelled by the window's first line."""
    records = distinct_deliveries(valid_records(tables.kv_lines(spark, data_dir)))
    out = windows.tumbling_sum_first(records, "received_at", "5 seconds", "value", "seq", ["key", "seq"])
    return out.select("window_start", "window_end", "key", F.col("seq").alias("first_seq"), "value_sum")


KV_TUMBLING_SUM_ALL_SQL = _PARSE_CTE + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       arg_min(key, seq) AS key, min(seq) AS first_seq, CAST(sum(value) AS BIGINT) AS value_sum
FROM (SELECT *, {_window_sql(5_000_000)} AS ws FROM v) GROUP BY ws
"""


def kv_tumbling_max_all(records: DataFrame) -> DataFrame:
    """Per 10-second receipt window across all keys, the line with the largest value."""
    best = windows.tumbling_best(records, [], "received_at", "10 seconds", "value", "seq",
                                 ["key", "value", "seq"])
    return best.select("window_start", "window_end", "key", "value", "seq")


def kv_sliding_max(records: DataFrame) -> DataFrame:
    """Windows of 10 s starting every second; per window, overall ('all') and per key ('keyed').

    Columns: branch, window_start, window_end, window_key (null for 'all'), key, value, seq.
    """
    payload = ["key", "value", "seq"]
    overall = windows.sliding_best(records, [], "received_at", "10 seconds", "1 second", "value",
                                   "seq", payload)
    keyed = windows.sliding_best(records.withColumn("window_key", F.col("key")), ["window_key"],
                                 "received_at", "10 seconds", "1 second", "value", "seq", payload)
    cols = ["window_start", "window_end", "window_key", "key", "value", "seq"]
    return (overall.select(F.lit("all").alias("branch"), "window_start", "window_end",
                           F.lit(None).cast("string").alias("window_key"), "key", "value", "seq")
            .unionByName(keyed.select(F.lit("keyed").alias("branch"), *cols)))


def kv_count_window_max(records: DataFrame, n: int = 5, **plan) -> DataFrame:
    """Consecutive windows of ``n`` valid lines in arrival order, overall and per key; best of each full one."""
    payload = ["key", "value", "seq"]
    overall = windows.count_window_best(records, [], "seq", n, "value", payload, **plan)
    keyed = windows.count_window_best(records.withColumn("window_key", F.col("key")), ["window_key"],
                                      "seq", n, "value", payload, **plan)
    return (overall.select(F.lit("all").alias("branch"), F.lit(None).cast("string").alias("window_key"),
                           "window_no", "key", "value", "seq")
            .unionByName(keyed.select(F.lit("keyed").alias("branch"), "window_key", "window_no",
                                      "key", "value", "seq")))


KV_TUMBLING_MAX_ALL_SQL = _PARSE_CTE + f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, key, value, seq
FROM (SELECT *, {_window_sql(10_000_000)} AS ws FROM v)
QUALIFY row_number() OVER (PARTITION BY ws ORDER BY value DESC, seq) = 1
"""

KV_SLIDING_MAX_SQL = _PARSE_CTE + """,
s AS (SELECT v.*, (epoch_us(received_at) // 1000000) * 1000000 - j * 1000000 AS ws
      FROM v, range(10) t(j))
SELECT 'all' AS branch, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       NULL AS window_key, key, value, seq
FROM s QUALIFY row_number() OVER (PARTITION BY ws ORDER BY value DESC, seq) = 1
UNION ALL
SELECT 'keyed', make_timestamp(ws), make_timestamp(ws + 10000000), key, key, value, seq
FROM s QUALIFY row_number() OVER (PARTITION BY key, ws ORDER BY value DESC, seq) = 1
"""

KV_COUNT_WINDOW_MAX_SQL = _PARSE_CTE + """,
a AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 5 AS window_no FROM v),
k AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 5 AS window_no FROM v)
SELECT 'all' AS branch, NULL AS window_key, window_no, key, value, seq FROM a
WHERE window_no IN (SELECT window_no FROM a GROUP BY window_no HAVING count(*) = 5)
QUALIFY row_number() OVER (PARTITION BY window_no ORDER BY value DESC, seq) = 1
UNION ALL
SELECT 'keyed', key, window_no, key, value, seq FROM k
WHERE (key, window_no) IN (SELECT (key, window_no) FROM k GROUP BY key, window_no HAVING count(*) = 5)
QUALIFY row_number() OVER (PARTITION BY key, window_no ORDER BY value DESC, seq) = 1
"""
