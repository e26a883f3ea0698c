"""Jobs over (count, word, frequency) records: projection, filtering, keyed totals and rolling aggregates.

Words are compared exactly (case, blanks, Unicode); a null word is one key.
Sums are 64-bit, so totals may pass the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.render import tuple_line, word_record_line
from tidemark.operators import rolling
from tidemark.operators.aggregates import keyed_best
from tidemark.operators.transforms import filter_rows, map_project, repeat_rows
from tidemark.sources import sinks, tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.word_records(spark, data_dir)


def word_record_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record reshaped to (count, word, frequency), keyed by its seq."""
    return sinks.written_lines(map_project(_records(spark, data_dir), "seq", "count", "word", "frequency"), "mapped-records",
                               tuple_line("count", "word", "frequency"))


WORD_RECORD_MAP_JOB_SQL = "SELECT seq, count, word, frequency FROM word_records"


def word_record_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose count is at most 1, unchanged."""
    return sinks.written_lines(filter_rows(_records(spark, data_dir), F.col("count") <= 1).select(
        "seq", "count", "word", "frequency"), "filtered-records", tuple_line("count", "word", "frequency"))


WORD_RECORD_FILTER_JOB_SQL = "SELECT seq, count, word, frequency FROM word_records WHERE count <= 1"


def word_record_flat_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record twice, as copy 1 and copy 2."""
    return sinks.written_lines(repeat_rows(_records(spark, data_dir), 2).select("seq", "copy", "count", "word", "frequency"),
                               "repeated-records", tuple_line("count", "word", "frequency"))


WORD_RECORD_FLAT_MAP_JOB_SQL = """
SELECT seq, CAST(c AS INTEGER) AS copy, count, word, frequency FROM word_records, range(1, 3) t(c)
"""


def run_word_record_print(spark: SparkSession, input_path: str, output_path: str, job: str) -> str:
    """Write the result of the map, filter or flat-map job as '(count,word,frequency)' lines."""
    records = tables.read_table(spark, input_path, tables.schemas.WORD_RECORDS)
    shaped = {"map": lambda d: map_project(d, "*"),
              "filter": lambda d: filter_rows(d, F.col("count") <= 1),
              "flat_map": lambda d: repeat_rows(d, 2)}[job](records)
    return sinks.write_text(shaped, output_path, tuple_line("count", "word", "frequency"))


def word_record_keyed_noop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records keyed by count through a processor that keeps no state and emits nothing."""
    from tidemark.operators.user import keyed_process, silent_processor
    records = _records(spark, data_dir)
    return keyed_process(records, ["count"], silent_processor, "count int, word string, frequency int")


def word_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("frequency").cast("bigint")).alias("frequency_total"))


WORD_RECORD_TOTALS_SQL = """
SELECT word, count(*) AS records, CAST(sum(frequency) AS BIGINT) AS frequency_total
FROM word_records GROUP BY word
"""


def word_record_composite_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).groupBy("word", "count").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("frequency").cast("bigint")).alias("frequency_total"))


WORD_RECORD_COMPOSITE_TOTALS_SQL = """
SELECT word, count, count(*) AS records, CAST(sum(frequency) AS BIGINT) AS frequency_total
FROM word_records GROUP BY word, count
"""


def word_record_best_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the record with the highest frequency; the earliest wins ties."""
    return keyed_best(_records(spark, data_dir), ["word"], "frequency", "seq", ["seq", "count", "frequency"])


WORD_RECORD_BEST_PER_WORD_SQL = """
SELECT word, seq, count, frequency FROM word_records
QUALIFY row_number() OVER (PARTITION BY word ORDER BY frequency DESC, seq) = 1
"""


def word_record_rolling_max_job(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """Per word: the word's first record with frequency replaced by the running maximum."""
    out = rolling.rolling_on_first(_records(spark, data_dir), ["word"], "seq", "frequency",
                                   ["count", "word"], kind="max", **plan)
    return sinks.written_lines(out.select("seq", "count", "word", "frequency"), "rolling-max", tuple_line("count", "word", "frequency"))


WORD_RECORD_ROLLING_MAX_JOB_SQL = """
SELECT seq,
       first_value(count) OVER (PARTITION BY word ORDER BY seq) AS count, word,
       max(frequency) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS frequency
FROM word_records
"""


def word_record_rolling_reduce_job(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """Per count value: the first record of that count with a running 64-bit sum of frequency."""
    out = rolling.rolling_on_first(_records(spark, data_dir), ["count"], "seq", "frequency",
                                   ["count", "word"], kind="sum", out="frequency_sum", **plan)
    return sinks.written_lines(out.select("seq", "count", "word", "frequency_sum"), "rolling-sum",
                               tuple_line("count", "word", "frequency_sum"))


WORD_RECORD_ROLLING_REDUCE_JOB_SQL = """
SELECT seq, count, first_value(word) OVER (PARTITION BY count ORDER BY seq) AS word,
       CAST(sum(frequency) OVER (PARTITION BY count ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS frequency_sum
FROM word_records
"""


def run_word_record_rolling(spark: SparkSession, input_path: str, output_path: str, job: str) -> str:
    """Append every emitted row of the rolling max or rolling reduce job to a text sink."""
    records = tables.read_table(spark, input_path, tables.schemas.WORD_RECORDS)
    if job == "max":
        out = rolling.rolling_on_first(records, ["word"], "seq", "frequency", ["count", "word"], kind="max")
        line = tuple_line("count", "word", "frequency")
    else:
        out = rolling.rolling_on_first(records, ["count"], "seq", "frequency", ["count", "word"],
                                       kind="sum", out="frequency_sum")
        line = tuple_line("count", "word", "frequency_sum")
    return sinks.write_text(out, output_path, line, mode="append")


def word_record_rolling_max_by(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    """Per word, for every record, the whole record with the highest frequency so far."""
    best = rolling.rolling_best(_records(spark, data_dir), ["word"], "seq", "frequency",
                                ["count", "frequency"], **plan)
    return best.select("seq", "best_seq", F.col("best_count").alias("count"), "word",
                       F.col("best_frequency").alias("frequency"))


WORD_RECORD_ROLLING_MAX_BY_SQL = """
WITH b AS (SELECT seq, word,
             max({'v': frequency, 'o': -seq, 's': seq, 'c': count})
               OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best FROM word_records)
SELECT seq, best.s AS best_seq, best.c AS count, word, best.v AS frequency FROM b
"""


def word_record_rolling_average(spark: SparkSession, data_dir: str, **plan) -> DataFrame:
    out = rolling.rolling_int_average(_records(spark, data_dir), ["word"], "seq", "frequency",
                                      out="avg_frequency", **plan)
    return out.select("seq", "word", "avg_frequency")


WORD_RECORD_ROLLING_AVERAGE_SQL = """
SELECT seq, word,
       CAST(trunc(sum(frequency) OVER w / count(frequency) OVER w) AS BIGINT) AS avg_frequency
FROM word_records WINDOW w AS (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def render_word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record in its printed form MyWordCount{count=C, word='W', frequency=F}."""
    return sinks.written_lines(_records(spark, data_dir).select("seq", word_record_line().alias("text")), "records")


RENDER_WORD_RECORDS_SQL = """
SELECT seq, 'MyWordCount{count=' || count || ', word=''' || coalesce(word, 'null')
       || ''', frequency=' || frequency || '}' AS text
FROM word_records
"""


def run_render_word_records(spark: SparkSession, input_path: str, output_path: str) -> str:
    records = tables.read_table(spark, input_path, tables.schemas.WORD_RECORDS)
    return sinks.write_text(records.select(word_record_line().alias("text")), output_path)
