"""Jobs over lines of text: tokenising, word counts, sampling and export.

Two tokenisers: ``space_tokens`` splits on U+0020 only and keeps everything
else (a raw word count); ``word_tokens`` lower-cases by full Unicode rules and
splits on runs of characters other than ASCII letters, digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.random import uniform_weight
from tidemark.functions.render import tuple_line
from tidemark.functions.text import space_tokens, word_tokens
from tidemark.sources import sinks, tables

SAMPLE_RATE = 0.1
# Relative standard error asked of the distinct-word estimate.
DISTINCT_RSD = 0.01


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.text_lines(spark, data_dir)


def token_table(lines: DataFrame) -> DataFrame:
    """``seq, pos, token``: every space-split token with its 1-based place in the line."""
    return lines.select("seq", F.posexplode(space_tokens("line")).alias("_p", "token")).select(
        "seq", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def word_table(lines: DataFrame) -> DataFrame:
    """``seq, pos, word``: every lower-case word with its 1-based place among the line's words."""
    return lines.select("seq", F.posexplode(word_tokens("line")).alias("_p", "word")).select(
        "seq", (F.col("_p") + 1).cast("int").alias("pos"), "word")


def tokenize_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_table(_lines(spark, data_dir))


# DuckDB statement of the space split (string_split keeps trailing empties, so strip them first).
_SPACE_TOKENS_CTE = """
WITH t AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                            ELSE string_split(rtrim(line, ' '), ' ') END AS tokens FROM text_lines),
tok AS (SELECT seq, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS pos, unnest(tokens) AS token FROM t)
"""

TOKENIZE_SPACE_TOKENS_SQL = _SPACE_TOKENS_CTE + "SELECT seq, pos, token FROM tok"


def space_word_counts(lines: DataFrame) -> DataFrame:
    """``word, count`` over space-split tokens; the empty token is a word like any other."""
    return lines.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def word_count_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.written_table(space_word_counts(_lines(spark, data_dir)), "word-count")


WORD_COUNT_BATCH_JOB_SQL = _SPACE_TOKENS_CTE + "SELECT token AS word, count(*) AS count FROM tok GROUP BY token"


def run_word_count(spark: SparkSession, input_path: str, output_path: str, checkpoint_path: str) -> DataFrame:
    """Read lines with the declared schema, count space-split tokens, write the counts as a table.

    A rerun with the same checkpoint location after a finished run returns the
    written table without recounting, unless the input's files have changed.
    """
    lines = tables.read_table(spark, input_path, tables.schemas.TEXT_LINES)
    sinks.write_once(spark, space_word_counts(lines), output_path, checkpoint_path, input_path)
    return spark.read.parquet(output_path)


def text_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The space-split word counts as '(word,count)' lines."""
    counts = space_word_counts(_lines(spark, data_dir))
    return sinks.written_lines(counts.select(tuple_line("word", "count").alias("text")), "word-count")


TEXT_FILE_EXPORT_SQL = _SPACE_TOKENS_CTE + """
SELECT '(' || token || ',' || count(*) || ')' AS text FROM tok GROUP BY token
"""


def run_text_file_export(spark: SparkSession, input_path: str, output_path: str) -> str:
    lines = tables.read_table(spark, input_path, tables.schemas.TEXT_LINES)
    counts = space_word_counts(lines)
    return sinks.write_text(counts, output_path, tuple_line("word", "count"))


def lowercase_word_counts(lines: DataFrame) -> DataFrame:
    return word_table(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowercase_word_counts(_lines(spark, data_dir))


_WORDS_CTE = """
WITH t AS (SELECT seq, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')
                  AS words FROM text_lines),
w AS (SELECT seq, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM t)
"""

WORD_COUNT_LOWERCASE_SQL = _WORDS_CTE + "SELECT word, count(*) AS count FROM w GROUP BY word"


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word with the most occurrences; ties go to the word seen first by (seq, pos).

    Two aggregates: per word (count, first place), then one global maximum over
    the per-word rows, which is combined partially before its single final task.
    """
    words = word_table(_lines(spark, data_dir))
    per_word = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct("seq", "pos")).alias("first"))
    rank = F.struct(F.col("count"), (-F.col("first.seq")).alias("s"), (-F.col("first.pos")).alias("p"),
                    F.col("word"))
    top = per_word.agg(F.max(rank).alias("_top"))
    return top.filter(F.col("_top").isNotNull()).select(
        F.col("_top.word").alias("word"), F.col("_top.count").alias("count"))


MOST_FREQUENT_WORD_SQL = _WORDS_CTE + """
SELECT word, count(*) AS count FROM w GROUP BY word
ORDER BY count(*) DESC, min((seq, pos)) LIMIT 1
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct lower-case words (1% relative standard error)."""
    words = word_table(_lines(spark, data_dir))
    return words.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("bigint").alias("distinct_words"))


def weighted_token_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Every word occurrence with a uniform [0, 1) weight; occurrences below 0.1 are kept.

    The weight is a hash of (seq, pos, seed), so a recomputed partition draws
    the same weights and a retried task cannot change the sample.
    """
    words = word_table(_lines(spark, data_dir))
    weighted = words.withColumn("weight", uniform_weight(seed, "seq", "pos"))
    return weighted.filter(F.col("weight") < SAMPLE_RATE)
