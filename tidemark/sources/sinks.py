"""Sinks for finished results: Parquet tables and plain text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_text(df: DataFrame, path: str, text: str | Column = "text", mode: str = "overwrite") -> str:
    """Write one line per row, taken from the string column ``text``."""
    col = F.col(text) if isinstance(text, str) else text
    df.select(col.alias("value")).write.mode(mode).text(path)
    return path


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a new folder of the session's work root and return what was written."""
    path = write_table(df, fresh_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_lines(df: DataFrame, name: str, text: str | Column = "text") -> DataFrame:
    """Write ``df`` as a table and its ``text`` as lines beside it; return the table."""
    table = written_table(df, f"{name}-rows")
    write_text(table, fresh_dir(df.sparkSession, f"{name}-text"), text)
    return table


def input_state(spark: SparkSession, path: str) -> str:
    """A short name for the files under ``path`` as they are now: it changes when one is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
                     .alias("sum")).first()
    return f"{mark['n']}-{mark['sum'] or 0}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_once(spark: SparkSession, df: DataFrame, output_path: str, checkpoint_path: str, input_path: str) -> str:
    """Write ``df`` as a table unless this job already finished writing it from the same input files.

    A finished run records itself under ``checkpoint_path``; rerunning a job
    after it completed (say, when a later step of a pipeline failed) then
    costs nothing instead of recomputing and rewriting the output.
    """
    marker = f"{checkpoint_path.rstrip('/')}/written-{input_state(spark, input_path)}"
    if is_complete(spark, marker) and is_complete(spark, output_path):
        return output_path
    write_table(df, output_path)
    spark.createDataFrame([(output_path,)], "output string").write.mode("overwrite").json(marker)
    return output_path
