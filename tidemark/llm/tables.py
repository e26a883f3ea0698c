"""Intermediate tables that every executor can read again after a loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import fresh_dir, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back, which ends its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))
