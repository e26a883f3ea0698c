"""Bounded tables read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import table_path
from tidemark.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail when the stored schema differs from the declared one.

    Only the file footers are read; the comparison ignores nullability, which
    Parquet writers do not record consistently.
    """
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(f"{path}: stored {_shape(stored)} != declared {_shape(schema)}")


def read_table(spark: SparkSession, path: str, schema: StructType, strict: bool = True) -> DataFrame:
    """Read a Parquet table with ``schema``; with ``strict`` refuse a mismatch first."""
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read one of the known feeds (``sensor_readings``, ``kv_lines``, ...) from a data folder."""
    return read_table(spark, table_path(data_dir, name), schemas.BY_NAME[name], strict)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "sensor_readings")


def kv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "kv_lines")


def word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "word_records")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "text_lines")


def payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "payrolls")
