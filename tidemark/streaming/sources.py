"""Streaming sources: stored tables replayed as streams, and folders of numbered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Files are read however old they are; Spark's default passes over files a week older than the newest.
ANY_AGE = "36500d"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def replay(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None,
           bytes_per_trigger: int | None = None) -> DataFrame:
    """Read stored Parquet (a file or a folder that grows) as a stream with a declared schema.

    ``files_per_trigger`` bounds each micro-batch, or else ``bytes_per_trigger`` does; files are taken oldest first.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(stream_path(spark, path))


FILE_NO_SHIFT = 32
#: Bytes of text in a micro-batch whose order doesn't matter: many small files share one.
LINE_BATCH_BYTES = 256 << 20


def line_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
               bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of a folder of numbered text files: file_no, split_start, line.

    The file number is the digits of the file name. Lines end at newlines, and
    one carriage return before it is dropped. Large files are read in several
    splits, each by its own task; ``with_line_numbers`` puts them together.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.text(folder).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)", 1).cast("bigint").alias("file_no"),
        F.col("_metadata.file_block_start").alias("split_start"), F.regexp_replace("value", r"\r\z", "").alias("line"))


def with_line_numbers(batch: DataFrame) -> DataFrame:
    """Number the lines of a batch of ``line_files``: file_no, line_no, arrival = file_no * 2^32 + line_no, line.

    A task reads a split's lines in order, so a line's place in its file is its
    place in the split plus the number of lines in the file's earlier splits. Only
    these counts, one for each split, are gathered by file.
    """
    read = batch.select("*", F.monotonically_increasing_id().alias("_at"))
    splits = read.groupBy("file_no", "split_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_no").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_no", "split_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = read.join(starts, ["file_no", "split_start"]).withColumn("line_no", F.col("_at") + F.col("_shift"))
    return numbered.select("file_no", "line_no", (F.shiftleft("file_no", FILE_NO_SHIFT) + F.col("line_no")).alias("arrival"), "line")
