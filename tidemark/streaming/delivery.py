"""Deliver a stream to a caller's sink that takes each batch whole or not at all.

The sink is a Spark Python data source with a stream writer: tasks hand over
their rows with ``write``, and Spark then calls ``commit`` once for the batch, or
``abort`` if a task failed. ``BatchFolder`` is such a sink for a shared folder.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidemark.session import fresh_dir, ship_package, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import run_to_end
from tidemark.streaming.sources import replay

ORDER_ROW = "payroll_id bigint, shop_id int, entries bigint, amount bigint"


@dataclass
class Staged(WriterCommitMessage):
    """The file that a task wrote, if it had rows."""

    file: str | None


class BatchFolderWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def _at(self, name: str) -> tuple[fs.FileSystem, str]:
        files, root = fs.FileSystem.from_uri(self.path)
        return files, f"{root}/{name}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        name, out = f"files/{uuid.uuid4().hex}.parquet", None
        files, path = self._at(name)
        for batch in iterator:
            if batch.num_rows:
                if out is None:
                    files.create_dir(path.rsplit("/", 1)[0])
                    out = pq.ParquetWriter(path, batch.schema, filesystem=files)
                out.write_batch(batch)
        if out is None:
            return Staged(None)
        out.close()
        return Staged(name)

    def commit(self, messages: list[Staged | None], batchId: int) -> None:
        """List the batch's files; the list appears at once, and a batch delivered again replaces its own."""
        listed = [m.file for m in messages if m and m.file]
        files, final = self._at(f"batches/{batchId}.json")
        _, new = self._at(f"new/{uuid.uuid4().hex}.json")
        for path in (final, new):
            files.create_dir(path.rsplit("/", 1)[0])
        with files.open_output_stream(new) as out:
            out.write(json.dumps(listed).encode())
        files.move(new, final)

    def abort(self, messages: list[Staged | None], batchId: int) -> None:
        """Remove what the batch's other tasks have handed over."""
        for message in messages:
            if message and message.file:
                files, path = self._at(message.file)
                files.delete_file(path)


class BatchFolder(DataSource):
    """A shared folder whose readers see each delivered batch whole or not at all; option ``path`` names it."""

    @classmethod
    def name(cls) -> str:
        return "batch_folder"

    def streamWriter(self, schema: StructType, overwrite: bool) -> BatchFolderWriter:
        return BatchFolderWriter(self.options["path"])


def delivered_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that a ``BatchFolder`` shows."""
    lists = spark.read.text(f"{path}/batches").collect()
    files = [f"{path}/{name}" for row in lists for name in json.loads(row[0])]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def deliver(stream: DataFrame, sink: type[DataSource], options: Mapping[str, str], checkpoint_path: str) -> None:
    """Hand the rows of ``stream`` to ``sink``, batch by batch, until its present end.

    A batch that fails is aborted and, when the job is started again, delivered
    anew under the same batch id. It may also be delivered again after it was
    committed, so a sink keeps one copy for each id.
    """
    spark = stream.sparkSession
    ship_package(spark)
    # The sink's code travels by value, as Spark loads it in workers that don't see shipped files.
    for kind in sink.__mro__:
        if kind.__module__.split(".")[0] not in ("abc", "builtins", "pyspark", "__main__"):
            cloudpickle.register_pickle_by_value(sys.modules[kind.__module__])
    spark.dataSource.register(sink)
    run_to_end(stream.writeStream.format(sink.name()).options(**options).option("checkpointLocation", checkpoint_path))


def payment_orders(payrolls: DataFrame) -> DataFrame:
    """One order per payroll and shop: its number of entries with a shop and a salary, and their total.

    A payroll is one row, so this needs neither state nor an exchange, on streams too.
    """
    complete = F.filter("employments", lambda e: e["shop_id"].isNotNull() & e["salary"].isNotNull())
    pays = payrolls.select("payroll_id", complete.alias("_all"))
    zero = F.lit(0).cast("bigint")
    orders = F.transform(F.array_distinct(F.transform("_all", lambda e: e["shop_id"])), lambda shop: F.struct(
        shop.alias("shop_id"), F.size(F.filter("_all", lambda e: e["shop_id"] == shop)).cast("bigint").alias("entries"),
        F.aggregate("_all", zero, lambda total, e: total + F.when(e["shop_id"] == shop, e["salary"].cast("bigint")).otherwise(zero))
        .alias("amount")))
    return pays.select("payroll_id", F.inline(orders))


def run_payroll_delivery(spark: SparkSession, input_path: str, checkpoint_path: str, sink: type[DataSource],
                         options: Mapping[str, str], files_per_trigger: int | None = None) -> None:
    """Deliver the payment orders of a stream of payrolls to the caller's ``sink``."""
    deliver(payment_orders(replay(spark, input_path, schemas.PAYROLLS, files_per_trigger)), sink, options, checkpoint_path)


def payroll_delivery_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "payroll-delivery")
    run_payroll_delivery(spark, table_path(data_dir, "payrolls"), f"{base}/checkpoint", BatchFolder, {"path": f"{base}/orders"})
    return delivered_batches(spark, f"{base}/orders", ORDER_ROW)


PAYROLL_DELIVERY_SQL = """
WITH e AS (SELECT payroll_id, unnest(employments) AS e FROM payrolls)
SELECT payroll_id, e.shop_id AS shop_id, count(*) AS entries, CAST(sum(CAST(e.salary AS BIGINT)) AS BIGINT) AS amount
FROM e WHERE e.shop_id IS NOT NULL AND e.salary IS NOT NULL GROUP BY payroll_id, e.shop_id
"""
