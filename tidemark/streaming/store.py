"""Per-batch outputs and versioned state for ``foreachBatch`` jobs, idempotent by batch id.

A micro-batch may run again after a failure, with the same id and the same
input. Everything it writes is therefore addressed by its batch id and written
with overwrite: outputs to ``<root>/<name>/batch_id=<n>``, carried state to
``<root>/state/<name>/v=<n>``. A batch reads the newest state version older
than itself, so a replayed batch sees exactly what it saw the first time. Only
the last two versions can be needed; a run deletes older ones that it wrote.

``KeyedState`` keeps large tables in parts, of which a batch reads and rewrites
only those that its keys fall in.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATE_PARTS = 32


class BatchStore:
    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        """With a stream's ``checkpoint`` folder, refuse an output folder that holds the results of another stream."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, list[int]] = {}
        self._own: set[str] = set()
        if checkpoint:
            (state, fs), (begun, its_fs) = self._fs(f"{self.root}/state"), self._fs(checkpoint)
            if fs.exists(state) and not its_fs.exists(begun):
                raise ValueError(f"{self.root} holds results of another checkpoint; choose a new output folder")

    # --- filesystem -----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []

    def _remove_own(self, path: str) -> None:
        """Delete a folder or file if this object wrote it."""
        if path in self._own:
            self._own.remove(path)
            p, fs = self._fs(path)
            fs.delete(p, True)

    def _versions(self, name: str) -> list[int]:
        """Completed state versions (those whose write left a ``_SUCCESS`` marker), looked up once."""
        if name not in self._known:
            base = f"{self.root}/state/{name}"
            found = [int(c[2:]) for c in self._children(base) if c.startswith("v=")]
            self._known[name] = sorted(v for v in found if "_SUCCESS" in self._children(f"{base}/v={v}"))
        return self._known[name]

    # --- state ----------------------------------------------------------
    def previous(self, name: str, batch_id: int, schema: StructType | str) -> DataFrame:
        """The newest saved version of state ``name`` older than ``batch_id`` (empty if none)."""
        older = [v for v in self._versions(name) if v < batch_id]
        if not older:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(self._schema(schema)).parquet(f"{self.root}/state/{name}/v={older[-1]}")

    def latest(self, name: str, schema: StructType | str) -> DataFrame:
        return self.previous(name, 1 << 62, schema)

    def save(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write version ``batch_id`` of a small state table."""
        path = f"{self.root}/state/{name}/v="
        older = [v for v in self._versions(name) if v < batch_id]
        df.write.mode("overwrite").parquet(f"{path}{batch_id}")
        self._own.add(f"{path}{batch_id}")
        for v in older[:-1]:
            self._remove_own(f"{path}{v}")
        self._known[name] = [*older[-1:], batch_id]

    # --- outputs --------------------------------------------------------
    def replace_parts(self, name: str, df: DataFrame, part: str) -> None:
        """Write compressed text lines by ``part``, replacing the parts that occur in ``df`` and no others."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip").partitionBy(part)
         .text(f"{self.root}/{name}"))

    def emit(self, name: str, batch_id: int, df: DataFrame, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(f"{self.root}/{name}/batch_id={batch_id}")

    def begun(self, name: str, batch_id: int) -> bool:
        """Whether a batch before ``batch_id`` has emitted ``name``."""
        return any(int(c[9:]) < batch_id for c in self._children(f"{self.root}/{name}") if c.startswith("batch_id="))

    def output(self, name: str, schema: StructType | str, before: int = 1 << 62) -> DataFrame:
        """Everything emitted under ``name`` by all batches, or those ``before`` one (without the batch id)."""
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(self._schema(schema)).parquet(f"{self.root}/{name}").where(F.col("batch_id") < before).drop("batch_id")

    def _schema(self, schema: StructType | str) -> StructType:
        if isinstance(schema, StructType):
            return schema
        return self.spark.createDataFrame([], schema).schema


class KeyedState:
    """A state table of any size, of which a batch reads and rewrites only the parts that its keys fall in.

    ``part`` gives a row's part from its key columns, say the hour of a window;
    by default keys are spread over ``STATE_PARTS`` parts by their hash. A list of
    the version that holds each part is written last, so a version counts once
    it is complete.
    """

    def __init__(self, store: BatchStore, name: str, schema: StructType | str, keys: Sequence[str], part: Column | None = None):
        self.store, self.name, self.schema = store, name, store._schema(schema)
        self.base = f"{store.root}/state/{name}"
        self.part = (F.pmod(F.xxhash64(*keys), F.lit(STATE_PARTS)) if part is None else part).cast("string")
        self.lists: dict[int, dict[str, int]] | None = None
        self.touched: set[str] = set()

    def _lists(self) -> dict[int, dict[str, int]]:
        if self.lists is None:
            ids = sorted(int(c[6:-5]) for c in self.store._children(self.base) if c.startswith("parts-"))
            self.lists = {i: json.loads(self.store.spark.read.text(f"{self.base}/parts-{i}.json").first()[0]) for i in ids[-2:]}
        return self.lists

    def _read(self, held: dict[str, int]) -> DataFrame:
        paths = [f"{self.base}/v={v}/_part={p}" for p, v in sorted(held.items())]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _before(self, batch_id: int) -> dict[str, int]:
        older = [i for i in self._lists() if i < batch_id]
        return self._lists()[max(older)] if older else {}

    def begun(self, batch_id: int) -> bool:
        """Whether anything was saved before ``batch_id``."""
        return bool(self._before(batch_id))

    def written(self, batch_id: int) -> DataFrame:
        """The parts that ``batch_id`` has written, whole."""
        return self._read({p: v for p, v in self._lists()[batch_id].items() if v == batch_id})

    def of(self, rows: DataFrame, batch_id: int, also: Callable[[str], bool] = lambda part: False) -> DataFrame:
        """What was saved before ``batch_id`` in all parts that keys of ``rows`` fall in, and in those that ``also`` accepts."""
        before = self._before(batch_id)
        if not before:
            self.touched = set()
            return self._read({})
        self.touched = {str(r[0]) for r in rows.select(self.part).distinct().collect()} | {p for p in before if also(p)}
        return self._read({p: v for p, v in before.items() if p in self.touched})

    def save(self, batch_id: int, df: DataFrame) -> None:
        """Replace the parts that ``of`` has last given by ``df``."""
        before, version = self._before(batch_id), f"{self.base}/v={batch_id}"
        (df.select(*self.schema.names).withColumn("_part", F.coalesce(self.part, F.lit("None"))).repartition("_part")
         .write.mode("overwrite").partitionBy("_part").parquet(version))
        written = {c[6:]: batch_id for c in self.store._children(version) if c.startswith("_part=")}
        held = {p: v for p, v in before.items() if p not in self.touched} | written
        path, fs = self.store._fs(f"{self.base}/parts-{batch_id}.json")
        out = fs.create(path, True)
        out.write(bytearray(json.dumps(held).encode()))
        out.close()
        self.store._own |= {f"{self.base}/parts-{batch_id}.json", *(f"{version}/_part={p}" for p in written)}
        older = sorted(i for i in self._lists() if i < batch_id)
        for i in older[:-1]:
            for p, v in self._lists()[i].items():
                if v not in (before.get(p), held.get(p)):
                    self.store._remove_own(f"{self.base}/v={v}/_part={p}")
            self.store._remove_own(f"{self.base}/parts-{i}.json")
        self.lists = {i: self._lists()[i] for i in older[-1:]} | {batch_id: held}

    def all(self) -> DataFrame:
        """The whole table as last saved."""
        return self._read(self._before(1 << 62))
