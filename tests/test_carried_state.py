"""What streams carry and read in pieces: state tables in parts, and lines of files that several tasks read."""

import os

import pytest

from tidemark.streaming.jobs import run_line_ingest
from tidemark.streaming.store import BatchStore, KeyedState


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    def table():
        return KeyedState(BatchStore(spark, scratch), "t", "k int, v string", ["k"], part=spark_part)

    from pyspark.sql import functions as F
    spark_part = F.floor(F.col("k") / 10)
    state = table()
    for batch, rows in enumerate([[(1, "a"), (11, "a"), (None, "a")], [(2, "b")], [(1, "c")], [(2, "d")]]):
        new = spark.createDataFrame(rows, "k int, v string")
        before = state.of(new, batch)
        state.save(batch, before.join(new.select("k"), "k", "left_anti").unionByName(new))
    assert sorted(map(tuple, state.all().collect()), key=repr) == [(1, "c"), (11, "a"), (2, "d"), (None, "a")]
    folder = f"{scratch}/state/t"
    parts = {v: sorted(p for p in os.listdir(f"{folder}/{v}") if p.startswith("_part")) for v in os.listdir(folder) if v.startswith("v=")}
    assert parts == {"v=0": ["_part=1", "_part=None"], "v=1": [], "v=2": ["_part=0"], "v=3": ["_part=0"]}
    # A batch that runs again sees what it saw before.
    again = spark.createDataFrame([(2, "d")], "k int, v string")
    assert sorted(map(tuple, table().of(again, 3).collect())) == [(1, "c"), (2, "b")]


@pytest.fixture()
def small_splits(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_lines_of_large_files_keep_their_numbers(spark, scratch, small_splits):
    """Files of many splits, with carriage returns, empty lines and a last line without newline; later files come later."""
    os.makedirs(f"{scratch}/in")
    want = []
    for number, count in ((3, 900), (12, 1), (4, 400)):
        lines = [f"line {i} " + "é" * (i % 50) + "\r" * (i % 3) if i % 7 else "" for i in range(count)]
        with open(f"{scratch}/in/f{number}.txt", "w", newline="") as f:
            f.write("\n".join(lines) + "\n" * (number % 2))
        want += [(number, i, (number << 32) + i, line.removesuffix("\r")) for i, line in enumerate(lines) if line or number % 2 or i < count - 1]
        got = run_line_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 20
