"""What keeps streaming jobs within bounds as their input grows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.dedup import first_arrivals
from tidemark.operators.user import KeyedProcessor, fold_per_key, keyed_process
from tidemark.operators.windows import sliding_best, tumbling_best
from tidemark.plans import prefix
from tidemark.plans.prefix import running_max, with_running
from tidemark.sources import schemas
from tidemark.streaming import alerts, hours
from tidemark.streaming.jobs import run_kv_running_total, run_kv_sliding_window
from tidemark.streaming.silence import new_readings


def test_sliding_windows_are_made_after_the_last_exchange(spark):
    rows = spark.range(100).select(F.timestamp_seconds("id").alias("at"), F.col("id").alias("seq"), F.lit(1).alias("value"))
    best = sliding_best(rows, [], "at", "10 seconds", "1 second", "value", "seq", ["seq"])
    assert "hashpartitioning(_ws" not in best._jdf.queryExecution().executedPlan().toString()
    assert {(r["window_start"].timestamp(), r["seq"]) for r in best.collect()} == {(s, max(s, 0)) for s in range(-9, 100)}


def test_repeated_deliveries_count_once_without_stream_state(spark, scratch):
    lines = [(i, f"k,{i}") for i in range(6)]
    for part in (lines[:4], lines[2:]):
        (spark.createDataFrame(part, "seq bigint, line string").withColumn("received_at", F.timestamp_seconds("seq"))
         .select(*schemas.KV_LINES.names).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    run_kv_sliding_window(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    delivered = spark.read.parquet(f"{scratch}/out/delivered")
    assert sorted(r["seq"] for r in delivered.collect()) == list(range(6))
    assert not os.path.exists(f"{scratch}/ck/state")


def exchanges(df):
    """The exchanges of the plan that is run, the last one first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_rows_of_packed_files_are_dealt_before_the_best_is_found(spark):
    rows = spark.range(400).select(F.timestamp_seconds("id").alias("at"), F.col("id").alias("seq"), (F.col("id") % 7).alias("value"),
                                   (F.col("id") % 3).cast("string").alias("key"))
    for keys, dealt in (([], "seq"), (["key"], "key")):
        best = tumbling_best(rows, keys, "at", "1 minute", "value", "seq", ["seq"], packed=True)
        assert exchanges(best)[-1].startswith(dealt) and len(exchanges(best)) == 2 - len(keys)
        plain = tumbling_best(rows, keys, "at", "1 minute", "value", "seq", ["seq"])
        assert sorted(best.collect()) == sorted(plain.collect())


def test_repeated_tuples_are_looked_for_among_evenly_dealt_rows(spark):
    rows = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, None, 5)], "seq bigint, id string, value int")
    once = first_arrivals(rows, ["id", "value"])
    assert exchanges(once)[-1].startswith("seq")
    assert {tuple(r) for r in once.collect()} == {(1, "a", None), (2, None, 5)}


def test_copies_are_dropped_by_the_sort_that_orders_them(spark):
    rows = spark.createDataFrame([(s, k, s) for s in range(40) for k in ("a", None)[s % 2:s % 2 + 1]] * 2, "seq bigint, key string, n bigint")
    for keys, size in ((["key"], 1 << 16), (["key"], 5), ([], 5)):
        ran = with_running(rows, keys, "seq", [running_max("top", F.col("n"), exclusive=True)], size, distinct_order=True)
        assert "Aggregate(keys=[seq" not in ran._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in ran.select("seq", "top").collect()} == {
            (s, s - (2 if keys else 1) if s >= (2 if keys else 1) else None) for s in range(40)}
        assert ran.count() == 40


def test_running_totals_parse_a_batch_once(spark, scratch, monkeypatch):
    kept = []
    with_running_ = prefix.with_running
    monkeypatch.setattr(prefix, "with_running", lambda df, *rest: kept.append(df.storageLevel.useMemory) or with_running_(df, *rest))
    (spark.createDataFrame([(i, f"k,{i}") for i in range(4)], "seq bigint, line string").withColumn("received_at", F.timestamp_seconds("seq"))
     .select(*schemas.KV_LINES.names).coalesce(1).write.parquet(f"{scratch}/in"))
    totals = run_kv_running_total(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert kept == [True] and sorted(r["running_total"] for r in totals.collect()) == [0, 1, 3, 6]


def test_new_readings_look_for_frequent_sensors_in_the_rows_given(spark, monkeypatch):
    looked = []
    layout_of = prefix.arrival_layout
    monkeypatch.setattr(prefix, "arrival_layout", lambda df, *rest: looked.append(df.columns) or layout_of(df, *rest))
    kept = spark.createDataFrame([(1, "a", 5), (2, "a", 4), (3, None, 9)], "seq bigint, id string, event_time bigint")
    assert {r["seq"] for r in new_readings(kept, None).collect()} == {1, 3}
    assert looked == [kept.columns] * 2


def frequent_key(spark):
    """Rows of which nine in ten have one key and the others none."""
    return spark.range(3000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 > 0, "a").alias("key"), F.lit(1).alias("n")).repartition(3)


NUMBERED = {(s, s // 10 + 1 if s % 10 == 0 else s - s // 10) for s in range(3000)}


def test_no_task_sorts_all_rows_of_a_frequent_key(spark):
    rows = frequent_key(spark)
    made = fold_per_key(rows, ["key"], "seq", lambda total, row: {**total, "n": total["n"] + row["n"]}, rows.schema)
    assert [e.split("#")[0] for e in exchanges(made)] == ["group"]
    assert {(r["seq"], r["n"]) for r in made.collect()} == NUMBERED


class Places(KeyedProcessor):
    """Numbers the rows of a key."""

    def process(self, key, row):
        self.state["n"] = self.state.get("n", 0) + 1
        assert set(row) == {"seq", "key", "n"}
        yield {**row, "n": self.state["n"]}


def test_a_processor_reads_a_frequent_key_in_packed_runs(spark):
    rows = frequent_key(spark)
    made = keyed_process(rows, ["key"], Places, rows.schema, "seq")
    assert {(r["seq"], r["n"]) for r in made.collect()} == NUMBERED
    unordered = keyed_process(rows, ["key"], Places, rows.schema)
    assert [e.split("#")[0] for e in exchanges(unordered)] == ["group"]
    assert sorted(r["n"] for r in unordered.collect() if r["key"]) == list(range(1, 2701))


@pytest.mark.parametrize("module, run", [(hours, hours.run_sensor_hours), (alerts, alerts.run_sensor_alerts)])
def test_copies_in_a_batch_are_dropped_where_watermarks_sort_it(spark, scratch, monkeypatch, module, run):
    sizes, fresh = [], module.fresh_rows
    monkeypatch.setattr(module, "fresh_rows", lambda store, batch, n: sizes.append(batch.count()) or fresh(store, batch, n))
    for part in ([1, 2, 2, 5], [2, 3, 3, 6, 6]):
        (spark.createDataFrame([(s, "a", 20 + s, s * 1000) for s in part], "seq bigint, id string, temperature bigint, event_time bigint")
         .select(*schemas.SENSOR_READINGS.names).coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    found = run(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1).collect()
    assert sizes == [4, 4]
    assert [r["seq"] for r in spark.read.parquet(f"{scratch}/out/late").collect()] == [3]
    assert [r["readings"] if module is hours else r["armed_seq"] for r in found] == [4 if module is hours else 2]
