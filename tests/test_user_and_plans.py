"""User functions equal their built-in twins; plans keep full rows off single partitions."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.operators.transforms import filter_rows
from tidemark.sources import tables
from tidemark.jobs import sensors, text, user, words
from tidemark.plans import prefix


def data_dir():
    return os.path.join(data_root(), "odd")


def multiset(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()), key=repr)


def test_user_scalar_function_equals_builtin_twin(spark):
    got = user.user_scalar_function(spark, data_dir())
    records = spark.read.parquet(os.path.join(data_dir(), "word_records.parquet"))
    twin = records.filter(F.col("frequency") > 0).groupBy(
        F.lower(F.trim(F.col("word"))).alias("word_key")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("frequency").cast("bigint")).alias("frequency_total"))
    assert multiset(got) == multiset(twin)


def test_user_flat_map_equals_space_tokens(spark):
    got = user.user_flat_map(spark, data_dir())
    twin = text.tokenize_space_tokens(spark, data_dir())
    assert multiset(got) == multiset(twin)


def test_user_fold_equals_rolling_reduce(spark):
    got = user.user_fold_per_key(spark, data_dir())
    twin = words.word_record_rolling_reduce_job(spark, data_dir())
    assert multiset(got) == multiset(twin.select("seq", "count", "word", "frequency_sum"))


def test_keyed_noop_emits_nothing(spark):
    out = words.word_record_keyed_noop_job(spark, data_dir())
    assert out.columns == ["count", "word", "frequency"]
    assert out.count() == 0


def test_weighted_sample_is_repeatable_and_in_range(spark):
    a = text.weighted_token_sample(spark, data_dir())
    b = text.weighted_token_sample(spark, data_dir())
    assert multiset(a) == multiset(b)
    n = text.word_table(spark.read.parquet(os.path.join(data_dir(), "text_lines.parquet"))).count()
    kept = a.count()
    assert abs(kept - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    assert a.filter((F.col("weight") < 0) | (F.col("weight") >= 0.1)).count() == 0


def test_distinct_word_estimate_within_two_percent(spark):
    est = text.approx_distinct_words(spark, data_dir()).first()["distinct_words"]
    exact = text.word_count_lowercase(spark, data_dir()).count()
    assert abs(est - exact) <= 0.02 * exact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_prefix_moves_no_full_rows_to_one_partition(spark):
    out = sensors.sensor_running_max_by(spark, data_dir(), rows_per_bucket=97)
    plan = _plan(out)
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unkeyed_prefix_gathers_only_bucket_partials(spark):
    out = sensors.sensor_watermark_trace(spark, data_dir(), rows_per_bucket=97)
    lines = [line.strip(" :+-") for line in _plan(out).splitlines()]
    # Rows are partitioned by arrival bucket; the one single-partition exchange
    # carries per-bucket partials (an aggregate), never rows.
    assert any(line.startswith("Exchange hashpartitioning(_pbucket") for line in lines)
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert lines[i + 1].startswith("HashAggregate")


def test_filters_and_columns_reach_the_scan(spark):
    out = sensors.sensor_hourly_average(spark, data_dir())
    plan = _plan(out)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:bigint,event_time:bigint>" in scan
    out = filter_rows(tables.word_records(spark, data_dir()), F.col("count") <= 1)  # the job returns what it wrote
    scan = [line for line in _plan(out).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(count), LessThanOrEqual(count,1)]" in scan


def test_far_off_seq_leaves_buckets_even(spark):
    seqs = spark.range(10_000).select(F.when(F.col("id") == 7, 1 << 60).otherwise(F.col("id")).alias("seq"))
    layout = prefix.arrival_layout(seqs, [], "seq", rows_per_bucket=500)
    sizes = [r["count"] for r in prefix._bucketed(seqs, "seq", layout).groupBy(prefix.BUCKET).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 600
    ran = prefix.with_running(seqs, [], "seq", [prefix.running_count("n")], layout=layout)
    assert ran.where("n != seq + IF(seq < 7, 1, 0) AND seq < 10000").count() == 0
    assert ran.where("seq > 10000").first()["n"] == 10_000


def test_only_frequent_keys_are_split(spark):
    rows = spark.range(20_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"))
    layout = prefix.arrival_layout(rows, ["k"], "seq", rows_per_bucket=1000)
    assert layout.frequent == [spark.range(1).select(F.xxhash64(F.lit(-1).cast("bigint"))).first()[0]]
    assert not prefix.arrival_layout(rows.where("k >= 0"), ["k"], "seq", rows_per_bucket=1000).frequent
    ran = prefix.with_running(rows, ["k"], "seq", [prefix.running_count("n")], layout=layout)
    assert ran.where("n != IF(k = -1, seq div 3 + 1, 1)").count() == 0
    assert ran.count() == 20_000
