"""The bucketed prefix equals a plain per-key window on random inputs.

Inputs are drawn with a hot key, null keys, null values, gaps in seq and
delivered copies, and buckets from one row to the whole table.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import prefix

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(-50, 50)),
              st.integers(1, 7)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, bucket_rows=st.integers(1, 70), copies=st.lists(st.integers(0, 59), max_size=5))
def test_bucketed_prefix_equals_plain_window(spark, rows, bucket_rows, copies):
    seq, data = 0, []
    for key, value, gap in rows:
        seq += gap
        data.append((seq, key, value))
    data += [data[i] for i in copies if i < len(data)]
    df = spark.createDataFrame(data, "seq bigint, k string, v int")
    got = prefix.with_running(df, ["k"], "seq", [
        prefix.running_sum("s", F.col("v").cast("bigint")),
        prefix.running_count("n", F.col("v")),
        prefix.running_max("m", F.col("v"), exclusive=True),
        prefix.running_min("lo", F.struct("seq", "v")),
    ], rows_per_bucket=bucket_rows, distinct_order=True)
    base = df.dropDuplicates(["seq"])
    upto = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = base.select("seq", "k", "v",
                       F.sum(F.col("v").cast("bigint")).over(upto).alias("s"),
                       F.count("v").over(upto).alias("n"),
                       F.max("v").over(before).alias("m"),
                       F.min(F.struct("seq", "v")).over(upto).alias("lo"))
    cols = ["seq", "k", "v", "s", "n", "m", "lo"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*cols).collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, bucket_rows=st.integers(1, 70))
def test_unkeyed_prefix_equals_global_window(spark, rows, bucket_rows):
    seq, data = 0, []
    for key, value, gap in rows:
        seq += gap
        data.append((seq, key, value))
    df = spark.createDataFrame(data, "seq bigint, k string, v int")
    got = prefix.with_running(df, [], "seq", [prefix.running_max("m", F.col("v"), exclusive=True)], rows_per_bucket=bucket_rows)
    want = df.select("seq", F.max("v").over(
        Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(map(tuple, got.select("seq", "m").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
