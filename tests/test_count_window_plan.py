from pyspark.sql import functions as F

from tidemark.streaming.jobs import with_seen


def test_unkeyed_rows_are_not_gathered_by_their_null_key(spark):
    rows = spark.range(9).select("id", F.lit(None).cast("string").alias("window_key"))
    seen = spark.range(1).select(F.lit(None).cast("string").alias("window_key"), F.lit(7).alias("seen"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = with_seen(rows, seen, keyed=False)
        assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        assert [r["seen"] for r in got.collect()] == [7] * 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
