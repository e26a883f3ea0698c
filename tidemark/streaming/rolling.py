"""Running results over streams: one row for every record, or one kept up to date for every key.

A micro-batch computes its own running values with the batch plan and combines
them with what its keys had before, so where batches are cut changes no row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ordering import best_key, first_key, trunc_div
from tidemark.plans import prefix
from tidemark.session import fresh_dir, table_path
from tidemark.sources import schemas
from tidemark.streaming.jobs import fresh_rows, parsed_batch, run_ordered, save_seen, upsert_into
from tidemark.streaming.sources import replay
from tidemark.streaming.store import BatchStore, KeyedState

Sink = Callable[[DataFrame, int], None]
ROLLING_ROW = ("seq bigint, word string, first_seq bigint, first_count int, records bigint, frequency_sum bigint, "
               "frequency_min int, frequency_max int, frequency_avg bigint, best_seq bigint, best_count int")


def rolling_word_records(records: DataFrame, before: DataFrame) -> DataFrame:
    """For every record, its word's results so far, given each word's last result ``before`` these records."""
    fields = {"seq": F.col("seq"), "count": F.col("count")}
    frequency = F.col("frequency")
    ran = prefix.with_running(records, ["word"], "seq", [
        prefix.running_min("first", first_key("seq", fields)),
        prefix.running_count("n"),
        prefix.running_sum("total", frequency.cast("bigint")),
        prefix.running_min("low", frequency),
        prefix.running_max("best", best_key("frequency", "seq", fields)),
    ])
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    both = ran.join(old, ran["word"].eqNullSafe(old["old_word"]), "left")
    beaten = F.col("old_frequency_max").isNull() | (F.col("best._v") > F.col("old_frequency_max"))
    total = F.col("total") + F.coalesce("old_frequency_sum", F.lit(0))
    n = F.col("n") + F.coalesce("old_records", F.lit(0))
    return both.select(
        "seq", "word", F.coalesce("old_first_seq", "first.seq").alias("first_seq"),
        F.coalesce("old_first_count", "first.count").alias("first_count"), n.alias("records"),
        total.alias("frequency_sum"), F.least("low", "old_frequency_min").alias("frequency_min"),
        F.greatest("best._v", "old_frequency_max").alias("frequency_max"), trunc_div(total, n).alias("frequency_avg"),
        F.when(beaten, F.col("best.seq")).otherwise(F.col("old_best_seq")).alias("best_seq"),
        F.when(beaten, F.col("best.count")).otherwise(F.col("old_best_count")).alias("best_count"))


def run_word_rolling(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str, sink: Sink,
                     files_per_trigger: int | None = None) -> None:
    """Hand every record's running results to ``sink(rows, batch_id)``, batch by batch.

    After a failure a batch is handed over again with the same id and rows; a
    sink that replaces what it has of that id therefore keeps each row once.
    ``output_root`` holds the job's own state.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    state = KeyedState(store, "words", ROLLING_ROW, ["word"])
    keep_last = upsert_into(state, ["word"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, last = fresh_rows(store, batch, batch_id)
        results = rolling_word_records(rows, state.of(rows, batch_id))
        results.persist()
        sink(results, batch_id)
        newest = results.groupBy("word").agg(F.max(F.struct(*results.columns)).alias("last")).select("last.*")
        keep_last(newest, batch_id)
        save_seen(store, batch_id, rows, last)
        results.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.WORD_RECORDS, files_per_trigger), checkpoint_path, process)


def word_record_rolling_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's running results, as a sink that stores them by batch received them."""
    base = fresh_dir(spark, "word-rolling")

    def deliver(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{base}/delivered/batch_id={batch_id}")

    run_word_rolling(spark, table_path(data_dir, "word_records"), f"{base}/output", f"{base}/checkpoint", deliver)
    return spark.read.schema(ROLLING_ROW).parquet(f"{base}/delivered").drop("batch_id")


WORD_ROLLING_SQL = """
SELECT seq, word, first_value(seq) OVER w AS first_seq, first_value("count") OVER w AS first_count,
       count(*) OVER w AS records, CAST(sum(frequency) OVER w AS BIGINT) AS frequency_sum,
       min(frequency) OVER w AS frequency_min, max(frequency) OVER w AS frequency_max,
       CAST(sign(sum(frequency) OVER w) * (abs(sum(frequency) OVER w) // count(*) OVER w) AS BIGINT) AS frequency_avg,
       -(max({'f': frequency, 's': -seq, 'c': "count"}) OVER w).s AS best_seq,
       (max({'f': frequency, 's': -seq, 'c': "count"}) OVER w).c AS best_count
FROM word_records WINDOW w AS (PARTITION BY word ORDER BY seq)
"""

TOTALS_ROW = "key string, lines bigint, total_value bigint, max_value int"


def run_kv_key_totals(spark: SparkSession, input_path: str, output_root: str, checkpoint_path: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per key of the valid lines, their number, total, largest and truncated average value.

    Lines count once and in any order. Invalid lines go to the ``rejects`` table.
    """
    store = BatchStore(spark, output_root, checkpoint_path)
    state = KeyedState(store, "totals", TOTALS_ROW, ["key"])

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed, valid = parsed_batch(store, batch, batch_id)
        new = valid.groupBy("key").agg(F.count("*").alias("lines"), F.sum(F.col("value").cast("bigint")).alias("total_value"),
                                       F.max("value").alias("max_value"))
        merged = state.of(new, batch_id).unionByName(new).groupBy("key").agg(
            F.sum("lines").alias("lines"), F.sum("total_value").alias("total_value"), F.max("max_value").alias("max_value"))
        state.save(batch_id, merged)
        parsed.unpersist()

    run_ordered(store, replay(spark, input_path, schemas.KV_LINES, files_per_trigger), checkpoint_path, process)
    return state.all().withColumn("avg_value", trunc_div("total_value", "lines"))


def kv_key_totals_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "kv-key-totals")
    return run_kv_key_totals(spark, table_path(data_dir, "kv_lines"), f"{base}/output", f"{base}/checkpoint")
