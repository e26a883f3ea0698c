"""Finding benchmark passages in a corpus by exact word windows.

Every run of ``WINDOW`` words of a benchmark item goes into a hash set that is
sent to all executors. Each document's windows are hashed where the document
lies; a window found in the set is then compared word by word, so a hash
collision never marks a document. Texts are never shuffled: only one small row
per document and one per hit leave a task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

WINDOW = 10
BROADCAST_WINDOWS = 2_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _windows(length: int) -> Column:
    """(start, length, code) of every run of ``length`` words in the column ``words``, starts from 1."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"),
                                                  F.xxhash64(F.slice("words", i, length)).alias("code")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: (code, passage, items). An item shorter than a window is one window."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words"))
             .where(F.size("words") > 0))
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("passage"))
            .groupBy("passage").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.xxhash64("passage").alias("code"), "passage", "items"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows and which items have those windows.

    Returns doc_id, n_words, n_hit, items (sorted ids as strings). Null and
    blank texts have no words. Rows that share an id, or lack one, count as one
    document: hits are united, and ``n_words`` is the longest row's. An item
    without an id marks words but is not listed. An empty benchmark hits nothing.
    """
    known = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = [r.n for r in known.select(F.size("passage").alias("n")).distinct().collect()]
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = documents.select("doc_id", _words("text").alias("words"))
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).cast("bigint").alias("code")))
    windows = texts.select("doc_id", "words", F.explode(F.concat(itself, *map(_windows, sorted(lengths)))).alias("at"))
    same = (F.col("at.code") == F.col("code")) & (F.slice("words", F.greatest("at.start", F.lit(1)), F.col("at.length"))
                                                  == F.col("passage"))
    hits = (windows.join(known, same, "left").where("at.start = 0 or code is not null")
            .select("doc_id", F.when(F.col("at.start") == 0, F.size("words")).alias("n_words"),
                    F.when(F.col("at.start") > 0, F.struct("at.start", "at.length")).alias("hit"), "items"))
    found = hits.groupBy("doc_id").agg(F.max("n_words").cast("bigint").alias("n_words"),
                                       F.array_sort(F.collect_set("hit")).alias("hits"),
                                       F.collect_set("items").alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda done, hit: F.struct(
            F.greatest(done["end"], hit["start"] + hit["length"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), hit["start"] + hit["length"] - F.greatest(done["end"], hit["start"])))
            .alias("words")),
        lambda done: done["words"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window. Rows without an id stay."""
    found = contamination(documents, benchmark).where("n_hit > 0").select("doc_id")
    return documents.join(found, "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark table, with a digest of the items it repeats."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
