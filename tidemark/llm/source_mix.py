"""Mixing sources to target weights by hash thresholds.

Each source gets a target number of words. A source is taken as many whole
times as fit, and once more from the documents whose hash lies under a
threshold. The threshold comes from histograms: words are summed by source and
hash bucket, the bucket in which the budget runs out is split into finer
buckets, and so on; nothing is sorted. Because a document's hash depends on
its id alone, reruns agree and a larger budget only adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 4


def _words() -> Column:
    return F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("bigint")


def _hash() -> Column:
    """48 bits from the id; rows without an id share one value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id")), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words per source: all words shared by weight, none above its repeat limit.

    ``sizes`` has one row per source (source, source_size). Sources take the
    weights in turn by code point, null last. What a source at its limit can't
    use goes to the others by weight: the sources that are full are those whose
    limit lies below the common level at which everything is handed out.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
                            .cast("double").alias("weight"))
    limit = F.col("source_size") * F.lit(float(MOST_REPEATS))
    ordered = Window.orderBy("full_at")
    earlier = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rest = ordered.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighted.withColumns({"limit": limit, "full_at": limit / F.col("weight")}).withColumns({
        "total": F.sum("source_size").over(everything),
        "before": F.sum("limit").over(earlier) - F.sum("limit").over(Window.partitionBy("full_at")),
        "open": F.sum("weight").over(rest)})
    full = F.col("total") - F.col("before") >= F.col("full_at") * F.col("open")
    spread = levels.withColumn("full", full).withColumns({
        "left": F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)),
        "sharing": F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)})
    return spread.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        F.col("left") * F.col("weight") / F.col("sharing")).alias("target"))


def mixing_plan(documents: DataFrame) -> DataFrame:
    """Per source: source_size, target, whole (times all is taken) and threshold (hashes below it are taken once more)."""
    sized = stored(documents.select("source", _words().alias("size"), _hash().alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sources).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint"))
    plan = stored(plan.withColumns({"missing": F.col("target") - F.col("whole") * F.col("source_size"),
                                    "threshold": F.lit(0).cast("bigint")}), "mixing-plan")
    for level in range(1, LEVELS + 1):
        width = 1 << BUCKET_BITS * (LEVELS - level)
        at, own = sized.alias("at"), plan.alias("own")
        inside = (F.col("at.source").eqNullSafe(F.col("own.source")) & (F.col("hash") >= F.col("threshold"))
                  & (F.col("hash") < F.col("threshold") + (width << BUCKET_BITS)))
        buckets = (at.join(own, inside).groupBy("own.source", (F.col("hash") - F.col("hash") % width).alias("bucket"))
                   .agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ends = buckets.select(F.col("source").alias("of"), "bucket", "size", upto.alias("upto"))
        last = level == LEVELS
        fits = (F.col("upto") - F.col("size") / 2 <= F.col("missing")) if last else F.col("upto") <= F.col("missing")
        taken = F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))
        start = (F.max(F.when(fits, F.col("bucket") + width)) if last else F.min(F.when(~fits, F.col("bucket"))))
        plan = stored(plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                      .groupBy("source", "source_size", "target", "whole", "missing", "threshold")
                      .agg(taken.alias("taken"), start.alias("start"), F.max(F.col("bucket") + width).alias("end"))
                      .select("source", "source_size", "target", "whole", (F.col("missing") - F.col("taken")).alias("missing"),
                              F.coalesce("start", "threshold" if last else "end", "threshold").alias("threshold")),
                      "mixing-plan")
    # Texts without words would fit in even where nothing is missing.
    misses = F.col("target") > F.col("whole") * F.col("source_size")
    return plan.withColumn("threshold", F.when(misses, F.col("threshold")).otherwise(0).cast("bigint"))


def _with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with their source's plan in the struct ``mix`` and the number of copies to take."""
    rows = plan.select(F.col("source").alias("mix_of"), F.struct("source_size", "target", "whole", "threshold").alias("mix"))
    return (documents.join(rows, F.col("source").eqNullSafe(F.col("mix_of"))).drop("mix_of")
            .withColumn("mix_copies", F.col("mix.whole") + (_hash() < F.col("mix.threshold")).cast("bigint")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with their own columns.

    Null sources are one source; null and blank texts have no words and go
    along with their source. Rows that share an id are taken together.
    """
    whole = documents.select(F.struct("*").alias("document"), "source", "doc_id")
    taken = _with_copies(whole, mixing_plan(documents)).where("mix_copies > 0")
    return (taken.select("document", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("mix_copies"))))
            .select("document.*"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's size and target, and the words that the mix takes of it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    size = _words()
    return (_with_copies(documents, mixing_plan(documents))
            .select("doc_id", size.alias("size"), "mix.source_size", "mix.target", "mix_copies")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken")))
