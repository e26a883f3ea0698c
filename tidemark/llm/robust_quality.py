"""Documents whose statistics stand apart from others of their language and source.

Some faults show in one number: too few words, or mostly repeated ones. Others
show only against what is usual: a share of symbols that is normal for code is
odd for letters, and a long mean word is normal in German. So each document
becomes a vector of transformed statistics, and each language and source gets
the centre and covariance of its most compact documents (the minimum
covariance determinant), which junk can't move while it makes up less than a
quarter. A document is an outlier if its Mahalanobis distance from that centre
is beyond what chance allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Share of a group's documents that its centre and covariance are taken from.
CORE_SHARE = 0.75
CORE_STEPS = 5
#: The nearest 75% of normal vectors of four numbers spread this much less than all of them.
CORE_SPREAD = 1.49
#: Steps in which squared distances double, as they are told apart when the nearest rows are taken.
DISTANCE_STEPS = 8
#: Squared distance that one in 10,000 ordinary documents exceeds (chi-square with four degrees of freedom).
MAX_DISTANCE = 23.5
#: A language and source with fewer documents is judged with the others of its language that are as rare.
MIN_GROUP = 20

#: Statistics compared, each with the least spread that counts: where all documents are alike, smaller ones aren't odd.
FEATURES = {"word_length": 0.05, "symbol_share": 0.05, "same_lines": 0.25, "repeated_share": 0.2}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that occurs twice or more among them.

    Runs are compared by 64-bit hashes. Sorting them with their places puts
    equal ones side by side, so the cost is that of one sort.
    """
    def covered(places: Column) -> Column:
        added = F.transform(places, lambda p, k: F.when(k == 0, window).otherwise(F.least(F.lit(window), p - F.get(places, k - 1))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def repeated(runs: Column) -> Column:
        same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
        return F.filter(runs, lambda r, k: same(r, F.get(runs, k - 1)) | same(r, F.get(runs, k + 1)))["at"]

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))
        return (F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0)
                .otherwise(_let(placed, lambda p: _let(F.sort_array(repeated(p)), covered))))

    def run_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    many = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(run_hashes(hashes), count))
    return F.when(F.size(words) < window, 0).otherwise(many).cast("bigint")


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text; null counts as empty.

    Words stand between ASCII blanks. ``n_lines`` and ``n_dup_lines`` count lines
    with a word, the latter those equal to an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\t-\r]"))
    counts = lambda w: _let(lines, lambda found: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        F.size(found).cast("bigint").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))
    return _let(words, counts)


def _features() -> list[Column]:
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.col(whole))))
    return [F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
            share("n_symbols", "word_chars").alias("symbol_share"), share("n_dup_lines", "n_lines").alias("same_lines"),
            share("n_repeat_words", "n_words").alias("repeated_share")]


def _distance(features: Sequence[str]) -> Column:
    """Squared Mahalanobis distance from columns ``mean_i`` and ``cov_i_j``, through the covariance's Cholesky factor."""
    factor: dict[tuple[int, int], Column] = {}
    away: list[Column] = []
    for i, name in enumerate(features):
        for j in range(i + 1):
            rest = F.col(f"cov_{j}_{i}") - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
            factor[i, j] = F.sqrt(rest) if i == j else rest / factor[j, j]
        away.append((F.col(name) - F.col(f"mean_{i}") - sum((factor[i, k] * away[k] for k in range(i)), F.lit(0.0)))
                    / factor[i, i])
    return sum((z * z for z in away), F.lit(0.0))


def _estimates(near: DataFrame, group: Sequence[str], names: Sequence[str], floors: Sequence[float]) -> DataFrame:
    """Each group's mean and covariance over the ``CORE_SHARE`` of its rows that have the least ``distance``.

    Rows are summed by steps of distance, of which a group has a few hundred at
    most, so finding the nearest ones needs neither a sort nor a second pass.
    """
    n, pairs = len(names), [(i, j) for j in range(len(names)) for i in range(j + 1)]
    off = [F.col(name) - F.col(f"mean_{i}") for i, name in enumerate(names)]
    step = F.floor(DISTANCE_STEPS * F.log2(F.greatest("distance", F.lit(1e-9))))
    sums = near.groupBy(*group, *[f"mean_{i}" for i in range(n)], step.alias("step")).agg(
        F.count("*").alias("n"), *[F.sum(off[i]).alias(f"s_{i}") for i in range(n)],
        *[F.sum(off[i] * off[j]).alias(f"s_{i}_{j}") for i, j in pairs])
    upto, whole = Window.partitionBy(*group).orderBy("step"), Window.partitionBy(*group)
    core = sums.select(*group, *[f"mean_{i}" for i in range(n)], F.col("n").alias("here"),
                       (CORE_SHARE * F.sum("n").over(whole)).alias("wanted"),
                       *[F.sum(c).over(upto).alias(c) for c in sums.columns if c == "n" or c.startswith("s_")])
    mean = lambda of: F.col(of) / F.col("n")
    return core.where("n >= wanted AND n - here < wanted").select(
        *group, *[(F.col(f"mean_{i}") + mean(f"s_{i}")).alias(f"mean_{i}") for i in range(n)],
        *[(CORE_SPREAD * (mean(f"s_{i}_{j}") - mean(f"s_{i}") * mean(f"s_{j}")) + (floors[i] ** 2 if i == j else 0.0))
          .alias(f"cov_{i}_{j}") for i, j in pairs])


def with_distance(vectors: DataFrame, group: Sequence[str], features: dict[str, float]) -> DataFrame:
    """Add ``distance``, each row's squared robust distance from the centre of its group.

    ``features`` maps each column compared to the least spread that counts for
    it. Starting from medians and quartiles, each step takes the centre and
    covariance of the ``CORE_SHARE`` of rows nearest to the last centre, which
    never raises the covariance's determinant. Groups are aggregated, never
    gathered, and only their estimates are kept between steps; Spark broadcasts
    these while they are small. Rows with a null feature get a null distance.
    Null is a group value like any other.
    """
    names, floors, known = list(features), list(features.values()), vectors.dropna(subset=list(features))

    def measured(rows: DataFrame, centre: DataFrame) -> DataFrame:
        of_group = centre.select(*[F.col(g).alias(f"_of_{g}") for g in group], *[c for c in centre.columns if c not in group])
        same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group]
        return rows.join(of_group, same, "left").withColumn("distance", _distance(names))

    quartile = lambda i, k: F.col(f"q_{i}")[k]
    spread = lambda i: F.greatest((quartile(i, 2) - quartile(i, 0)) / 1.349, F.lit(floors[i]))
    quartiles = known.groupBy(*group).agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, name in enumerate(names)])
    centre = quartiles.select(*group, *[quartile(i, 1).alias(f"mean_{i}") for i in range(len(names))], *[
        (F.pow(spread(i), 2) if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}") for j in range(len(names)) for i in range(j + 1)])
    for _ in range(CORE_STEPS):
        centre = _estimates(measured(known, stored(centre, "core")), group, names, floors)
    return measured(vectors, stored(centre, "core")).select(*vectors.columns, "distance")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed`` for the plain rules, its ``distance``, and whether it is ``kept``.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored, every row gives one row, and null languages and sources are groups
    of their own. Texts that fail the plain rules don't shape the estimates.
    """
    counted = stored(documents.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s"))
                     .select("doc_id", "lang", "source", "s.*"), "text-statistics")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed")
    judged = counted.select("*", failed)
    sizes = judged.where("NOT base_failed").groupBy("lang", "source").agg((F.count("*") < MIN_GROUP).alias("rare"))
    sizes = stored(sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "rare"), "group-sizes")
    own = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    vectors = judged.join(sizes, own, "left").select(
        "doc_id", "lang", "rare", F.when(~F.col("rare"), F.col("source")).alias("of_source"), "n_words", "word_chars",
        "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        *[F.when(~F.col("base_failed"), f).alias(n) for n, f in zip(FEATURES, _features(), strict=True)])
    far = with_distance(vectors, ["lang", "rare", "of_source"], FEATURES)
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return far.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      F.coalesce(kept, F.lit(False)).alias("kept"), "distance")


def without_outliers(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; those without a ``doc_id`` are left out."""
    return documents.join(quality_verdicts(documents).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
