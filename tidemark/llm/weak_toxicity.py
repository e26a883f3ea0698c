"""Toxicity scores learned by weak supervision.

Many simple voters say whether a text looks toxic: lexicon voters look for
words with a given beginning, pattern voters for stretched, masked or shouted
words. The lexicon is mined from labelled texts. A generative label model then
estimates, by expectation maximisation, how often each voter fires on toxic
and on clean texts; labels count as one more voter, voters that fire together
share one say. Its posterior labels train a linear classifier over the same
signals, which scores every text.

Learning uses at most ``SAMPLE_TEXTS`` labelled texts, chosen by a hash of
their id. Scoring reads all texts where they lie and shuffles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.texts import lower_words, text_slices
from tidemark.session import ship_package

SAMPLE_TEXTS = 20_000
LEXICON_SIZE = 150
LEAST_TEXTS = 5
LEAST_LIFT = 8.0
LABEL_TRUST = 0.95
TOXIC_SCORE = 0.3

PATTERNS = (r"!!+$", r"\pL[*#@$%]+\pL", "(?:" + "|".join(c * 4 for c in "abcdefghijklmnopqrstuvwxyz") + ")")


class Model(NamedTuple):
    """A text's score is logistic in the signals it has: words of the lexicon, then ``PATTERNS``."""

    lexicon: tuple[str, ...]
    weights: np.ndarray
    bias: float


def word_terms(words: pa.Array) -> Iterator[pa.Array]:
    """For each word its beginning of 4, 5, 6 and 7 letters, then all its letters (3 or more) marked by ``$``; null if too short."""
    letters = pc.replace_substring_regex(pc.cast(words, pa.string()), r"^\PL*(\pL*)(?s:.*)$", r"\1")
    length = pc.utf8_length(letters)
    for n in (4, 5, 6, 7):
        yield pc.if_else(pc.greater_equal(length, n), pc.utf8_slice_codeunits(letters, 0, n), None)
    yield pc.if_else(pc.greater_equal(length, 3), pc.binary_join_element_wise(letters, "$", ""), None)


def lexicon_pattern(terms: tuple[str, ...]) -> str:
    """A pattern for words that begin with one of ``terms``, leading punctuation aside."""
    return r"^\PL*(?:" + "|".join(re.escape(t[:-1]) + r"(?:\PL|$)" if t.endswith("$") else re.escape(t) for t in terms) + ")"


def fired(texts: pa.Array, lexicon: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, signal), each once, where a word of the text matches; signals are the lexicon, then ``PATTERNS``."""
    words = lower_words(texts)
    if not len(words.codes) or not lexicon:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    distinct = pc.cast(words.distinct, pa.string())
    any_of = [lexicon_pattern(lexicon), *PATTERNS]  # the lexicon as one pattern: alternatives apart are far slower
    some = np.flatnonzero(np.any([pc.match_substring_regex(distinct, s) for s in any_of], axis=0))
    signals = [*(lexicon_pattern((t,)) for t in lexicon), *PATTERNS]
    chosen = distinct.take(pa.array(some))
    matches = np.stack([pc.match_substring_regex(chosen, s).to_numpy(zero_copy_only=False) for s in signals], axis=1)
    place = np.full(len(distinct), -1)
    place[some] = np.arange(len(some))
    at = np.flatnonzero(place[words.codes] >= 0)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    pair, signal = np.nonzero(matches[place[words.codes[at]]])
    both = np.unique(text[pair] * len(signals) + signal)
    return both // len(signals), both % len(signals)


def _term_counts(batches: Iterable[pa.RecordBatch], wanted: list[str] | None) -> Iterator[pa.RecordBatch]:
    """How many texts have each term (of ``wanted``, if given)."""
    for batch in text_slices(batches):
        words = lower_words(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        for terms in word_terms(words.distinct):
            if wanted is not None:
                terms = pc.if_else(pc.is_in(terms, pa.array(wanted, pa.string())), terms, None)
            encoded = terms.dictionary_encode()
            code = pc.fill_null(encoded.indices, -1).to_numpy()[words.codes]
            kinds, has = len(encoded.dictionary), code >= 0
            if kinds:
                texts = np.bincount(np.unique(text[has] * kinds + code[has]) % kinds, minlength=kinds)
                yield pa.RecordBatch.from_arrays([encoded.dictionary, pa.array(texts, pa.int64())], ["term", "n"])


def _mined_lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Terms far commoner in toxic texts, best first; a term that begins with a chosen one, or is its beginning, adds nothing."""

    def counted(toxic: int, wanted: list[str] | None, least: int) -> dict[str, int]:
        rows = (sample.where(F.col("toxic") == toxic).select("text")
                .mapInArrow(lambda b: _term_counts(b, wanted), "term string, n bigint")
                .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas())
        return dict(zip(rows["term"], rows["n"], strict=True))

    toxic = counted(1, None, LEAST_TEXTS)
    clean = counted(0, sorted(toxic), 1)
    lift = {t: (n + 0.5) / (n_toxic + 1) / ((clean.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in toxic.items()}
    chosen: list[str] = []
    for term in sorted((t for t in toxic if lift[t] >= LEAST_LIFT), key=lambda t: (-toxic[t] * np.log(lift[t]), -len(t), t)):
        bare = term.rstrip("$")
        if len(chosen) < LEXICON_SIZE and not any(bare.startswith(c.rstrip("$")) or c.startswith(bare) for c in chosen):
            chosen.append(term)
    return chosen


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """P(toxic) of each text by a two-class generative model of the voters and of the labels.

    A voter that does not fire abstains and says nothing; a label speaks either way.
    The labels anchor the two classes: their share of toxic texts is the prior, and their accuracy is given.
    Voters whose votes correlate within the classes are not independent
    witnesses: each one's evidence is divided by the number that go with it.
    """
    seen = np.column_stack([votes, labels]).astype(float)
    posterior = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    prior = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    share = np.ones(seen.shape[1])
    for turn in range(rounds):
        on_toxic = (posterior @ seen + 0.5) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ seen + 0.5) / ((1 - posterior).sum() + 1)
        if turn == 0:
            rest = seen - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
            spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            share = 1 / np.maximum(1, (np.abs(rest.T @ rest / np.outer(spread, spread)) > 0.5).sum(axis=0))
        on_toxic[-1], on_clean[-1] = LABEL_TRUST, (1 - LABEL_TRUST) * prior
        yes = seen * np.log(on_toxic / on_clean)
        yes[:, -1] += (1 - seen[:, -1]) * np.log((1 - on_toxic[-1]) / (1 - on_clean[-1]))
        posterior = 1 / (1 + np.exp(-np.clip(yes @ share + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, posterior: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on soft labels by Newton steps."""
    x = np.column_stack([votes.astype(float), np.ones(len(votes))])
    weights, ridge = np.zeros(x.shape[1]), np.append(np.full(votes.shape[1], penalty), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - posterior) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-6), slope)
        weights -= np.clip(step, -4, 4)
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents with a label (``toxic`` 0 or 1); others and null texts are left out.

    Without labelled texts of both classes, or without any telling word, the
    model has no signals and scores every text alike: 0 without toxic labels,
    1 without clean ones, else the share of toxic ones.
    """
    ship_package(documents.sparkSession)
    chosen = (labels.select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
    sample = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .select("text", "toxic"))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        return Model((), np.zeros(0), 30.0 if n_toxic else -30.0)
    lexicon = tuple(_mined_lexicon(sample, n_toxic, n_clean))
    if not lexicon:
        return Model((), np.zeros(0), float(np.log(n_toxic / n_clean)))

    def votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, signal = fired(batch.column("text"), lexicon)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(signal, pa.int32())), batch.column("toxic")],
                ["fired", "toxic"])

    rows = sample.mapInArrow(votes, "fired array<int>, toxic int").groupBy("fired", "toxic").count().collect()
    matrix = np.zeros((len(rows), len(lexicon) + len(PATTERNS)), bool)
    for i, row in enumerate(rows):
        matrix[i, row.fired] = True
    times = np.array([r["count"] for r in rows])
    matrix, toxic = np.repeat(matrix, times, axis=0), np.repeat([r.toxic for r in rows], times)
    return Model(lexicon, *linear_classifier(matrix, label_posteriors(matrix, toxic)))


def _scores(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text, signal = fired(batch.column("text"), model.lexicon)
        total = model.bias + np.bincount(text, weights=model.weights[signal], minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                         ["doc_id", "score"])


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row; a null or empty text has the score of a text without signals."""
    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _scores(batches, model), "doc_id bigint, score double")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose score is below ``TOXIC_SCORE``. Rows without an id stay."""
    toxic = toxicity(documents, train(documents, labels)).where(F.col("score") >= TOXIC_SCORE).select("doc_id")
    return documents.join(toxic, "doc_id", "left_anti")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, from a model that learns only from labels outside the held-out quarter of ids."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
