"""Scoring texts with a word n-gram model compiled into weighted automata.

The automaton's states are contexts: nothing, a word, or two. A state has an
arc for each word that follows it in the corpus; for any other word it fails
over to the state of its shorter context, at the price of a backoff weight. The
text is read once from left to right, and the weights on the way add up to its
log-probability. A state depends on the last two words only, so all positions
of many texts take their step together.

A context that occurs n times gives ``PRIOR / (n + PRIOR)`` of its mass to the
shorter one, so its weights follow from the counts of its own n-grams alone.
Below the contexts lies the distribution of single words; Good-Turing's mass
for words never seen is shared by as many words as the corpus lets one expect.
Words and n-grams both grow with the corpus, so neither is ever sent anywhere
whole. The texts are packed into blocks; a block asks for the counts of the
n-grams it has and compiles the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.texts import hashes, lower_words, mixed, text_slices
from tidemark.session import ship_package

#: Weight of the shorter context's prediction, in occurrences of the longer one.
PRIOR = 64.0
BLOCK_BYTES = 4 << 20
#: N-grams are told apart by so many bits of their hashes: of a billion, a few share a count with another one.
KEY_BITS = 48
#: N-grams are counted in ranges of their hashes, which hold those of about so many tokens.
RANGE_TOKENS = 1 << 19
LEAST_RANGES, MOST_RANGES = 8, 1 << 15
END = 0

ASKED = "range int, block bigint, keys binary, amounts binary"
TOLD = "range int, block bigint, sums binary"
SCORED = "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double"


class Automaton(NamedTuple):
    """Arcs by n-gram code, with log10 weights. Token ids: 0 ends a text, then words by falling count."""

    words: pa.Array
    word_weight: np.ndarray
    fail_one: np.ndarray
    pairs: np.ndarray
    pair_weight: np.ndarray
    fail_pair: np.ndarray
    triples: np.ndarray
    triple_weight: np.ndarray


class Tokens(NamedTuple):
    """Token ids (-1: not in the automaton) of several texts, each with the ids one and two places before it."""

    ids: np.ndarray
    one: np.ndarray
    two: np.ndarray
    text: np.ndarray
    words: pa.Array
    learnt: np.ndarray


def tokens(texts: pa.Array, trains: np.ndarray) -> Tokens:
    """Number all words of all texts; before its first word, a text has the end of another."""
    words = lower_words(texts)
    ids = np.insert(words.codes.astype(np.int64) + 1, words.bounds[1:], END)
    sizes = np.diff(words.bounds) + 1
    starts = np.cumsum(sizes) - sizes
    one, two = np.roll(ids, 1), np.roll(ids, 2)
    one[starts], two[starts] = END, -1
    two[starts[sizes > 1] + 1] = END
    return Tokens(ids, one, two, np.repeat(np.arange(len(sizes)), sizes), words.distinct, np.repeat(trains, sizes))


def _found(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted code would be in the sorted codes, and whether it is there."""
    if not len(codes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return at, codes[at] == wanted


def _codes(read: Tokens, common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram codes at each position: (one, word), (two, one) and (two, one, word); -1 unless all are common."""
    usual = lambda ids: (ids >= 0) & (ids < common)
    word, one, two = usual(read.ids), usual(read.one), usual(read.two)
    context = np.where(one & two, read.two * common + read.one, -1)
    return (np.where(word & one, read.one * common + read.ids, -1), context,
            np.where(word & (context >= 0), context * common + read.ids, -1))


def traverse(read: Tokens, model: Automaton) -> np.ndarray:
    """The log10-probability of each text, without the weights of words that are not frequent."""
    common = len(model.fail_one)
    pair, context, triple = _codes(read, common)
    weight = np.where(read.ids >= 0, model.word_weight[np.maximum(read.ids, 0)], 0.0)
    in_one = (read.one >= 0) & (read.one < common)
    weight[in_one] += model.fail_one[read.one[in_one]]
    at, arc = _found(model.pairs, pair)
    weight[arc] = model.pair_weight[at[arc]]
    at, state = _found(model.pairs, context)
    weight[state] += model.fail_pair[at[state]]
    at, arc = _found(model.triples, triple)
    weight[arc] = model.triple_weight[at[arc]]
    return np.bincount(read.text, weights=weight)


def compile_automaton(words: pa.Array, word_counts: np.ndarray, word_weight: np.ndarray, common: int,
                      pairs: tuple[np.ndarray, np.ndarray], triples: tuple[np.ndarray, np.ndarray]) -> Automaton:
    """Weights of all arcs and failures from n-gram codes, in ascending order, and their counts (at least one).

    A pair's count is also how often it is a context, as is a word's, so every
    state's probabilities add up to one.
    """
    codes, n = pairs
    fail_one, fail_pair = PRIOR / (word_counts + PRIOR), PRIOR / (n + PRIOR)
    before, word = codes // common, codes % common
    pair_chance = n / (word_counts[before] + PRIOR) + fail_one[before] * 10 ** word_weight[word]
    longer, times = triples
    context, last = np.searchsorted(codes, longer // common), longer % common
    lower = pair_chance[np.searchsorted(codes, codes[context] % common * common + last)] if len(longer) else times
    chance = times / (n[context] + PRIOR) + fail_pair[context] * lower if len(longer) else times
    return Automaton(words, word_weight, np.log10(fail_one), codes, np.log10(pair_chance), np.log10(fail_pair), longer, np.log10(chance))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, by its hash."""
    for batch in text_slices(batches, limit=BLOCK_BYTES):
        words = lower_words(batch.column("text"))
        times = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.RecordBatch.from_arrays([pa.array(hashes(words.distinct).view(np.int64)), pa.array(times, pa.int64())], ["word", "n"])


class Block(NamedTuple):
    """Several texts with their distinct words and n-grams: codes, 64-bit keys, and counts in the texts to learn from."""

    rows: pa.Table
    read: Tokens
    codes: tuple[np.ndarray, np.ndarray, np.ndarray]
    keys: tuple[np.ndarray, np.ndarray, np.ndarray]
    counts: tuple[np.ndarray, np.ndarray, np.ndarray]


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as one compressed value each, numbered by task."""
    first = TaskContext.get().partitionId() << 32
    for name, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES), first):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])


def _unpacked(data: bytes) -> Block:
    rows = pa.ipc.open_stream(data).read_all().combine_chunks()
    read = tokens(pa.concat_arrays(rows["text"].chunks), rows["trains"].to_numpy())
    common, learnt = len(read.words) + 1, read.learnt
    pair, _, triple = _codes(read, common)
    codes, counts = [np.arange(common)], [np.bincount(read.ids[learnt], minlength=common)]
    for all_codes in (pair, triple):
        usable = all_codes >= 0
        found, at = np.unique(all_codes[usable], return_inverse=True)
        codes.append(found)
        counts.append(np.bincount(at, weights=learnt[usable], minlength=len(found)))
    one = np.concatenate([[np.uint64(1)], hashes(read.words)])
    join = lambda context, word: mixed(mixed(context + np.uint64(7)) + one[word])
    two = join(one[codes[1] // common], codes[1] % common)
    three = join(two[np.searchsorted(codes[1], codes[2] // common)], codes[2] % common)
    return Block(rows, read, tuple(codes), (one, two, three), tuple(counts))


def _planes(values: np.ndarray) -> bytes:
    """8-byte values with all first bytes first, then all second ones and so on, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _asked(block: int, keys: np.ndarray, amounts: np.ndarray, ranges: int) -> pa.Table:
    """A block's keys, as steps from one to the next, and amounts, cut into ranges of keys."""
    order = np.argsort(keys)
    keys, amounts = keys[order] >> np.uint64(64 - KEY_BITS), amounts[order].astype(np.uint64)
    part = (keys * np.uint64(ranges) >> np.uint64(KEY_BITS)).astype(np.int32)
    found, starts = np.unique(part, return_index=True)
    cuts = list(zip(starts, [*starts[1:], len(keys)], strict=True))
    steps = lambda a, b: np.diff(keys[a:b], prepend=np.uint64(0))
    return pa.table([pa.array(found), pa.array(np.full(len(found), block)), pa.array([_planes(steps(a, b)) for a, b in cuts], pa.binary()),
                     pa.array([_planes(amounts[a:b]) for a, b in cuts], pa.binary())], ["range", "block", "keys", "amounts"])


def _summed(asked: pa.Table) -> pa.Table:
    """For each block that asks, the sums of all blocks' amounts for its keys, in its own order."""
    keys = [np.cumsum(_values(k), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    del keys
    sums = np.bincount(at, weights=np.concatenate([_values(a) for a in asked["amounts"].to_pylist()])).astype(np.uint64)[at]
    return pa.table([asked["range"], asked["block"], pa.array([_planes(s) for s in np.split(sums, ends[:-1])], pa.binary())],
                    ["range", "block", "sums"])


def _answer(told: pa.Table, keys: np.ndarray) -> np.ndarray:
    """The sums for the keys that a block has asked for, in the order of ``keys``."""
    sums = np.empty(len(keys))
    sums[np.argsort(keys)] = np.concatenate([_values(s) for s in told.sort_by("range")["sums"].to_pylist()])
    return sums


def _ask_counts(batches: Iterable[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, data in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True):
            block = _unpacked(data.as_py())
            yield from _asked(name, np.concatenate(block.keys), np.concatenate(block.counts), ranges).to_batches()


def _scored(blocks: pa.Table, told: pa.Table, unseen: float, scale: float, norm: float) -> pa.Table:
    """The scores of a block's texts; ``unseen`` is the probability of one unknown word."""
    block = _unpacked(blocks["texts"][0].as_py())
    sizes = np.cumsum([len(k) for k in block.keys])
    ones, *longer = np.split(_answer(told, np.concatenate(block.keys)), sizes[:-1])
    weight = np.where(ones > 0, np.log10(np.maximum(ones, 1)) + scale, np.log10(unseen))
    arcs = [(codes[n > 0], n[n > 0]) for codes, n in zip(block.codes[1:], longer, strict=True)]
    model = compile_automaton(block.read.words, ones, weight, len(ones), *arcs)
    per_text = lambda values: np.bincount(block.read.text, weights=values[block.read.ids], minlength=block.rows.num_rows)
    found = pa.table([block.rows["doc_id"], pa.array(np.bincount(block.read.text)), pa.array(per_text(ones > 0).astype(np.int64)),
                      pa.array(per_text(np.log10(ones + 0.5) - norm)), pa.array(traverse(block.read, model))],
                     ["doc_id", "n_tokens", "n_known", "base", "score"])
    return found.filter(block.rows["scored"])


def unseen_words(total: int, once: int, twice: int) -> tuple[float, float]:
    """The probability that a token is a word never seen, and how many such words there are.

    Both follow from the words seen once and twice (the estimates of Good and
    Turing, and of Chao).
    """
    return (once + 0.5) / (total + 1), once * (once - 1) / (2 * (twice + 1)) + 1


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the automaton's log10-probability of the text, ``base_score``
    that of single words with half a count added to each. A token is a word
    (A-Z lower-cased) or the end of a text, and known if ``training`` has it.
    To ``base_score`` all unknown words are one event; ``score`` gives each the
    probability of one word among those still to be expected. A null or blank text is its end alone.
    Rows that share an id, or lack one, are added up. An empty ``training``
    knows nothing, and both scores are those of unknown words.
    """
    flagged = lambda rows, trains: rows.select(F.col("doc_id").cast("bigint"), "text", F.lit(trains).alias("trains"),
                                               F.lit(not trains).alias("scored"))
    return score_marked(flagged(documents, False).union(flagged(training, True)))


def score_marked(texts: DataFrame) -> DataFrame:
    """``score_texts`` for one table: rows marked ``scored`` by a model of those marked ``trains``; a row may be both."""
    spark = texts.sparkSession
    ship_package(spark)
    # One exchange of the texts serves both passes over them.
    blocks = (texts.select("doc_id", "text", "trains", "scored").mapInArrow(_packed, "block bigint, texts binary").repartition("block"))
    learnt = texts.where("trains")
    once, twice = (F.count(F.when(F.col("n") == k, 1)).alias(name) for k, name in ((1, "once"), (2, "twice")))
    seen = (learnt.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct"), once, twice).first())
    n_texts = learnt.count()
    total, distinct = seen.n + n_texts, seen.distinct + (n_texts > 0)
    norm = float(np.log10(total + 0.5 * (distinct + 1)))
    mass, words = unseen_words(total, seen.once, seen.twice)
    scale = float(np.log10((1 - mass) / max(total, 1)))
    ranges = min(max(LEAST_RANGES, total // RANGE_TOKENS), MOST_RANGES)
    asked = blocks.mapInArrow(partial(_ask_counts, ranges=ranges), ASKED)
    told = asked.groupBy("range").applyInArrow(_summed, TOLD)
    scored = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        lambda b, told: _scored(b, told, mass / words, scale, norm), SCORED)
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores by models of four fifths of the corpus; the others are marked ``held_out``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = score_marked(documents.select(F.col("doc_id").cast("bigint"), "text", (~held_out).alias("trains"), F.lit(True).alias("scored")))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
