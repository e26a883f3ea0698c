"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every four-byte gram that is common enough in a language is put into that
language's Bloom filter. The filters of all languages are stored side by side:
one table entry holds a bit per language, so a few lookups tell every language
that has a gram at once. A text's grams are counted per language, the hits to
be expected by chance are taken off, and the language with most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.texts import flat_bytes, mixed, text_slices
from tidemark.session import ship_package

LOOKUPS = 3
TABLE_BITS = 21
#: A language has a gram that makes up this share of its grams, and at least a part of the gram's greatest share.
COMMON_SHARE = 2e-5
PART_OF_GREATEST = 0.25
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


class Filters(NamedTuple):
    """``table[i, w]`` holds bits of languages 64 * w to 64 * w + 63; ``chance`` is each language's false-hit rate."""

    languages: tuple[str, ...]
    table: np.ndarray
    chance: np.ndarray


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte grams of letters (others as blanks) and the text that each is from."""
    data, bounds = flat_bytes(texts)
    wide = _FOLDED[data].astype(np.uint32)
    if len(wide) < 4:
        return wide[:0], np.zeros(0, np.int64)
    codes = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    whole = text[:-3] == text[3:]
    return codes[whole], text[:-3][whole]


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    code = mixed(codes.astype(np.uint64) + np.uint64(1))
    for i in range(LOOKUPS):
        yield (code >> np.uint64(TABLE_BITS * i) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        codes, text = grams(batch.column("text"))
        languages = batch.column("lang").dictionary_encode()
        own = languages.indices.to_numpy()[text]
        for i, language in enumerate(languages.dictionary.to_pylist()):
            found, times = np.unique(codes[own == i], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found, pa.int64()),
                                              pa.array(times, pa.int64())], ["lang", "gram", "n"])


def train(documents: DataFrame) -> Filters:
    """Filters from all rows with a text and a ``lang``. Their size is bounded: a language has at most 1 / COMMON_SHARE grams."""
    ship_package(documents.sparkSession)
    counts = (documents.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    rows = shares.where(F.col("share") >= COMMON_SHARE).toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    rows = rows[rows["share"] >= PART_OF_GREATEST * rows.groupby("gram")["share"].transform("max")]
    table = np.zeros((1 << TABLE_BITS, len(languages) // 64 + 1), np.uint64)
    for i, language in enumerate(languages):
        for slots in _slots(rows.loc[rows["lang"] == language, "gram"].to_numpy()):
            table[slots, i // 64] |= np.uint64(1 << i % 64)
    filled = [float((table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()) for i in range(len(languages))]
    return Filters(languages, table, np.array(filled) ** LOOKUPS)


def _identified(batches: Iterable[pa.RecordBatch], filters: Filters) -> Iterator[pa.RecordBatch]:
    names = np.array([*filters.languages, UNKNOWN], object)
    for batch in text_slices(batches):
        codes, text = grams(batch.column("text"))
        n = batch.num_rows
        total = np.bincount(text, minlength=n)
        hits = np.zeros((n, len(filters.languages)))
        slots = list(_slots(codes))
        for word in range(filters.table.shape[1]):
            has = np.bitwise_and.reduce([filters.table[s, word] for s in slots])
            for i in range(64 * word, min(64 * word + 64, len(filters.languages))):
                found = (has >> np.uint64(i % 64) & np.uint64(1)).astype(bool)
                hits[:, i] = np.bincount(text[found], minlength=n)
        hits = np.maximum(0, hits - total[:, None] * filters.chance) / (1 - filters.chance)
        lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
        if filters.languages:
            best = np.where(lettered, hits.argmax(axis=1), -1)
            score = np.where(lettered, hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9), 0.0)
        else:
            best, score = np.full(n, -1), np.zeros(n)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                          pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])


def identify(documents: DataFrame, filters: Filters) -> DataFrame:
    """(doc_id, lang_pred, score) for each row.

    ``score`` is the winner's part of all languages' hits. A null text or one
    without letters is ``und`` with score 0, as is every text if nothing was
    learned. A text whose grams no language has gets the first language, with
    score 0; ties go to the first by name.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(filters)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _identified(batches, shared.value), "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the ids, marked ``held_out``, is not learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify(documents, train(documents.where(~held_out))).select("doc_id", held_out.alias("held_out"),
                                                                         "lang_pred", "score")
