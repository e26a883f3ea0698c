"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing them is not enough if a word in the same document tells as much: a
nickname that occurs only in the documents of one address still points to it.
So the corpus is asked how much each term reveals. A term's disclosure of a
value is the part of the term's occurrences that lie in documents with that
value; its information about the value is then all but ``-log2`` of that part.
``DOUBT`` more occurrences are assumed elsewhere, so that a word seen once in
the whole corpus tells nothing, while two occurrences can be enough, even in a
single document. Terms within ``HIDDEN_BITS`` of certainty are spans to be
removed wherever they stand in the documents that have the value.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored
from tidemark.llm.texts import text_slices
from tidemark.session import ship_package

KINDS = ("email", "ip", "card", "phone", "term")
DOUBT = 2
HIDDEN_BITS = 1.0

DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: Four numbers; where the digits at one place don't begin a match, no later ones of the same number do.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What can stand before the @ of an address.
MAIL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: All signs that a number can have, so that numbers are sought only in runs of them.
NUMBER_RUN = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
TERM = regex.compile(r"\p{L}{3,}")

SPANS = "array<struct<kind: int, start: int, stop: int>>"
FOUND = (f"row bigint, doc_id bigint, text_key bigint, spans {SPANS}, held array<bigint>, "
         "terms array<struct<term: bigint, at: array<struct<start: int, stop: int>>>>")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All (kind, start, stop) by pattern, ordered; matches that fail their kind's check are dropped.

    The time taken grows with the text's length, whatever it holds.
    """
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        left = at
        while left > done and text[left - 1] in MAIL_SIGNS:
            left -= 1
        domain = DOMAIN.match(text, at + 1) if left < at else None
        if domain:
            spans.append((0, left, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for run in NUMBER_RUN.finditer(text):
        spans += [(1, *m.span()) for m in IP.finditer(text, *run.span())
                  if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        spans += [(2, *m.span()) for m in CARD.finditer(text, *run.span())
                  if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [(3, *m.span()) for m in PHONE.finditer(text, *run.span()) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def values_of(text: str, spans: list[tuple[int, int, int]]) -> set[int]:
    """Keys of the different values that the spans hold, however they are written."""
    return {_key(f"{KINDS[kind]}:{text[start:stop].lower() if kind == 0 else _digits(text[start:stop])}") for kind, start, stop in spans}


def terms_outside(text: str, spans: list[tuple[int, int, int]]) -> dict[int, list[tuple[int, int]]]:
    """The places of each term, by its key, where it touches no span."""
    taken, at, found = sorted((start, stop) for _, start, stop in spans), 0, defaultdict(list)
    for m in TERM.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or m.end() <= taken[at][0]:
            found[m[0].lower()].append(m.span())
    return {_key(term): places for term, places in found.items()}


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    kinds = [pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])), pa.list_(pa.int64()),
             pa.list_(pa.struct([("term", pa.int64()), ("at", pa.list_(place))]))]
    row = TaskContext.get().partitionId() << 33
    for batch in text_slices(batches):
        texts = batch.column("text").to_pylist()
        spans = [find_spans(t) if t else [] for t in texts]
        listed = [[dict(zip(("kind", "start", "stop"), x)) for x in s] for s in spans]
        held = [list(values_of(t, s)) if s else [] for t, s in zip(texts, spans, strict=True)]
        terms = [[{"term": k, "at": [{"start": a, "stop": b} for a, b in places]} for k, places in terms_outside(t, s).items()] if s else []
                 for t, s in zip(texts, spans, strict=True)]
        columns = [pa.array(x, k) for x, k in zip((listed, held, terms), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(texts)), pa.int64()), batch.column("doc_id"),
                                          batch.column("text_key"), *columns], ["row", "doc_id", "text_key", "spans", "held", "terms"])
        row += len(texts)


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs, and how often in documents that have a value."""
    for batch in text_slices(batches):
        plain, beside = Counter(), Counter()
        for text in filter(None, batch.column("text").to_pylist()):
            if spans := find_spans(text):
                beside.update({k: len(places) for k, places in terms_outside(text, spans).items()})
            else:
                plain.update(TERM.findall(text))
        keys = [*map(_key, map(str.lower, plain)), *beside]
        times = [*plain.values(), *beside.values()]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(times, pa.int64()),
                                          pa.array([0] * len(plain) + [*beside.values()], pa.int64())], ["term", "n", "beside"])


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for each document: structs (kind, start, stop) in code points, ordered, ``kind`` by place in ``KINDS``.

    Null and blank texts have no spans. Each row counts as a document of its
    own, also where rows share an id.
    """
    return _marked(documents).select("doc_id", "spans")


def _marked(documents: DataFrame) -> DataFrame:
    """``personal_data`` with a hash of each text; equal texts have equal spans."""
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"))
    found = stored(documents.mapInArrow(_found, FOUND), "personal-data")
    tells = lambda together: -F.log2(F.col(together) / (F.col("n") + DOUBT)) <= HIDDEN_BITS
    counted = documents.select("text").mapInArrow(_term_counts, "term bigint, n bigint, beside bigint").groupBy("term")
    # No value can have more of a term's occurrences than all values together.
    telling = stored(counted.agg(F.sum("n").alias("n"), F.sum("beside").alias("beside")).where((F.col("beside") > 0) & tells("beside"))
                     .select("term", "n"), "telling-terms")
    near = found.select("row", F.explode("terms").alias("found")).select("row", "found.*").join(telling, "term")
    # Values that stand in the same documents are told by the same terms, so one of them is enough.
    held = found.select("row", F.explode("held").alias("value"))
    alike = stored(held.groupBy("value").agg(F.bit_xor(F.xxhash64("row")).alias("places")), "value-places")
    near = stored(near.join(held.join(alike, "value").select("row", "places").distinct(), "row"), "terms-with-values")
    revealing = stored(near.groupBy("places", "term").agg(F.sum(F.size("at")).alias("together"), F.first("n").alias("n"))
                       .where(tells("together")).select("places", "term"), "revealing-terms")
    as_spans = F.transform("at", lambda a: F.struct(F.lit(len(KINDS) - 1).alias("kind"), a["start"].alias("start"), a["stop"].alias("stop")))
    added = near.join(revealing, ["places", "term"]).groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list(as_spans))).alias("added"))
    return found.select("row", "doc_id", "text_key", "spans").join(added, "row", "left").select(
        "doc_id", "text_key", F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(SPANS)))).alias("spans"))


def redacted(text: str | None, spans: list) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, of the first's kind."""
    if text is None:
        return None
    parts, done = [], 0
    for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans or []):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, stop)
    return "".join([*parts, text[done:]])


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, personal data and disclosing terms generalised to their kind.

    Spans are brought to the texts that have them, whatever the rows' ids.
    """
    spans = _marked(documents).where(F.size("spans") > 0).dropDuplicates(["text_key"]).select("text_key", "spans")
    whole = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_key"))
    replaced = F.udf(redacted, "string", useArrow=True)("document.text", "spans")
    return whole.join(spans, "text_key", "left").select(F.col("document").withField(
        "text", F.when(F.col("spans").isNull(), F.col("document.text")).otherwise(replaced)).alias("document")).select("document.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the pattern spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return found.select("doc_id", *map(count, range(4)), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), count(4))
