"""Quality counts against plain Python, and verdicts on planted junk; all texts are made up."""

import random
import re
from collections import Counter

from tidemark.llm.robust_quality import quality_verdicts, without_outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, distance string, rare int"


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    words = ["a", "B", "é", "#", "x|y", "東京", " ", "\x1c"]
    texts = [None, "", "\n\n", " \t", "a\n\na\n a", "one two"] + [
        "".join(rng.choice(words[:rng.randint(1, 8)]) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"])
                for _ in range(rng.randint(1, 120))) for _ in range(80)]
    texts.append("ab cd ef gh ij kl mn op " * 3000)
    documents = spark.createDataFrame([(i % 70, t, None, "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = quality_verdicts(documents).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i % 70, *counts(t)) for i, t in enumerate(texts))
    assert not any(r.kept for r in got if r.base_failed)


def test_junk_stands_apart_in_its_own_group(spark):
    """One source is full of table bars, which are odd elsewhere; rare sources are judged with their language."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    prose = lambda sign: " ".join(w + sign * (rng.random() < 0.5) for w in rng.choices(vocabulary, k=rng.randint(40, 200)))
    rows = [(i, prose("|" if source == "tables" else ""), None, source, "x", 1)
            for i, source in enumerate(["tables"] * 150 + ["books"] * 150 + [None] * 30 + [f"rare{k}" for k in range(30)])]
    junk = {1000 + i: source for i, source in enumerate(["books"] * 8 + ["new"])}
    rows += [(i, prose("#|"), None, source, "x", 1) for i, source in junk.items()]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in without_outliers(documents).collect()}
    assert not kept & set(junk)
    assert len(kept) >= len(rows) - len(junk) - 2


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert quality_verdicts(nothing).collect() == [] and without_outliers(nothing).columns == nothing.columns
