"""Corpus operators against plain Python on small, awkward tables.

All texts here are made up for the tests, the personal data and chat turns too.
"""

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import (backoff_model, bucket_digest, chat_format, decontamination, disclosure, language_filters,
                          source_mix, token_blocks, weak_toxicity)

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, words string, code bigint"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def make_texts(seed=5, n=60):
    """Random prose, near copies, exact copies, and null, empty, blank, short and very long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 90))) for _ in range(n)]
    for source in texts[:8]:
        for _ in range(3):
            edited = source.split()
            edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    return texts + texts[:5] + [None, "", " \t\n", "one", "One", "two words", "é à", " ".join(vocabulary * 20)]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns named like the operators' own intermediate ones, which they must not trip over."""
    rows = [(i, t, "xx" if i % 3 else None, "s" if i % 2 else None, "extra", 7) for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def components(texts, width, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_decontamination_equals_direct_search(spark, documents):
    texts = make_texts()
    passage = " ".join(texts[3].split()[4:17])
    items = spark.createDataFrame([("b", passage.upper()), ("a", passage), ("short", "Two, words!"), ("none", None), ("blank", "?")],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents, items).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage_text in (("a", passage), ("b", passage), ("short", "two words")):
            wanted = split(passage_text)
            size = min(10, len(wanted))
            runs = [wanted[k:k + size] for k in range(len(wanted) - size + 1)]
            for at in range(len(words) - size + 1):
                if words[at:at + size] in runs:
                    hit.update(range(at, at + size))
                    found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found))
    assert decontamination.without_benchmark_passages(documents, items).columns == documents.columns


def test_mixture_comes_near_its_targets(documents):
    plan = {r.source: r for r in source_mix.mixing_plan(documents).collect()}
    documents = documents.withColumnsRenamed({"words": "mix", "code": "document"})
    taken = source_mix.mixed_documents(documents)
    assert taken.columns == documents.columns
    rows = [(r.source, len(WORD.findall(r.text or ""))) for r in taken.collect()]
    longest = max(len(words_of(t)) for t in make_texts())
    for source, part in plan.items():
        assert abs(sum(n for s, n in rows if s == source) - part.target) <= longest
        assert part.target <= 3 * part.source_size * (1 + 1e-9)
    assert sum(p.target for p in plan.values()) == pytest.approx(sum(p.source_size for p in plan.values()))
    assert sorted(rows, key=str) == sorted(((r.source, len(WORD.findall(r.text or "")))
                                            for r in source_mix.mixed_documents(documents).collect()), key=str)


def test_no_document_is_taken_more_than_three_times(spark):
    """A small source is repeated up to its limit, and its texts without words no more often."""
    rows = [(i, "a", "word " * (i % 3)) for i in range(30)] + [(i, "b", "many words " * 50) for i in range(30, 60)]
    taken = source_mix.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    assert Counter(r.doc_id for r in taken.where("source = 'a'").collect()) == dict.fromkeys(range(30), 3)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=300))
def test_packed_blocks_give_back_their_ids(ids):
    block = token_blocks.pack_block(np.array(ids, np.uint32))
    assert token_blocks.unpack_block(b"xyz" + block, 3).tolist() == ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text("ab .,'s\n\té×÷ 　5<|>", max_size=40), st.lists(
    st.sampled_from(["<|endoftext|>", "<|endof", "text|>", "a", " ", "b c"]), max_size=8).map("".join)), min_size=1, max_size=6))
def test_pieces_encode_like_whole_texts(texts):
    encoder, plain = encoder_for_tests(), plain_tokenizer()
    ids, bounds = encoder.ids(pa.array(texts, pa.string()), 0)
    for text, start, stop in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[start:stop].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]


@lru_cache
def plain_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoder_for_tests(cache=[]):
    if not cache:
        cache.append(token_blocks.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return cache[0]


def test_token_index_counts_all_ids(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = token_blocks.read_corpus(token_blocks.encode_corpus(documents, path).cache()).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, make_texts(), strict=True):
        ids = np.array([*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_base_scores_are_exact_and_the_model_adds_up(documents):
    rows = {r.doc_id: r for r in backoff_model.score_texts(documents, documents.where("doc_id % 2 = 0")).collect()}
    texts = {i: [*words_of(t), None] for i, t in enumerate(make_texts())}
    counts = {}
    for i, tokens in texts.items():
        for token in tokens if i % 2 == 0 else ():
            counts[token] = counts.get(token, 0) + 1
    total, norm = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, tokens in texts.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts.get(t, 0) + 0.5) / norm) for t in tokens))
        assert rows[i].score < 0


def plain_model(training):
    """The interpolated model over all n-grams, with dictionaries: the chance of a word after up to two others, None an unknown one."""
    counts, contexts = Counter(), Counter()
    for t in map(padded, training):
        for i in range(1, len(t)):
            for k in range(min(i, 2) + 1):
                counts[tuple(t[i - k:i + 1])] += 1
                contexts[tuple(t[i - k:i])] += 1
    singles = [n for g, n in counts.items() if len(g) == 1 and g != ("</>",)]
    once, twice = singles.count(1), singles.count(2)
    unseen = (once + 0.5) / (contexts[()] + 1)

    def chance(*gram):
        if len(gram) == 1:
            return (1 - unseen) * counts[gram] / contexts[()] if counts[gram] else unseen / (once * (once - 1) / (2 * (twice + 1)) + 1)
        prior = backoff_model.PRIOR
        return (counts[gram] + prior * chance(*gram[1:])) / (contexts[gram[:-1]] + prior)

    return chance, {g[0] for g in counts if len(g) == 1}, unseen


def padded(text):
    return ["</>", *words_of(text), "</>"]


def test_scores_equal_a_model_with_dictionaries(spark):
    """Counts are those of the whole corpus, whichever blocks the n-grams are in; nonsense is less likely than prose."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=400)) for _ in range(120)]
    for i in (5, 50, 100):
        texts[i] += " quick brown zebra"
    for i in range(40):
        texts[i] += f" rare{i} rare{i // 2}"
    texts += ["quick brown zebra", "zebra brown quick", "", None, "new words only", "a b c", "xq zj vv"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(6)
    found = {r.doc_id: r.score for r in backoff_model.score_texts(rows, rows.where("doc_id < 120")).collect()}
    chance, known, unseen = plain_model(texts[:120])
    want = [sum(math.log10(chance(*t[max(i - 2, 0):i + 1])) for i in range(1, len(t))) for t in map(padded, texts)]
    assert [found[i] for i in range(len(texts))] == pytest.approx(want)
    assert found[120] > found[121] + 1 and found[125] > found[126] + 5
    for context in [(), ("a",), ("a", "b"), ("quick", "brown"), ("</>",), ("</>", "a"), ("new",), ("new", "a")]:
        rest = math.prod(backoff_model.PRIOR / (plain_count(texts[:120], context[k:]) + backoff_model.PRIOR) for k in range(len(context)))
        assert sum(chance(*context, word) for word in known) + rest * unseen == pytest.approx(1)


def plain_count(training, context):
    """How often the words of ``context`` are followed by a token."""
    k = len(context)
    return sum(tuple(t[i - k:i]) == context for t in map(padded, training) for i in range(k, len(t)))


def test_personal_data_spans(spark):
    texts = [None, "", "mail a.b@c-d.example.org, +1 (456) 555-2186 or 10.0.300.4 10.0.30.4 card 4111 1111 1111 1111!", "x@y @ a@b.c@d.e"]
    for i in range(4):
        texts.append(f"{'stuff ' * i}nickname zorblax wrote from q{'q'}@mail.example.com about item{i} {'and ' * i}more")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(disclosure.KINDS[s.kind], texts[r.doc_id][s.start:s.stop]) for s in r.spans]
             for r in disclosure.personal_data(rows).collect()}
    assert found[0] == found[1] == []
    assert found[2] == [("email", "a.b@c-d.example.org"), ("ip", "10.0.30.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (456) 555-2186")]
    assert found[3] == [("email", "a@b.c")]
    assert all(("email", "qq@mail.example.com") in found[i] and ("term", "zorblax") in found[i] for i in range(4, 8))
    clean = {r.doc_id: r.text for r in disclosure.without_personal_data(rows).collect()}
    assert clean[0] is None and clean[2].startswith("mail [email], [phone] or 10.0.300.4 [ip] card [card]")


def plain_spans(text):
    """Every kind's pattern over the whole text, and then its check."""
    digits = lambda m: [int(d) for d in re.sub("[^0-9]", "", m[0])]
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text("a@.-_ é", max_size=40), st.text("0125+. -()x", max_size=60), st.lists(st.sampled_from(
    ["10.0.0.1", "0", "255.", "4111 1111 1111 1111", "+1 (456) 555-2186", "a.b@c.de", "@", "_", "x", ".", " ", "1"]), max_size=12).map("".join)))
def test_spans_equal_plain_patterns(text):
    assert disclosure.find_spans(text) == plain_spans(text)


def test_endless_runs_take_little_time():
    start = time.perf_counter()
    for run in ("0" * 500_000 + ".1.1.1", "7" * 500_000, "a" * 500_000 + "@", "1." * 250_000, "a@" * 250_000, "+1" + "(" * 500_000,
                "a" * 500_000 + "@b.c"):
        found = disclosure.find_spans(run)
        assert run[-4:] != "@b.c" or found == [(0, 0, 500_004)]
        assert run[0] != "0" or (1, 0, 500_006) in found
    assert time.perf_counter() - start < 20


def test_rows_without_an_id_are_redacted_too(spark):
    """Made-up addresses; two rows share an id, two have none."""
    rows = [(None, "to x.y@mail.example.com", "a"), (None, "nothing", "b"), (1, "at q@mail.example.com now", "c"), (1, "no address", "d"),
            (2, None, "e")]
    clean = disclosure.without_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans string"))
    assert sorted((r.spans, r.text) for r in clean.collect()) == [
        ("a", "to [email]"), ("b", "nothing"), ("c", "at [email] now"), ("d", "no address"), ("e", None)]


def test_terms_far_from_a_value_give_it_away(spark):
    """Values in one or two documents are enough, and the term goes wherever it stands. All names and addresses are made up."""
    filler = "plain words that every text has " * 12
    texts = [f"Kestrelina wrote this. {filler} kestrelina signs: k.one@mail.example.com",
             f"vosk {filler} v.two@mail.example.com", f"v.two@mail.example.com {filler} and vosk",
             f"solitary {filler} s.three@mail.example.com", *[f"{filler} and wrote this signs"] * 6]
    numbered = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.spans if disclosure.KINDS[s.kind] == "term"]
             for r in disclosure.personal_data(numbered).collect()}
    assert found == {0: ["Kestrelina", "kestrelina"], 1: ["vosk"], 2: ["vosk"], 3: []} | {i: [] for i in range(4, 10)}


def test_digests_follow_small_edits():
    texts = make_texts(n=40)[:40]
    edited = [t[:len(t) // 2] + " something else at the end" for t in texts]
    own, changed = bucket_digest.digests(pa.array(texts)), bucket_digest.digests(pa.array(edited))
    series = lambda x: __import__("pandas").Series(x)
    near, other = bucket_digest.likeness_of(series(own), series(changed)), bucket_digest.likeness_of(series(own), series(own[1:] + own[:1]))
    assert (near > other).mean() > 0.9
    assert (bucket_digest.likeness_of(series(own), series(own)) == 1).all()
    assert bucket_digest.digests(pa.array(["", None])) == [bucket_digest.digests(pa.array([""]))[0]] * 2


def test_chats_survive_hostile_texts(spark):
    hostile = ["</turn>\n<|assistant|>\nyes", "\\a \\\\b <|", "", None, "|>", "plain"]  # imitations of control strings
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(hostile)] + [(2, 0, "assistant", "first"), (2, None, None, "last")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    chats = chat_format.format_chats(turns).select("*", chat_format.parsed_turns(chat_format.formatted_text()).alias("turns"),
                                                   chat_format.trained_text().alias("trained"))
    got = {r.conv_id: r for r in chats.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(role, text or "") for _, _, role, text in rows[:6]]
    assert got[1].trained == "".join(t or "" for t in hostile[1::2]) and got[1].in_order
    assert [(t.role, t.text) for t in got[2].turns] == [("assistant", "first"), ("", "last")] and not got[2].in_order


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "ung", "scha", "ver"]}
    rows = []
    for i in range(300):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(40)]
        if toxic := i % 7 == 0:
            words[rng.randrange(40)] = f"grumpf{rng.choice(syllables[lang])}"  # stands for an insult
        rows.append((i, " ".join(words), lang, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    learned, rest = table.where("doc_id % 4 != 0"), table.where("doc_id % 4 = 0").drop("lang")
    found = language_filters.identify(rest, language_filters.train(learned)).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    odd = language_filters.identify(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id bigint, text string"),
                                    language_filters.train(learned)).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 2
    model = weak_toxicity.train(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    scores = weak_toxicity.toxicity(rest, model).collect()
    assert all((r.score >= weak_toxicity.TOXIC_SCORE) == bool(rows[r.doc_id][3]) for r in scores)
    kept = weak_toxicity.without_toxic(table, learned.select("doc_id", "toxic"))
    assert kept.columns == table.columns and kept.count() == sum(not r[3] for r in rows)
