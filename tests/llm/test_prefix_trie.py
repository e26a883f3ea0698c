"""The tree of shared openings and list totals against plain Python; all chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm.list_ranking import list_totals
from tidemark.llm.prefix_trie import conversation_tree


def test_list_totals_follow_two_shuffled_lists(spark):
    rng = random.Random(1)
    lists = [[f"{name}{i}" for i in range(n)] for name, n in (("a", 300), ("b", 1))]
    rows, want = [], {}
    for items in lists:
        total = 0
        for before, item in zip([None, *items], items):
            value = rng.randint(-5, 5)
            total += value
            rows.append((item, before, value))
            want[item] = total
    rng.shuffle(rows)
    links = spark.createDataFrame(rows, "item string, before string, v bigint")
    for short in (1000, 20):
        assert {r.item: r.v for r in list_totals(links, ["v"], short).collect()} == want
    assert list_totals(links.where("false"), ["v"]).collect() == []


def expected(rows, ids):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(chats.get(c, []))) for c in {*chats, *ids}}
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[k] for k in below) or 1
        saved[opening] = sum(saved[k] for k in below) + (len(members[opening]) - 1) * (len(opening[-1][1]) if opening else 0)
    return {(min(of), len(k), min(members[k[:-1]]) if k else None, len(of), len(children[k]), leaves[k], saved[k],
             hashlib.sha256(",".join(str(c) for c in sorted(of) if len(chats[c]) == len(k)).encode()).hexdigest())
            for k, of in members.items()}


@pytest.mark.parametrize("short", [1000, 15])
def test_tree_equals_plain_trie(spark, short):
    """A short limit makes the tour go through several rounds."""
    rng = random.Random(7)
    rows = [(None, 1, "user", "no conversation")]
    for conv in range(-3, 60):
        rows += [(conv, turn if turn else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "hello", "é", "", None]))
                 for turn in range(rng.randint(1, 6))]
    rows += [(100, 1, "user", "ab"), (100, 1, "user", "ab"), (101, 1, "use", "rab"), (1 << 40, 2, "user", "ab")]
    rows += [(200, turn, "user", f"turn {turn}") for turn in range(80)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn int, role string, text string, depth string")
    silent = spark.createDataFrame([(300,), (None,), (5,)], "conv_id bigint")
    got = conversation_tree(turns, silent, short)
    assert {tuple(r) for r in got.collect()} == expected(rows, {300})


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
