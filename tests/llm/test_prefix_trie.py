import hashlib
import random

import pytest

from spendscope.llm import prefix_trie as trie
from spendscope.llm.prefix_trie import prefix_trie


def expected(conversations):
    """All nodes by looking at every beginning of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, convs in members.items():
        d = len(node)
        below = [x for x in members if x[:d] == node]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        ends = sorted(c for c in convs if len(conversations[c]) == d)
        rows.append((
            min(convs), d, min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == d + 1 for x in below), len(leaves),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def made_up():
    """Conversations made up for the tests: shared beginnings, copies, one inside another, empty and missing turns, none at all."""
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes", "no, thanks", "ye", "s"]))
    out = {}
    for c in rng.sample(range(-5, 200), 90):
        known = rng.choice([*out.values(), []])
        out[c] = known[: rng.randint(0, len(known))] + [say() for _ in range(rng.choice([0, 0, 1, 3, 9]))]
    out[500], out[501] = [("user", "ab")], [("usera", "b")]
    return out


def frames(spark, conversations):
    rows = [(c, None if i == 0 else i, r or None, t or None, 7) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(6)
    return turns, spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")


@pytest.mark.parametrize("counters", [1 << 16, 64])
def test_equals_a_search_of_all_beginnings(spark, made_up, monkeypatch, counters):
    """With 64 counters the sketch proves almost nothing, and all the same the result is exact."""
    monkeypatch.setattr(trie, "PART", counters)
    monkeypatch.setattr(trie, "WIDEST", counters)
    monkeypatch.setattr(trie, "LIST_CHARS", 5)
    got = prefix_trie(*frames(spark, made_up))
    assert sorted(map(tuple, got.collect()), key=str) == expected(made_up)


def test_without_turns_or_conversations(spark, made_up):
    turns, ids = frames(spark, made_up)
    none = prefix_trie(turns.limit(0), ids)
    assert sorted(map(tuple, none.collect()), key=str) == expected({c: [] for c in made_up})
    assert prefix_trie(turns.limit(0)).collect() == []
    speaking = {c: t for c, t in made_up.items() if t}
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == expected(speaking)


def test_turns_without_a_conversation_and_repeated_turns(spark):
    rows = [(None, 1, "user", "lost"), (1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, 5, "user", "hi")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
