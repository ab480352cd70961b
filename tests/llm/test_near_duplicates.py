import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm.near_duplicates import _strangers, bags, classes, components, occurrences, signatures, similarity
from spendscope.llm.text import flat, words


def groups(pairs, ids):
    at = {i: i for i in ids}

    def root(i):
        while at[i] != i:
            i = at[i]
        return i

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        at[b] = a
    return {i: root(i) for i in ids}


def test_classes_are_the_groups_of_all_pairs(spark):
    """The texts are made up: copies with a few words changed, some of them very often."""
    rng = random.Random(1)
    some = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    texts = [" ".join(some(rng.randint(1, 200))) for _ in range(60)]
    for changes in (1, 2, 3, 4, 12):
        base = some(250)
        for _ in range(25):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(250)] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [texts[70]] * 5 + ["a b", "a b", "a  b", "spam " * 100, "spam " * 90, "spam " * 30]
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, " "), (None, texts[70]), (None, "only here"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as name", "1 as class_id", "2 as key")
    ids = [i for i, _ in rows if i is not None]
    bag = [Counter(zip(*(w[k:] for k in range(5)), strict=False)) or Counter([tuple(w)]) for w in map(str.split, texts)]
    pairs = [
        (i, j) for i, a in enumerate(bag) for j, b in enumerate(bag[:i]) if (a & b).total() >= 0.8 * (a | b).total()
    ]
    want = groups(pairs, ids)
    got = classes(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == want
    assert {r.class_id for r in got if r.doc_id is None} == {want[70], None}
    assert classes(docs.limit(0)).collect() == []


def test_registers_agree_as_often_as_bags_are_similar():
    rng = random.Random(4)
    a = [f"w{i}" for i in range(400)] + ["x y z"] * 40
    agree, true = [], []
    for changes in (3, 15, 60):
        b = list(a)
        for _ in range(changes):
            b[rng.randrange(len(b))] = "new" + str(rng.random())
        texts = [" ".join(a), " ".join(b)]
        true.append(similarity(*occurrences(pa.array(texts))))
        r = signatures(*bags(words(*flat(pa.array(texts))), 2), 2)
        agree.append(np.mean(r[0] == r[1]))
    assert agree == pytest.approx(true, abs=0.13)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 85)], "a long, b long")
    got = {r.doc_id: r.class_id for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80, 85: 80}


def test_a_common_passage_brings_only_similar_documents_together(spark):
    """The texts are made up: all share a long passage, and some of them their other words too, but for a few."""
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(180)]
    texts = []
    for _ in range(60):
        own = [f"w{rng.random()}" for _ in range(rng.randint(40, 70))]
        texts.append(passage + own)
        if rng.random() < 0.3:
            texts.append(passage + own[:-3] + ["x", "y"])
    held = occurrences(pa.array([" ".join(t) for t in texts]))
    alike = {(i, j) for i in range(len(held)) for j in range(i) if similarity(held[i], held[j]) >= 0.8}
    contents = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(held)], "doc_id long, bag binary")
    members = spark.range(len(held)).selectExpr("1L as key", "id as doc_id", "id as g")
    got = {(r.a, r.b) for r in _strangers(members, contents, 0.8).collect()}
    assert len(alike) > 10
    assert alike <= got
    assert len(got) < len(texts) * 3
