import hashlib

import numpy as np

from spendscope.llm import blocks, recompression
from spendscope.llm.recompression import remove_repeats
from spendscope.llm.text import words


def expected(rows, size, units, glue):
    """Every row's units that no earlier document covers, by looking at all windows."""
    first = {}
    for doc_id, text in rows:
        rank = float("inf") if doc_id is None else doc_id
        u = units(text)
        for i in range(len(u) - size + 1):
            key = glue(u[i : i + size])
            first[key] = min(first.get(key, float("inf")), rank)
    out = []
    for doc_id, text in rows:
        rank = float("inf") if doc_id is None else doc_id
        u = units(text)
        gone = [False] * len(u)
        for i in range(len(u) - size + 1):
            if first[glue(u[i : i + size])] < rank:
                gone[i : i + size] = [True] * size
        kept = glue([x for x, g in zip(u, gone, strict=True) if not g])
        out.append((doc_id, len(u), sum(gone), hashlib.sha256(kept).hexdigest(), gone))
    return out


def key(row):
    return str(row)


def test_removes_exactly_the_words_of_repeated_windows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = expected(rows, 50, lambda t: (t or "").encode().split(), b" ".join)
    found = remove_repeats(odd_documents, 50).collect()
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found]
    assert sorted(got, key=key) == sorted([w[:4] for w in want], key=key)
    assert sum(r[2] for r in got) > 1000
    for r in found:
        left = (r.text or "").encode().split()
        assert hashlib.sha256(b" ".join(left)).hexdigest() == r.kept_sha256


def test_several_blocks_give_the_same_result(odd_documents, monkeypatch):
    whole = remove_repeats(odd_documents, 50).collect()
    monkeypatch.setattr(recompression, "deal", lambda docs: blocks.deal(docs, 9_000))
    cut = remove_repeats(odd_documents, 50).collect()
    assert sorted(whole, key=key) == sorted(cut, key=key)


def test_a_passage_that_only_neighbours_share_is_found(spark):
    """The texts are made up: 50 words twice in a row, and 50 words that end one document and open the next."""
    same, border = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    rows = [(1, same), (2, "too short"), (3, same), (4, "before " + border), (5, border + " after")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 0, 3: 50, 4: 0, 5: 50}


def test_symbols_inside_a_passage_do_not_depend_on_what_surrounds_it():
    passage = " ".join(f"w{i * i % 37}" for i in range(60))
    first, second = (np.frombuffer(t.encode(), np.uint8) for t in (f"a b {passage} c", f"{passage} {passage} d e f"))
    keys = [
        recompression.window_keys(words(t, np.array([0, len(t)])), 50)[1].tolist() for t in (first, second)
    ]
    assert keys[0][2:13] == keys[1][:11]


def test_empty_table(odd_documents):
    assert remove_repeats(odd_documents.limit(0)).collect() == []
