import hashlib
import re

import numpy as np

from spendscope.llm import decontamination
from spendscope.llm.decontamination import FMIndex, cut_benchmark_passages


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    out = []
    for doc_id, text in rows:
        w = tokens(text)
        hit, found = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    found |= ids
                    hit |= set(range(i, i + size))
        ids = ",".join(sorted(str(i) for i in found if i is not None)).encode()
        n = len({i for i in found if i is not None})
        out.append((doc_id, len(w), len(hit), n, hashlib.sha256(ids).hexdigest(), bool(hit)))
    return out


def test_finds_every_window_in_one_or_several_passes(spark, odd_documents, monkeypatch):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    part = lambda i, a, b: " ".join(tokens(rows[i][1])[a:b])
    items = [(1, part(5, 3, 40).upper()), (2, part(9, 0, 12) + "!"), (3, "la la la"), (4, ""), (5, None), (3, "la la la")]
    items += [(None, part(30, 5, 16)), (7, "never seen words here"), (10, part(12, 2, 14))]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 as doc_id", "'x' as items")
    want = sorted(expected(rows, items), key=str)
    assert sum(w[5] for w in want) > 10
    for size in (32_000_000, 150):
        monkeypatch.setattr(decontamination, "PHRASE_BYTES", size)
        got = [tuple(r)[:6] for r in cut_benchmark_passages(odd_documents, benchmark).collect()]
        assert sorted(got, key=str) == want


def test_null_texts_stay_null_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", 10)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "never seen"), (2, "words here")], "item_id long, text string")
    got = {r.doc_id: r.text for r in cut_benchmark_passages(docs, benchmark).collect()}
    assert got == {1: None, 2: "", 3: "one two three"}


def test_cuts_the_passage_and_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two three four! And this."), (2, "nothing")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one TWO three, four")], "item_id long, text string")
    got = {r.doc_id: r.text for r in cut_benchmark_passages(docs, benchmark).collect()}
    assert got == {1: "Keep this. ! And this.", 2: "nothing"}
    assert [r.n_hit for r in cut_benchmark_passages(docs, benchmark.limit(0)).collect()] == [0, 0]
    assert cut_benchmark_passages(docs.limit(0), benchmark).collect() == []


def test_index_counts_and_locates():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 500)
    index = FMIndex(text, 4)
    phrases = rng.integers(1, 4, (40, 3))
    low, high = index.search(phrases, np.full(40, 3))
    for phrase, a, b in zip(phrases, low, high, strict=True):
        want = [i for i in range(498) if (text[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_windows_take_few_bytes():
    """Made up for the test: items whose windows take far more room one by one than as words and places."""
    rng = np.random.default_rng(1)
    items = [(str(i), " ".join(map(str, rng.integers(0, 10**6, 200)))) for i in range(500)]
    phrases = decontamination.Phrases(items, 10)
    arrays = [x for x in vars(phrases).values() if isinstance(x, np.ndarray)]
    assert len(phrases.start) == 500 * 191
    assert sum(x.nbytes for x in arrays) < 4 * sum(len(t) for _, t in items)
