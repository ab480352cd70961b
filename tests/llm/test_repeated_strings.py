import numpy as np
from test_repeated_passages import expected, key

from spendscope.llm import blocks, suffix_arrays
from spendscope.llm.suffix_arrays import remove_repeats, suffix_order


def test_removes_exactly_the_bytes_of_repeated_strings(odd_documents, monkeypatch):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    want = []
    for doc_id, n, gone, sha, flags in expected(
        rows, 50, lambda t: [bytes([b]) for b in (t or "").encode()], b"".join
    ):
        spans = sum(f and not (i and flags[i - 1]) for i, f in enumerate(flags))
        want.append((doc_id, n, gone, spans, sha))
    got = [tuple(r)[:5] for r in remove_repeats(odd_documents, 50).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)

    monkeypatch.setattr(suffix_arrays, "deal", lambda docs: blocks.deal(docs, 20_000))
    monkeypatch.setattr(suffix_arrays, "OFTEN", 20)
    got = [tuple(r)[:5] for r in remove_repeats(odd_documents, 50).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_suffix_order():
    rng = np.random.default_rng(3)
    for letters, n in ((2, 300), (4, 1000), (200, 500), (1, 40)):
        text = rng.integers(0, letters, n).astype(np.uint8)
        raw = text.tobytes()
        order = suffix_order(text, 50).tolist()
        assert sorted(order) == list(range(n))
        found = [raw[i : i + 50] for i in order]
        assert all(a <= b for a, b in zip(found, found[1:], strict=False))


def test_empty_table(odd_documents):
    assert remove_repeats(odd_documents.limit(0)).collect() == []
