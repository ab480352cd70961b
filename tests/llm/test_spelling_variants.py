import random
from collections import Counter

import pytest

from spendscope.llm import spelling_variants as variants
from spendscope.llm.spelling_variants import spelling_variants, words_of


def edits(word, alphabet):
    """All texts that differ from ``word`` by exactly one character."""
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    new = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    other = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    return (cut | new | other) - {word}


def expected(words, shortest=7, least=2, ratio=10):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= shortest and k >= least}
    alphabet, out = set("".join(n)), {}
    for w in n:
        near = sorted((e for e in edits(w, alphabet) if e in n), key=lambda e: (-n[e], e))
        form = near[0] if near and n[near[0]] >= ratio * n[w] else None
        out[w] = (form, n[w], len(near), form and n[form])
    rows = []
    for w, (form, *rest) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.append((w, form, root, *rest))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def made_up_words():
    """Made up for the tests: frequent words, their misspellings, chains of forms, repeated letters, long words."""
    rng = random.Random(11)
    words = [None, "", "short", "once only", "once only"]
    for _ in range(60):
        word = "".join(rng.choices("abé𝄞", k=rng.randint(6, 12)))
        words += [word] * rng.choice([1, 2, 40, 300])
        for e in rng.sample(sorted(edits(word, "abé𝄞")), 12):
            words += [e] * rng.choice([1, 2, 3, 25])
    for c in "axyz":
        for k, n in ((7, 2), (8, 30), (9, 400), (40, 3), (41, 90)):
            words += [c * k] * n
    rng.shuffle(words)
    return words


@pytest.mark.parametrize("block", [2000, 7])
def test_equals_a_search_of_all_edits(spark, made_up_words, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK", block)
    monkeypatch.setattr(variants, "TABLE_WORDS", 100)
    frame = spark.createDataFrame([(w, 1) for w in made_up_words], "word string, n int")
    got = spelling_variants(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(made_up_words)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 3


def test_short_words_and_other_limits(spark):
    words = ["a", "a", "b", "ab", "ab", "ab", "ab", "b", "b"]
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 1, 1, 2)
    assert sorted(map(tuple, got.collect()), key=str) == expected(words, 1, 1, 2)
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éclairs, ÉCLAIRS short misspelt_words x1234567"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "Éclairs"), (1, "Éclairs"), (1, "misspelt")]
