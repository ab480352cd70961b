import hashlib
import random
import re

from pyspark.sql import functions as F

from spendscope.llm import exact_duplicates
from spendscope.llm.exact_duplicates import chunks, equal_texts, without_copies


def normal(text):
    return re.sub(r"[\t-\r ]+", " ", text or "")


def made_up_rows():
    """Made up for the tests: copies that differ in white space, near copies, long texts, nulls and repeated ids."""
    rng = random.Random(3)
    long = "".join(rng.choice("abc .,\né日𝄞") for _ in range(30_000))
    plain = "x" * 20_000
    texts = ["", None, " ", "\n\t", "a b", "a  b", "a\x0bb", "a b ", "a b", "a\x1cb", long, long.replace(" ", "\r\n"), long + "z",
             "z" + long, long[:9000] + "!" + long[9000:], plain, plain, plain + "x"]
    rows = [(i, t, i) for i, t in enumerate(rng.sample(texts * 2, 2 * len(texts)))]
    return rows + [(3, "same id", 100), (3, "same id", 101), (None, "same  id", 102), (None, "no id", 103), (None, "no id", 104)]


def test_equals_a_comparison_of_all_texts(spark):
    rows = made_up_rows()
    got = equal_texts(spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(5))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    want = []
    for doc_id, text, _ in rows:
        same = groups[normal(text)]
        keep = min((i for i in same if i is not None), default=None)
        want.append((doc_id, keep, len(same), hashlib.sha256(normal(text).encode()).hexdigest()))
    found = got.collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_kept_rows_have_all_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t, _ in rows})
    assert equal_texts(docs.limit(0)).collect() == without_copies(docs.limit(0)).collect() == []


def test_chunks_join_to_the_text_and_follow_its_content(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh  .") for _ in range(50_000))
    cut = [r.c for r in spark.createDataFrame([(text,), ("new start, " + text,)], "t string").select(chunks(F.col("t")).alias("c")).collect()]
    assert "".join(cut[0]) == text and max(map(len, cut[0] + cut[1])) <= 8192
    assert len(set(cut[0]) & set(cut[1])) > 0.5 * len(cut[0])


def test_names_that_clash_are_replaced(spark, monkeypatch):
    """Under the first seed, all chunks of one length have the same name."""
    proper = exact_duplicates.name
    monkeypatch.setattr(exact_duplicates, "name", lambda c, seed: proper(c if seed else F.length(c).cast("string"), seed))
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id int, text string")
    assert {r.doc_id: r.keep_id for r in equal_texts(docs).collect()} == {1: 1, 2: 2, 3: 1}
