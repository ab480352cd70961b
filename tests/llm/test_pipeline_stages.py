"""The stages that cut and pack, on odd documents. All texts are made up for the test."""

import hashlib

from corpus_pipeline import new_passages, packed_documents, uncontaminated_documents
from spendscope.session import run_dir


def words(seed, n):
    return " ".join(hashlib.md5(f"{seed}{i}".encode()).hexdigest()[:7] for i in range(n))


def odd_rows(spark):
    shared = words("shared", 60)
    rows = [
        (1, f"{words('a', 30)} {shared}", 1), (2, f"{shared} {words('b', 30)}", 2), (3, shared, 3), (4, "", 4), (5, None, 5),
        (6, words("long", 30_000), 6), (7, words("c", 20), 7), (7, words("c", 20), 7), (None, words("d", 20), 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, block int"), shared


def test_shared_passages_stay_in_the_first_document_only(spark):
    docs, shared = odd_rows(spark)
    kept = new_passages(spark, docs, "")
    assert kept.columns == docs.columns
    text = {r.block: r.text for r in kept.collect()}
    assert [b for b, t in text.items() if shared in t] == [1]
    assert text[2].split() == words("b", 30).split() and text[6] == words("long", 30_000)
    assert not {3, 4, 5} & text.keys() and {7, 8} <= text.keys()
    assert new_passages(spark, docs.limit(0), "").collect() == []


def test_shared_passages_go_whatever_the_ids_are(spark):
    shared = words("shared", 60)
    ids = [None, 4, 4, 4, None, 9]
    rows = [(doc_id, f"{words(i, 30)} {shared}", i) for i, doc_id in enumerate(ids)]
    kept = new_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, given int"), "").collect()
    assert sorted((r.given, r.doc_id) for r in kept) == list(enumerate(ids))
    (holder,) = (r for r in kept if shared in r.text)
    assert holder.doc_id == 4
    assert all(r.text.split() == words(r.given, 30).split() for r in kept if r is not holder)


def test_benchmark_passages_go_and_the_rest_stays(spark):
    docs, _ = odd_rows(spark)
    folder = run_dir(spark, "benchmark")
    items = [(1, words("c", 20)), (2, None), (3, " ".join(words("long", 30_000).split()[500:540]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = uncontaminated_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    text = {r.block: r.text for r in kept.collect()}
    assert text.keys() == {1, 2, 3, 4, 5, 6, 8} and text[4] == "" and text[5] is None
    assert len(text[6].split()) == 30_000 - 40
    assert uncontaminated_documents(spark, docs.limit(0), folder).collect() == []


def test_every_document_is_packed(spark):
    docs, _ = odd_rows(spark)
    packed = packed_documents(spark, docs, "").collect()
    assert all(1 <= r.length <= 2048 and r.offset + r.length <= 2048 for r in packed)
    assert sum(r.piece == 0 for r in packed) == docs.count()
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert packed_documents(spark, docs.limit(0), "").collect() == []
