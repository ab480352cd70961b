"""Quality rules, token counts, packing, shards and URL verdicts on small tables made up for the tests."""

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm.jobs import URL_RULES, tokenizer
from spendscope.llm.packing import fullest, pack, plan_sequences
from spendscope.llm.quality_rules import apply_quality_rules
from spendscope.llm.sharding import assign_shards
from spendscope.llm.token_counts import token_counts
from spendscope.llm.url_filter import filter_urls

ODD = [None, "", " \n ", "I'm  here\t\tnow! <|endoftext|> end", "Ünï日本 e\u0301 ſ İ 😀" * 9, "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, ODD[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as n_bytes", "3 as task")


def test_token_counts_are_the_tokenizers(texts):
    encode = Tokenizer.from_str(tokenizer("byte_bpe_50k.json")).encode
    for r in token_counts(texts, tokenizer("byte_bpe_50k.json")).join(texts.select("doc_id", "text").distinct(), "doc_id").collect():
        n = len(encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 1024)


def test_packing_keeps_every_token_and_fills_sequences(texts):
    encode = Tokenizer.from_str(tokenizer("word_bpe_49k.json")).encode
    rows = pack(texts, tokenizer("word_bpe_49k.json"), 512, keep_ids=True).collect()
    want = Counter()
    for r in texts.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 0]
        want[r.doc_id, b"".join(i.to_bytes(4, "little") for i in ids)] += 1
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    assert max(held.values()) <= 512
    single = {k: v for k, v in want.items() if v == 1 and k[0] is not None}
    for doc_id, ids in single:
        if doc_id != 3:
            assert b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == doc_id) == ids


def test_fullest_finds_the_best_sum():
    assert sum(fullest({7: 2, 5: 1, 3: 4}, 22)) == 22
    assert sum(fullest({9: 3}, 26)) == 18
    rng = random.Random(2)
    counts = Counter(min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(5000))
    plan = plan_sequences(dict(counts), 100)
    assert Counter({k: sum(p[2] for p in plan if p[0] == k) for k in counts}) == counts
    used = 1 + max(p[3] + p[2] - 1 for p in plan)
    assert used <= -(-sum(k * v for k, v in counts.items()) // 100) + 1


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + [(7, "y" * 40)] * 2000 + [(5000, "z" * 900), (None, None)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").withColumn("h", F.lit(1)), 800)
    assert got.count() == len(rows)
    sizes = got.groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert all(r.n <= 800 or r.rows == 1 for r in sizes)
    names = {r.shard for r in sizes}
    assert not any(n[:k] in names for n in names for k in range(len(n)))
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 9).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "https://example.org/en/2", "http://x.com/de/1#a", "x.org/", None]
    urls += ["http://org", "http://borg/", "s://u://v.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'h' as host", "0 as row")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, URL_RULES).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"),
        3: ("x.com", "/de/1", "com/de/", "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("org", "", None, got[6][3]),
        7: ("borg", "/", None, got[7][3]),
        8: ("u:", "//v.org/a", None, got[8][3]),
    }


def test_classifiers_separate_documents_they_have_not_seen(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8)))
    rows = []
    for i in range(2900):
        text = [word() for _ in range(60)]
        bad, abusive = i % 5 == 0, i % 7 == 0
        text = [w.upper() + "!!" for w in text] if bad else text
        text[rng.randrange(60)] = "scumbag" if abusive else "person"
        rows.append((i, " ".join(text), int(not bad), int(abusive)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs = frame.select("doc_id", "text").union(spark.createDataFrame([(5000, None), (5001, "a b c d e " * 20)], "doc_id long, text string"))
    judged = apply_quality_rules(docs, frame.where("doc_id < 2600").drop("text"))
    got = {r.doc_id: r for r in judged.collect()}
    assert sum(got[i].kept == (q == 1 and t == 0) for i, _, q, t in rows[2600:]) >= 0.97 * 300
    assert (got[5000].base_failed, got[5000].n_words, got[5001].n_repeat_words) == (True, 0, 100)
    assert {r.doc_id: r for r in judged.repartition(3).collect()} == got
    assert os.environ["TOKENIZER_DIR"]
