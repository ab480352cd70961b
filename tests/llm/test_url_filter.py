import random

from spendscope.llm.url_filter import filter_urls


def test_learns_what_only_longer_contexts_tell_apart(spark):
    """The URLs are made up: both kinds have the same three characters in a row, but not the same four."""
    rng = random.Random(3)
    parts = {"a": ["xkmy", "zkmw"], "b": ["xkmw", "zkmy"]}
    url = lambda folder, kind: f"http://site.org/{folder}/" + "/".join(rng.choices(parts[kind], k=12))
    rows = [(i, url("ab"[i % 2], "ab"[i % 2])) for i in range(400)]
    rows += [(1000 + i, url("c", "ab"[i % 2])) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = filter_urls(pages, [("allow", "site.org/a/"), ("block", "site.org/b/")]).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.verdict for r in found} == {i: ("allow", "block")[i % 2] for i, _ in rows}
