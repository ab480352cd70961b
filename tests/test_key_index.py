"""Keys of a batch against stored ones. All keys are made up for the tests."""

import pytest

from spendscope.operators import key_index
from spendscope.operators.key_index import batch_key_counts, index_keys, index_words, maybe_stored


def test_an_index_never_misses_a_key_and_rules_out_most_others(spark):
    stored = spark.range(20_000).selectExpr("concat('k', id) as key").union(spark.sql("select null as key"))
    words = index_words(20_000)
    loads = [index_keys(stored.where(f"{'' if first else 'not '}key < 'k5'"), "key", words) for first in (True, False)]
    index = loads[0].union(loads[1])
    asked = spark.range(10_000, 60_000).selectExpr("concat('k', id) as key")
    found = {r.key for r in maybe_stored(asked, "key", index, words).collect()}
    assert found >= {f"k{i}" for i in range(10_000, 20_000)}
    assert len(found) - 10_000 < 0.03 * 40_000


@pytest.mark.parametrize("limit", [200_000, 3])
def test_counts_cover_batch_and_table(spark, monkeypatch, limit):
    monkeypatch.setattr(key_index, "BROADCAST_KEYS", limit)
    stored = spark.createDataFrame([(i,) for i in [*range(50), 7, 7, None]], "key long")
    batch = spark.createDataFrame([(i,) for i in [7, 8, 9, 10, 90, 90, 91, None, None]], "key long")
    index = index_keys(stored, "key", 20)
    got = {r.key: r.row_count for r in batch_key_counts(batch, stored, "key", index, 20).collect()}
    assert got == {7: 4, 8: 2, 9: 2, 10: 2, 90: 2, 91: 1, None: 2}
    nothing = batch.limit(0)
    assert batch_key_counts(nothing, stored, "key", index, 20).collect() == []
    alone = {r.key: r.row_count for r in batch_key_counts(batch, nothing, "key", index_keys(nothing, "key", 1), 1).collect()}
    assert alone == {7: 1, 8: 1, 9: 1, 10: 1, 90: 2, 91: 1, None: 2}
