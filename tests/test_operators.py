"""Operator-level checks with small rows made up for the test, including a hot key."""

from pyspark.sql import functions as F

from spendscope.operators.joins import split_hot_join


def test_salted_join_equals_plain_join(spark):
    # Made-up rows for the test: key 1 holds a third of the rows, key 9 has no dimension row,
    # and some keys are null.
    big = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 11 + 2)) for i in range(3000)] + [(5000, 9)],
        "id long, k long",
    )
    small = spark.createDataFrame([(k, f"v{k}") for k in range(1, 9)], "k long, v string")
    for how in ("inner", "left"):
        got = sorted(split_hot_join(big, small, "k", how=how, salts=7).select("id", "k", "v").collect())
        want = sorted(big.join(small, "k", how).select("id", "k", "v").collect())
        assert got == want


def test_copies_of_a_hot_row_are_spread(spark):
    # Made-up rows for the test: one row copied 2,400 times over eight input partitions
    # (four fifths of all rows), plus other rows.
    big = spark.createDataFrame([(7, "same")] * 2400 + [(k % 50, f"r{k}") for k in range(600)], "k long, t string").repartition(8)
    small = spark.createDataFrame([(k, f"v{k}") for k in range(50)], "k long, v string")
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        joined = split_hot_join(big, small, "k", hot=spark.createDataFrame([(7,)], "k long"), salts=8)
        tasks = joined.where("t = 'same'").select(F.spark_partition_id().alias("p")).distinct().count()
        got = sorted(joined.select("k", "t", "v").collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == sorted(big.join(small, "k").select("k", "t", "v").collect())
    assert tasks > 1
