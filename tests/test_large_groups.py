"""Distinct counts of large groups stay within their stated error."""

from pyspark.sql import functions as F

from spendscope.plans.sketches import HLL_LG_K


def test_three_hundred_large_groups_are_within_five_percent(spark):
    """Made up for the test: 300 groups of 40,000 different values each, in sketches merged from four parts."""
    values = spark.range(300 * 40_000).select((F.col("id") % 300).alias("g"), (F.col("id") % 4).alias("part"), F.md5(F.col("id").cast("string")).alias("v"))
    parts = values.groupBy("g", "part").agg(F.hll_sketch_agg("v", HLL_LG_K).alias("s"))
    found = parts.groupBy("g").agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("n"))
    low, high, groups = found.agg(F.min("n"), F.max("n"), F.count("*")).first()
    assert groups == 300 and 38_000 <= low and high <= 42_000
