"""How far the amounts of the cashback report vary with the customers who happen to be in the portfolio.

In a resample every customer counts k times, k drawn from the Poisson distribution with mean 1.
Together, m customers with equal spend count Poisson(m) times. So each group of the report is
first reduced to a histogram of its customers' spend, whose size has a fixed bound, and one
draw per bar stands for all its customers.
"""

from __future__ import annotations

import zlib
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.plans.cashback import Portfolio, cannibalization
from spendscope.schema import DEFAULT_RATE

#: Groups of up to this many customers keep every amount; in larger ones, amounts within 1% share a bar.
EXACT_CUSTOMERS = 5000
RESAMPLES = 4000

BOUNDS = ("cost_low", "cost_high", "cannibalized_low", "cannibalized_high")


def spend_histogram(portfolio: Portfolio) -> DataFrame:
    """``segment``, ``category``, ``heavy``, ``customers`` and ``spend``, their total in cents, for every bar."""
    spent = portfolio.eligible_labelled().withColumn("cents", (F.col("spend") * 100).cast("long"))
    sizes = spent.groupBy("segment", "category").agg(F.count("*").alias("size"))
    bar = F.floor(F.log1p(F.abs("cents")) * 100) * F.signum(F.col("cents").cast("double"))
    # There are four groups at most.
    return (
        spent.join(F.broadcast(sizes), ["segment", "category"])
        .groupBy("segment", "category", "heavy", F.when(F.col("size") <= EXACT_CUSTOMERS, F.col("cents")).otherwise(bar.cast("long")).alias("bar"))
        .agg(F.count("*").alias("customers"), F.sum("cents").alias("spend"))
    )


def _bounds(seed: str, rate: str):
    """Simulate one group: the 2.5% and 97.5% quantiles of both amounts, in cents."""
    per_10000 = int(Decimal(rate) * 10_000)

    def of(total: np.ndarray) -> list[int]:
        exact = np.rint(total).astype(np.int64) * per_10000
        amount = np.sort(np.sign(exact) * ((np.abs(exact) + 5000) // 10_000))
        return [int(amount[int(0.025 * len(amount))]), int(amount[-1 - int(0.025 * len(amount))])]

    def simulate(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values(["heavy", "bar"])
        segment, category = bars.segment.iloc[0], bars.category.iloc[0]
        rng = np.random.default_rng(zlib.crc32(f"{seed}:{segment}:{category}".encode()))
        each, heavy = (bars.spend / bars.customers).to_numpy(), bars.heavy.to_numpy()
        total, given_away = np.zeros(RESAMPLES), np.zeros(RESAMPLES)
        for i in range(0, len(bars), 500):
            part = slice(i, i + 500)
            drawn = rng.poisson(bars.customers.to_numpy()[part], (RESAMPLES, len(each[part]))) * each[part]
            total += drawn.sum(1)
            given_away += drawn[:, heavy[part]].sum(1)
        return pd.DataFrame([[segment, category, *of(total), *of(given_away)]], columns=["segment", "category", *BOUNDS])

    return simulate


def cannibalization_intervals(portfolio: Portfolio, rate: str = DEFAULT_RATE, seed: str = "intervals") -> DataFrame:
    """The cost and the cannibalized part of the offer per segment and category, each with a 95% interval.

    Segments and heavy customers stay those of the full data in every resample. The same tables and seed give
    the same intervals.
    """
    report = cannibalization(portfolio, rate).select("segment", "category", "cashback_cost", "cannibalized")
    kind = "segment string, category string, " + ", ".join(f"{b} long" for b in BOUNDS)
    simulated = spend_histogram(portfolio).groupBy("segment", "category").applyInPandas(_bounds(seed, str(rate)), kind)
    money = {b: (F.col(b).cast("decimal(20,0)") / 100).cast("decimal(18,2)") for b in BOUNDS}
    out = report.join(F.broadcast(simulated), ["segment", "category"]).withColumns(money)
    return out.select("segment", "category", "cashback_cost", *BOUNDS[:2], "cannibalized", *BOUNDS[2:])
