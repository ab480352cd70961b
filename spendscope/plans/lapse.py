"""How likely customers are to stop buying.

Purchases are counted once per customer and day. For each date a logistic model learns from
the customers who were active one horizon earlier, of whom it is known by then who lapsed. It
learns from counts of customers with equal features, so its training data has a fixed bound at
any portfolio size, and the same purchases give the same probabilities in any row order.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.integrity import union_all
from spendscope.plans.spend import Spend
from spendscope.schema import DEFAULT_AS_OF
from spendscope.session import materialize

#: Features and their largest values: tens of days since the last purchase, purchases within the horizon,
#: all purchases, and months with purchases of the last six.
FEATURES = {"recency": 9, "recent": 15, "purchases": 25, "months": 6}


def daily_purchases(spend: Spend) -> DataFrame:
    """``customer_id``, ``trnx_date`` and ``n``, the approved purchases of that day, over all dates."""
    every = Spend(spend.fact, spend.accounts, spend.customers, windowed=False, dedupe=spend.dedupe)
    return materialize(every.by_account("trnx_date").groupBy("customer_id", "trnx_date").agg(F.sum("transactions").alias("n")))


def active_customers(daily: DataFrame, date: dt.date, days: int) -> DataFrame:
    """Customers with a purchase in the ``days`` up to ``date``: their features then, and whether they lapsed after it."""
    ago = F.datediff(F.lit(date), F.col("trnx_date"))
    past = ago >= 0
    purchases = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    held = daily.where(ago > -days - 1).groupBy("customer_id").agg(
        F.floor(F.min(F.when(past, ago)) / 10).alias("recency"),
        purchases(past & (ago < days)).alias("recent"),
        purchases(past).alias("purchases"),
        F.count_distinct(F.when(past & (ago < 180), F.floor(ago / 30))).alias("months"),
        (F.count_if(~past) == 0).alias("lapsed"),
    )
    capped = {name: F.least(name, F.lit(most)).cast("int") for name, most in FEATURES.items()}
    return held.where("recent > 0").withColumns(capped)


def _terms(recency, recent, purchases, months, log) -> list:
    """What the model weighs, from columns or from arrays."""
    return [recency / 3.0, log(recent + 1.0), log(purchases + 1.0), months / 3.0]


def fit(active: DataFrame) -> list[float]:
    """Weights of the lapse model: the intercept, then one for each term. Without customers all are zero."""
    cells = active.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.count_if("lapsed").alias("lapsed")).orderBy(*FEATURES).collect()
    if not cells:
        return [0.0] * (1 + len(FEATURES))
    table = np.array(cells, dtype=float)
    n, lapsed = table[:, -2], table[:, -1]
    x = np.column_stack([np.ones(len(table)), *_terms(*table[:, :-2].T, np.log)])
    weights = np.zeros(x.shape[1])
    damping = np.diag([0.01, *[0.5] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + damping, x.T @ (lapsed - n * p) - damping @ weights)
        weights += np.clip(step, -2, 2)
    return weights.tolist()


def probability(weights: list[float]) -> Column:
    terms = _terms(*[F.col(c) for c in FEATURES], F.log)
    score = sum((w * t for w, t in zip(weights[1:], terms, strict=True)), F.lit(weights[0]))
    return F.round(1 / (1 + F.exp(-score)), 6)


def lapse_prediction(
    spend: Spend, dates: tuple[str, ...] = ("2025-10-26", DEFAULT_AS_OF), days: int = 90, known_until: str = DEFAULT_AS_OF
) -> DataFrame:
    """For every date and customer who bought in the ``days`` up to it, the chance of no purchase in the ``days`` after it.

    ``scored_on``, ``customer_id``, ``lapse_probability`` and ``lapsed``, whether they did lapse; null if that isn't known by
    ``known_until``. Probabilities rest only on purchases up to their date.
    """
    daily, parts = daily_purchases(spend), []
    for date in map(dt.date.fromisoformat, dates):
        weights = fit(active_customers(daily, date - dt.timedelta(days), days))
        known = date + dt.timedelta(days) <= dt.date.fromisoformat(known_until)
        parts.append(
            active_customers(daily, date, days).select(
                F.lit(date).alias("scored_on"),
                "customer_id",
                probability(weights).alias("lapse_probability"),
                F.when(F.lit(known), F.col("lapsed")).alias("lapsed"),
            )
        )
    return union_all(parts)
