"""Recency, frequency and monetary (RFM) scoring, value segments and heavy spenders.

Scores are tie-aware quintiles: with N scored customers and
rank = 1 + (customers with a strictly smaller value),
score = 1 + (5 * (rank - 1)) div N. Unlike ``ntile``, equal values always
share a score. Recency ranks the last purchase date ascending, so the most
recent buyers score highest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import tile_score
from spendscope.operators.ranking import rank_values
from spendscope.plans.spend import SPEND_ROWS_SQL, Spend
from spendscope.schema import DEFAULT_AS_OF, ELIGIBLE_CATEGORIES, TOTAL
from spendscope.session import materialize

HIGH_VALUE_MIN = 10


def account_category_base(spend: Spend) -> DataFrame:
    """Spend per account and category with the owner: the shared input of the RFM reports.

    One row per (account, category) with spend; far smaller than the fact, so
    it is materialized once and reused by metrics, segments and heavy spenders.
    """
    return materialize(spend.by_account("category"))


def rfm_metrics(base: DataFrame, as_of: str) -> DataFrame:
    """customer_id, last_trnx_date, recency_days, frequency, monetary per customer with spend."""
    return (
        base.groupBy("customer_id")
        .agg(
            F.max("last_date").alias("last_trnx_date"),
            F.sum("transactions").cast("long").alias("frequency"),
            F.sum("spend").cast(TOTAL).alias("monetary"),
        )
        .select(
            "customer_id",
            "last_trnx_date",
            F.datediff(F.lit(as_of).cast("date"), F.col("last_trnx_date")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Adds r_score, f_score and m_score (1..tiles) to the metrics."""
    m = materialize(metrics)
    metric_scores = (("last_trnx_date", "r_score"), ("frequency", "f_score"), ("monetary", "m_score"))
    # One job sizes all three value histograms, which picks each ranking's path.
    sizes = m.agg(*[F.countDistinct(v).alias(v) for v, _ in metric_scores]).first()
    scored = m
    for value, score in metric_scores:
        ranked = rank_values(m.select("customer_id", value), value, rank="_rank", total="_n", distinct_values=sizes[value])
        scored = scored.join(
            ranked.select("customer_id", tile_score("_rank", "_n", tiles).alias(score)), "customer_id"
        )
    return scored.select(
        "customer_id", "last_trnx_date", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def segment_of(scores: DataFrame, high_min: int = HIGH_VALUE_MIN):
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return F.when(total >= high_min, F.lit("high")).otherwise(F.lit("low"))


def value_segments(customers: DataFrame, scores: DataFrame, high_min: int = HIGH_VALUE_MIN) -> DataFrame:
    """Every customer: 'high' (R+F+M >= high_min), 'low', or 'inactive' without spend rows."""
    scored = scores.select("customer_id", segment_of(scores, high_min).alias("_seg"))
    return (
        customers.select("customer_id")
        .join(scored, "customer_id", "left")
        .select("customer_id", F.coalesce("_seg", F.lit("inactive")).alias("segment"))
    )


def eligible_by_customer(base: DataFrame) -> DataFrame:
    """Eligible spend per customer and category: customer_id, category, transactions, spend."""
    return (
        base.where(F.col("category").isin(*ELIGIBLE_CATEGORIES))
        .groupBy("customer_id", "category")
        .agg(F.sum("transactions").alias("transactions"), F.sum("spend").alias("spend"))
    )


def heavy_spenders(eligible: DataFrame, tiles: int = 5) -> DataFrame:
    """customer_id, eligible_spend, heavy: the top tile by eligible spend, ties together."""
    per_customer = eligible.groupBy("customer_id").agg(F.sum("spend").cast(TOTAL).alias("eligible_spend"))
    ranked = rank_values(per_customer, "eligible_spend", rank="_rank", total="_n")
    heavy = (F.col("_n") >= tiles) & (tile_score("_rank", "_n", tiles) == tiles)
    return ranked.select("customer_id", "eligible_spend", F.coalesce(heavy, F.lit(False)).alias("heavy"))


# Reference SQL (DuckDB) for the metrics, scores, segments and heavy spenders.
# rank() is exactly 1 + the number of strictly smaller values.
_SPEND = SPEND_ROWS_SQL.format(as_of=DEFAULT_AS_OF)

RFM_METRICS_CTE = (
    _SPEND
    + """,
metrics AS (
  SELECT customer_id, max(trnx_date) AS last_trnx_date,
         CAST(DATE '"""
    + DEFAULT_AS_OF
    + """' - max(trnx_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS monetary
  FROM spend GROUP BY customer_id
),
scores AS (
  SELECT *,
    CAST(1 + (5 * (rank() OVER (ORDER BY last_trnx_date) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // count(*) OVER () AS INTEGER) AS m_score
  FROM metrics
),
segments AS (
  SELECT c.customer_id,
         CASE WHEN s.customer_id IS NULL THEN 'inactive'
              WHEN s.r_score + s.f_score + s.m_score >= 10 THEN 'high' ELSE 'low' END AS segment
  FROM dim_customers c LEFT JOIN scores s ON c.customer_id = s.customer_id
),
eligible AS (
  SELECT customer_id, CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS eligible_spend
  FROM spend WHERE category IN ('shopping', 'travel') GROUP BY customer_id
),
heavy AS (
  SELECT customer_id, eligible_spend,
         count(*) OVER () >= 5
         AND 1 + (5 * (rank() OVER (ORDER BY eligible_spend) - 1)) // count(*) OVER () = 5 AS heavy
  FROM eligible
)"""
)

RFM_METRICS_SQL = (
    "WITH "
    + RFM_METRICS_CTE
    + "\nSELECT customer_id, last_trnx_date, recency_days, frequency, monetary FROM metrics"
)
RFM_SCORES_SQL = (
    "WITH "
    + RFM_METRICS_CTE
    + "\nSELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score FROM scores"
)
VALUE_SEGMENTS_SQL = "WITH " + RFM_METRICS_CTE + "\nSELECT customer_id, segment FROM segments"
HEAVY_SPENDERS_SQL = "WITH " + RFM_METRICS_CTE + "\nSELECT customer_id, eligible_spend, heavy FROM heavy"
