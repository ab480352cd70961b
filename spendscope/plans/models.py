"""Model-based views of the portfolio: RFM clusters and a forward spend baseline."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import cents
from spendscope.plans.cashback import Portfolio, _rate
from spendscope.plans.rfm import heavy_spenders
from spendscope.plans.spend import Spend
from spendscope.schema import DEFAULT_RATE, ELIGIBLE_CATEGORIES, TOTAL
from spendscope.session import materialize


def rfm_kmeans(portfolio: Portfolio, k: int = 4, seed: int = 7, max_iter: int = 40) -> tuple[DataFrame, list]:
    """Cluster customers on standardized (recency, frequency, log monetary) with k-means.

    Returns (per-customer assignments, cluster centres in the standardized
    space). Training is MLlib's distributed k-means; only the k centres reach
    the driver.
    """
    # Read by the scaler fit, the k-means fit and the transform: computed once.
    m = materialize(
        portfolio.metrics.select(
            "customer_id",
            "recency_days",
            "frequency",
            "monetary",
            F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_log_monetary"),
        )
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "frequency", "_log_monetary"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(m)
    out = model.transform(m).select(
        "customer_id", F.col("cluster").cast("int"), "recency_days", "frequency", "monetary", "features"
    )
    return out, [list(c) for c in model.stages[-1].clusterCenters()]


def cluster_profile(assigned: DataFrame, segments: DataFrame) -> DataFrame:
    """Per cluster: customers, mean recency, frequency and monetary value in their own
    units, and how many of the cluster's customers the score segments call high value.

    ``assigned`` has customer_id, cluster, recency_days, frequency, monetary;
    ``segments`` has customer_id, segment. One aggregate with k groups, combined
    map-side, so a cluster holding most customers costs no more than a small one.
    """
    labelled = assigned.join(segments.select("customer_id", "segment"), "customer_id", "left")
    high = F.col("segment") == F.lit("high")
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg(F.col("recency_days").cast("double")), 2).alias("mean_recency_days"),
        F.round(F.avg(F.col("frequency").cast("double")), 2).alias("mean_frequency"),
        F.avg("monetary").cast(TOTAL).alias("mean_monetary"),
        F.count_if(high).alias("high_value_customers"),
        F.round(F.count_if(high) / F.count(F.lit(1)), 4).alias("high_value_share"),
    )


def credibility(customers: int, x: float, y: float, xx: float, yy: float, xy: float) -> float:
    """How much of the customers' differences in spend over a window is lasting, from 0 to 1.

    ``x`` and ``y`` are the sums of what each customer spent in its two halves, the others those of squares and
    products. What is lasting shows in both halves and what is chance in one. A whole window holds chance half as
    large against the lasting part as one half does (the Spearman-Brown formula).
    """
    if not customers:
        return 0.0
    both = xy / customers - x * y / customers**2
    each = (xx + yy) / customers / 2 - (x**2 + y**2) / customers**2 / 2
    half = min(1.0, max(0.0, both / each)) if each > 0 else 0.0
    return 2 * half / (1 + half)


def baseline_spend_forecast(spend: Spend, rate=DEFAULT_RATE, tiles: int = 5) -> DataFrame:
    """Each heavy customer's eligible spend over the next window, as long as the trailing one, without the offer.

    Purchases come in bursts, and heavy customers were picked for a high past spend, so part of it was chance that
    won't repeat. The forecast lies between the customer's own spend and the average of all customers with an
    account, at the share that proved lasting: ``own_weight``, measured on the two halves of the window. ``spend``
    needs an even number of months. Without spend there are no rows.
    """
    newer = F.col("trnx_date") > F.add_months(F.lit(spend.as_of).cast("date"), -(spend.months // 2))
    rows = spend.rows().where(F.col("category").isin(*ELIGIBLE_CATEGORIES)).withColumn("newer", newer)
    half = lambda when: F.sum(F.when(when, F.col("spend")).otherwise(0)).cast(TOTAL)
    halves = materialize(
        spend.by_account("newer", rows=rows).groupBy("customer_id").agg(half(~F.col("newer")).alias("x"), half(F.col("newer")).alias("y"))
    )
    customers = spend.owners().select("customer_id").distinct().count()
    # Decimals have the same sum in any order.
    sums = [float(v or 0) for v in halves.selectExpr("sum(x)", "sum(y)", "sum(x * x)", "sum(y * y)", "sum(x * y)").first()]
    weight, mean = credibility(customers, *sums), (sums[0] + sums[1]) / max(1, customers)
    heavy = heavy_spenders(halves.select("customer_id", (F.col("x") + F.col("y")).alias("spend")), tiles).where("heavy")
    forecast = F.round(mean + weight * (F.col("eligible_spend").cast("double") - mean), 2).cast(TOTAL)
    return heavy.select(
        "customer_id",
        F.col("eligible_spend").alias("trailing_eligible_spend"),
        F.lit(round(weight, 6)).alias("own_weight"),
        forecast.alias("forecast_spend"),
        cents(_rate(rate) * forecast).alias("forecast_cannibalized"),
    )
