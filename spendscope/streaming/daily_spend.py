"""Running approved spend per day and category over the transaction feed as a stream.

Rows of old dates may arrive in any later micro-batch and are never dropped, so
no watermark bounds the state: the aggregate keeps one row per (day,
category) and the de-duplication keeps the ids seen (copies of a row that
arrive in different micro-batches count once). The ids seen grow with the
data, so unless the session names a state store provider the stream uses
RocksDB, which keeps state on local disk and in the checkpoint rather than on
the executor heap. Spark records the provider in the checkpoint, so a restart
keeps the one the query started with.

The sink writes the complete aggregate into one new folder per micro-batch; a
micro-batch replayed after a restart finds its folder committed and keeps it,
so restarts from the checkpoint never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.functions.columns import is_approved, merchant_trim, spend_category
from spendscope.schema import FACT, TOTAL
from spendscope.session import read_writes, write_once
from spendscope.streaming.source import arriving


def daily_category_spend(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: trnx_date, category, transactions, spend (each id once)."""
    rows = stream.where(is_approved("status") & F.col("trnx_amt").isNotNull() & F.col("trnx_date").isNotNull()).select(
        "id", "trnx_date", spend_category(merchant_trim("merchant_code")).alias("category"), "trnx_amt"
    )
    return (
        rows.dropDuplicates(["id"])
        .groupBy("trnx_date", "category")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("trnx_amt").cast(TOTAL).alias("spend"))
    )


PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store where the session has not chosen a provider."""
    if spark.conf.get(PROVIDER_KEY, None) is None:
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)


def start_daily_category_spend(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``source``; results land in ``output``."""
    use_disk_state(spark)
    stream = arriving(spark, source, FACT, files_per_batch)

    def publish(batch: DataFrame, epoch: int) -> None:
        write_once(batch, f"{output}/epoch={epoch:012d}")

    return (
        daily_category_spend(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .start()
    )


def latest_result(spark: SparkSession, output: str) -> DataFrame:
    """The aggregate as of the last committed micro-batch."""
    published = read_writes(spark, output, "epoch")
    last = published.agg(F.max("epoch")).first()[0]
    return published.where(F.col("epoch") == last).drop("epoch")


# Reference SQL (DuckDB): the same aggregate computed in batch over the whole table.
DAILY_CATEGORY_SPEND_SQL = """
SELECT trnx_date,
       CASE WHEN trim(merchant_code) IN ('9135','9136','9139','9140','9142','9150') THEN 'shopping'
            WHEN trim(merchant_code) IN ('9145','9146','9148') THEN 'travel' ELSE 'other' END AS category,
       count(*) AS transactions, CAST(sum(trnx_amt) AS DECIMAL(18,2)) AS spend
FROM (SELECT DISTINCT id, trnx_date, trnx_amt, merchant_code FROM fact_transactions
      WHERE upper(trim(status)) = 'APPROVED' AND trnx_amt IS NOT NULL AND trnx_date IS NOT NULL)
GROUP BY ALL
"""
