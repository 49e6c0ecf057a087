"""Streaming count of purchases per purchase month and status.

The purchases table is read as a file stream. Repeated deliveries of the same
purchase are dropped with a stateful de-duplication on `order_id` that keeps
no watermark, so a late row is still counted in its own month however late it
arrives; the counts are kept as streaming aggregation state and the full
result is rewritten to a table on every micro-batch. The checkpoint holds
both the source offsets and the state, so a restarted query resumes without
counting anything twice. On large inputs use the RocksDB state store
(`spark.sql.streaming.stateStore.providerClass`), since the de-duplication
state holds one key per purchase.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import month_start
from churnscope.sources.storage import state_dir
from churnscope.sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def purchase_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 64) -> DataFrame:
    """The purchases table of `data_dir` as a stream, in file order."""
    path = f"{data_dir.rstrip('/')}/purchases.parquet"
    reader = spark.readStream.schema(SCHEMAS["purchases"]).option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "purchases.parquet").parquet(data_dir)


def status_month_counts(stream: DataFrame) -> DataFrame:
    """Distinct purchases per (purchase month, status); no watermark, so no row is dropped for lateness."""
    return (
        stream.dropDuplicates(["order_id"])
        .groupBy(month_start("order_purchase_timestamp").alias("purchase_month"), "order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def run_status_month_counts(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Process everything available in the stream (resuming from `checkpoint`) and return the result table."""
    counts = status_month_counts(purchase_stream(spark, data_dir))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(
        "purchase_month", "order_status", F.col("n_orders").cast("bigint").alias("n_orders")
    )


def stream_purchase_status_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming count of purchases per purchase month and status, tolerant of late and repeated arrivals."""
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    root = out_dir or f"{state_dir(spark)}/stream/purchase_status_monthly-{key}"
    return run_status_month_counts(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


STREAM_PURCHASE_STATUS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, order_status,
       count(DISTINCT order_id) AS n_orders
FROM purchases GROUP BY 1, 2
"""
