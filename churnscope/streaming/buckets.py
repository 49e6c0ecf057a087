"""A growing table of which a batch rewrites only the parts it touches.

Rows lie in hash buckets of their key. A commit writes new files for the buckets
that a batch touches and then one manifest entry, which names the batch, the
folder and the buckets in it. The newest entry of a bucket holds its rows. The
entry is the commit point: a batch that stopped before it leaves files that
nobody reads, and one that is applied again is recognised by its name, also by
a later application.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "batch string, version long, folder string, buckets array<int>"


class BucketTable:
    """Rows of `schema` below `path`, in `n_buckets` buckets by the hash of `key`; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, n_buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.n_buckets = spark, path.rstrip("/"), schema, key, n_buckets

    def entries(self) -> list:
        """All commits, oldest first: a small row per batch."""
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest").orderBy("version").collect()
        except AnalysisException:
            return []

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """Current rows, of the given buckets only if there are any."""
        newest = {bucket: entry["folder"] for entry in self.entries() for bucket in entry["buckets"]}
        files = [f"{folder}/_bucket={b}" for b, folder in newest.items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*files) if files else self.spark.createDataFrame([], self.schema)

    def merge(self, batch: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Put `rows` and the rows of the buckets they touch through `combine`, and keep the result; False if the batch is known."""
        entries = self.entries()
        if any(entry["batch"] == batch for entry in entries):
            return False
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")
        touched = sorted(r["_bucket"] for r in rows.select(bucket.alias("_bucket")).distinct().collect())  # at most n_buckets rows
        version = entries[-1]["version"] + 1 if entries else 0
        folder = f"{self.path}/v{version:06d}-{uuid.uuid4().hex}"
        if touched:
            merged = combine(self.read(set(touched)).unionByName(rows))
            merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        self.spark.createDataFrame([(batch, version, folder, touched)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return True
