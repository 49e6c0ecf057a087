"""Nearest-neighbour join on one scalar score (1-NN with replacement), fully distributed.

Right rows are first collapsed to one representative per distinct score (the
one with the smallest key, since all rows at one score are equally near).
Left and right rows are then range-partitioned together on (score, side, key),
so even a score shared by a third of all rows is split across partitions, and
materialised so partition ids are stable. Inside a partition the nearest right
row below and above each left row come from running `last` windows, one in
ascending and one in descending order (both are growing frames, linear in the
partition size; a frame reaching to the partition end would be recomputed for
every row);
for rows near a partition edge the neighbour comes from the closest
partition that holds a right row, found over one small row per partition.
Equal distances go to the right row with the smaller key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.operators.ranks import PART, _parts
from churnscope.sources.storage import materialize


def nearest_match(
    left: DataFrame,
    right: DataFrame,
    score: str,
    left_key: str,
    right_key: str,
    payload: Sequence[str],
    prefix: str = "m_",
    partitions: int | None = None,
) -> DataFrame:
    """Every left row with the nearest right row's key, score and payload columns (prefixed)."""
    rep = (
        right.filter(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(F.col(score).cast("double").alias("_s"))
        .agg(F.min(F.struct(F.col(right_key).alias("key"), *[F.col(c) for c in payload])).alias("_m"))
    )
    lcols = left.columns
    l_side = left.filter(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_s"),
        F.lit(0).alias("_side"),
        F.col(left_key).cast("string").alias("_tie"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(rep.schema["_m"].dataType).alias("_m"),
    )
    r_side = rep.select(
        "_s",
        F.lit(1).alias("_side"),
        F.col("_m.key").cast("string").alias("_tie"),
        F.lit(None).cast(l_side.schema["_l"].dataType).alias("_l"),
        "_m",
    )
    order = [F.col("_s"), F.col("_side"), F.col("_tie")]
    both = materialize(
        l_side.unionByName(r_side)
        .repartitionByRange(_parts(left, partitions), *order)
        .withColumn(PART, F.spark_partition_id())
    )
    cand = F.when(F.col("_side") == 1, F.struct(F.col("_s").alias("s"), F.col("_m").alias("m")))
    rank_key = F.when(F.col("_side") == 1, F.struct(*order))
    edges = both.groupBy(PART).agg(
        F.max_by(cand, rank_key).alias("_last_r"), F.min_by(cand, rank_key).alias("_first_r")
    )
    # One row per partition: carry the closest right row in from neighbouring partitions.
    over_parts = Window.orderBy(PART)
    under_parts = Window.orderBy(F.col(PART).desc())
    carries = edges.select(
        PART,
        F.last("_last_r", ignorenulls=True).over(over_parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.last("_first_r", ignorenulls=True).over(under_parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_next"),
    )
    up = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(PART).orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.last(cand, ignorenulls=True).over(up)
    nxt = F.last(cand, ignorenulls=True).over(down)
    scanned = both.withColumn("_prev", prev).withColumn("_next", nxt).filter(F.col("_side") == 0)
    j = scanned.join(F.broadcast(carries), PART, "inner")
    p = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    n = F.coalesce(F.col("_next"), F.col("_carry_next"))
    dp = F.col("_s") - p["s"]
    dn = n["s"] - F.col("_s")
    take_prev = n.isNull() | (p.isNotNull() & ((dp < dn) | ((dp == dn) & (p["m"]["key"] <= n["m"]["key"]))))
    best = F.when(take_prev, p).otherwise(n)
    out = j.select(
        "_l.*",
        best["s"].alias(f"{prefix}score"),
        best["m"]["key"].alias(f"{prefix}{right_key}"),
        *[best["m"][c].alias(f"{prefix}{c}") for c in payload],
    )
    return out
