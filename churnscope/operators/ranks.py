"""Distributed order statistics without a single-partition window.

A `Window.orderBy(...)` with no `partitionBy` moves every row into one task.
Instead, rows are range-partitioned on the sort key (Spark samples the key, so
heavy values are split across partitions when the key is unique), tagged with
their partition id and cut from the lineage with a reliable checkpoint, so that
every later pass sees the same rows in the same partitions. Per-partition
totals (one row per partition, a bounded size) give each partition its offset;
a window partitioned by the partition id then gives global running counts and
sums. Exact ranks, cumulative sums, tiles, exact quantiles, ROC AUC and uplift
curves are all built on `running_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.sources.storage import materialize

PART = "_part"
POS = "_pos"


def _parts(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add the global 1-based position `_pos` and inclusive running sums `cum_<c>` in the order `order`.

    `order` must be a total order (unique key) for positions to be exact; ties
    are otherwise broken arbitrarily but consistently within one result.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(_parts(df, partitions), *order_cols).withColumn(PART, F.spark_partition_id())
    )
    totals = ranged.groupBy(PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums]
    )
    # One row per partition: the exclusive prefix over partitions is a tiny window.
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    within = Window.partitionBy(PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), PART, "inner")
    out = out.withColumn(POS, F.col("_off_n") + F.row_number().over(within))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(within))
    return out.drop("_off_n", *[f"_off_{c}" for c in sums])


def with_group_figures(ranked: DataFrame, keys: Sequence[str], before: Column, count: Column) -> DataFrame:
    """Add `_g0`, the smallest `before` of each group, and `_n`, its sum of `count`, to rows ranked by group first.

    A group lies in neighbouring partitions of the ranking. Its figures are
    taken per (partition, group), put together over these few rows and joined
    back on both, so a group holding most rows stays as split as the ranking
    left it. Rows of a null group are dropped.
    """
    parts = ranked.groupBy(PART, *keys).agg(F.min(before).alias("_g0"), F.sum(count).alias("_n"))
    group = Window.partitionBy(*keys)  # at most one row per partition of the ranking
    figures = parts.select(PART, *keys, F.min("_g0").over(group).alias("_g0"), F.sum("_n").over(group).alias("_n"))
    return ranked.join(figures, [PART, *keys])


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles of `value` with linear interpolation at position p*(n-1): one row, or one row per `by` group.

    Rows are first collapsed to distinct (group, value) pairs with counts (a
    partial aggregation), so a value repeated by a third of all rows is one row
    here. All groups share one range-partitioned ranking ordered by (group,
    value), so a group holding most distinct values is still split across
    partitions; each group's positions are its running count minus the group's
    start. Nulls and NaN are ignored. Columns are `by`, then `names` (default
    q0, q1, ...).
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = list(by)
    v = F.col(value)
    collapsed = (
        df.select(*keys, v.cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = running_totals(collapsed, keys + ["_v"], ["_c"])
    before = F.col("cum__c") - F.col("_c")  # global 0-based position of the first copy of this value
    if keys:
        j = with_group_figures(ranked, keys, before, F.col("_c"))
        start, end = before - F.col("_g0"), F.col("cum__c") - F.col("_g0")
    else:
        j = ranked.crossJoin(F.broadcast(ranked.agg(F.sum("_c").alias("_n"))))
        start, end = before, F.col("cum__c")
    aggs = []
    for p, name in zip(probs, names):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_hi_{name}"),
            F.max(h - lo).alias(f"_fr_{name}"),
        ]
    q = j.groupBy(*keys).agg(*aggs)
    return q.select(
        *keys,
        *[
            (F.col(f"_lo_{nm}") + F.col(f"_fr_{nm}") * (F.col(f"_hi_{nm}") - F.col(f"_lo_{nm}"))).alias(nm)
            for nm in names
        ],
    )


def column_medians(df: DataFrame, columns: Sequence[str], prefix: str = "_med_") -> DataFrame:
    """One row with the exact median of each column (`<prefix><column>`), from a single grouped ranking."""
    cols = list(columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("_name"), F.col(c).cast("double").alias("_x")) for c in cols])).alias("_r")
    ).select("_r.*")
    med = exact_quantiles(long, "_x", [0.5], ["_m"], by=["_name"])
    wide = med.groupBy().pivot("_name", cols).agg(F.first("_m"))
    return wide.select(*[F.col(f"`{c}`").cast("double").alias(f"{prefix}{c}") for c in cols])


def tile_of_position(pos0: Column, n: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 0-based position among n rows; sizes differ by at most one, earlier tiles larger."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return (
        F.when(pos0 < big, F.floor(pos0 / (q + 1)) + 1).otherwise(r + F.floor((pos0 - big) / q) + 1)
    ).cast("int")


def collapsed_scores(df: DataFrame, score: str, label: str) -> DataFrame:
    """Distinct scores with positive and negative counts (ties grouped)."""
    y = F.col(label).cast("int")
    return (
        df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("_s"))
        .agg(F.sum(y).cast("bigint").alias("_pos_n"), F.sum(1 - y).cast("bigint").alias("_neg_n"))
    )


def exact_auc(df: DataFrame, score: str, label: str, by: str | None = None) -> DataFrame:
    """Exact Mann-Whitney ROC AUC with ties counted half: one row (n_pos, n_neg, auc), or one per `by` group.

    The AUC is null when a class is empty. With `by`, all groups share one
    range-partitioned ranking ordered by (group, score); each group's count of
    negatives below a score is its running count minus the group's start.
    """
    keys = [by] if by else []
    y = F.col(label).cast("int")
    collapsed = (
        df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
        .groupBy(*keys, F.col(score).cast("double").alias("_s"))
        .agg(F.sum(y).cast("bigint").alias("_pos_n"), F.sum(1 - y).cast("bigint").alias("_neg_n"))
    )
    ranked = running_totals(collapsed, keys + ["_s"], ["_neg_n"])
    before = F.col("cum__neg_n") - F.col("_neg_n")
    if by:
        ranked = with_group_figures(ranked, keys, before, F.col("_neg_n"))
        before = before - F.col("_g0")
    agg = (ranked.groupBy(by) if by else ranked).agg(
        F.sum("_pos_n").cast("bigint").alias("n_pos"),
        F.sum("_neg_n").cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos_n").cast("double") * (before.cast("double") + F.col("_neg_n") / 2.0)).alias("_w"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias(
            "auc"
        ),
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """ROC points: a start row (threshold +inf, 0, 0) then one row per distinct score, descending."""
    ranked = running_totals(collapsed_scores(df, score, label), ["_s"], ["_pos_n", "_neg_n"])
    tot = ranked.agg(F.sum("_pos_n").alias("_P"), F.sum("_neg_n").alias("_N"))
    j = ranked.crossJoin(F.broadcast(tot))
    pos_ge = F.col("_P") - (F.col("cum__pos_n") - F.col("_pos_n"))
    neg_ge = F.col("_N") - (F.col("cum__neg_n") - F.col("_neg_n"))
    points = j.select(
        F.col("_s").alias("threshold"),
        F.try_divide(neg_ge.cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(pos_ge.cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def roc_trapezoid_area(df: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve by the trapezoid rule over its points: one row (area).

    Each distinct score contributes the segment from the previous (higher
    threshold) point: the previous point differs by that score's own positive
    and negative counts, so no neighbour lookup or single-task window is
    needed. Null when a class is empty.
    """
    ranked = running_totals(collapsed_scores(df, score, label), ["_s"], ["_pos_n", "_neg_n"])
    tot = ranked.agg(F.sum("_pos_n").alias("_P"), F.sum("_neg_n").alias("_N"))
    j = ranked.crossJoin(F.broadcast(tot))
    pos_ge = (F.col("_P") - (F.col("cum__pos_n") - F.col("_pos_n"))).cast("double")
    tpr = F.try_divide(pos_ge, F.col("_P").cast("double"))
    tpr_prev = F.try_divide(pos_ge - F.col("_pos_n"), F.col("_P").cast("double"))
    dfpr = F.try_divide(F.col("_neg_n").cast("double"), F.col("_N").cast("double"))
    area = F.sum(dfpr * (tpr + tpr_prev) / 2.0)
    return j.agg(F.when((F.max("_P") > 0) & (F.max("_N") > 0), area).alias("area"))
