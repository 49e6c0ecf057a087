"""Ordered sequences within groups without a per-group window.

A window `partitionBy(group).orderBy(...)` sends each group to one task, so a
group holding a large share of all rows becomes one long sorted task. Here the
rows are ranked globally by (group, order) with the range-partitioned ranking
(which splits a large group across partitions), the next row of every row is
found by an equi-join on position + 1 (positions are unique, so this join has
no skewed key), and the index within the group is the position minus the
group's first position, which reaches the rows without gathering the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ranks import PART, POS, running_totals, with_group_figures


def with_next_in_group(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str], idx: str = "idx") -> DataFrame:
    """Add `idx` (1-based position within the group in `order`) and `next_<c>` for each carried column.

    The next row's columns are null on the last row of each group.
    """
    ranked = running_totals(df, [group, *order])
    nxt = ranked.select(
        (F.col(POS) - 1).alias(POS), F.col(group).alias("_next_group"), *[F.col(c).alias(f"next_{c}") for c in carry]
    )
    same = F.col("_next_group") == F.col(group)
    out = with_group_figures(ranked, [group], F.col(POS), F.lit(1)).join(nxt, POS, "left")
    out = out.select(
        *[F.col(c) for c in ranked.columns if c not in (POS, PART)],
        (F.col(POS) - F.col("_g0") + 1).cast("int").alias(idx),
        *[F.when(same, F.col(f"next_{c}")).alias(f"next_{c}") for c in carry],
    )
    return out
