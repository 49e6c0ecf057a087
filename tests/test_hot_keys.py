"""One person or group that holds every row must not end up in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.operators.ranks import running_totals, with_group_figures
from churnscope.operators.sequence import with_next_in_group
from churnscope.plans import journey
from churnscope.sources.tables import load_tables
from fixtures import purchase, shopper, write_tables

N = 400


@pytest.fixture()
def plain_joins(spark):
    """Neither broadcasts nor adaptive changes, so that rows stay where the join's keys put them."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    return max(sizes) / sum(sizes)


def test_funnel_flags_spread_one_persons_purchases(spark, scratch, plain_joins):
    d = write_tables(spark, scratch, {
        "purchases": [purchase(f"o{i}", f"c{i}", bought=f"2018-01-{i % 28 + 1:02} 10:00:00") for i in range(N)],
        "shoppers": [shopper(f"c{i}", "u") for i in range(N)],
    })
    flags = journey.funnel_flags_frame(load_tables(spark, d))
    assert largest_share(flags) < 0.5
    assert flags.agg(F.sum("n7")).first()[0] == N - 1
    gathered = flags.repartition("customer_unique_id")
    assert largest_share(gathered) == 1.0


def test_sequences_and_group_figures_spread_one_group(spark, plain_joins):
    rows = spark.range(N).select(F.lit("g").alias("g"), "id")
    ranked = with_group_figures(running_totals(rows, ["g", "id"]), ["g"], F.col("_pos"), F.lit(1))
    assert largest_share(ranked) < 0.7
    assert ranked.select("_g0", "_n").distinct().collect() == [(1, N)]
    following = with_next_in_group(rows, "g", ["id"], ["id"])
    assert largest_share(following) < 0.5
    assert following.filter("idx = id + 1 and (next_id = id + 1 or id = %d)" % (N - 1)).count() == N
