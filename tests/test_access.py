"""SQL views over the tables and JSON summaries written and read back."""

from __future__ import annotations

import os

from churnscope.plans import customers, views
from churnscope.sources.storage import read_summary, write_summary


def test_views_answer_sql_like_the_jobs(spark, sf0001):
    names = views.register_views(spark, sf0001)
    assert {"purchases", "customer_features", "funnel_flags"} <= set(names)
    got = spark.sql("SELECT customer_state, count(*) AS n FROM customer_features GROUP BY 1").collect()
    expected = customers.customer_features(spark, sf0001).groupBy("customer_state").count().collect()
    assert sorted((r["customer_state"], r["n"]) for r in got) == sorted((r["customer_state"], r["count"]) for r in expected)


def test_summary_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("a", 1, 0.5, [1, 2], {"k": "v"}), ("b", None, None, [], {})],
        "name string, n bigint, share double, xs array<bigint>, attrs map<string,string>",
    )
    path = write_summary(df, "summary", out_dir=scratch)
    assert path == os.path.join(scratch, "summary")
    back = read_summary(spark, path).select("name", "n", "share", "xs").orderBy("name").collect()
    assert [tuple(r) for r in back] == [("a", 1, 0.5, [1, 2]), ("b", None, None, [])]


def test_unfinished_stage_is_rebuilt_not_trusted(spark, scratch):
    from churnscope.sources.storage import OUTPUT_SETTING, is_complete, run_dir, staged

    spark.conf.set(OUTPUT_SETTING, scratch)
    try:
        calls = []

        def build():
            calls.append(1)
            return spark.range(5).withColumnRenamed("id", "x")

        first = staged(spark, "numbers", "some/input", build)
        assert sorted(r["x"] for r in first.collect()) == [0, 1, 2, 3, 4] and len(calls) == 1
        staged(spark, "numbers", "some/input", build)
        assert len(calls) == 1  # finished: read back, not rebuilt

        # A run that died during the commit: files present, no success marker.
        path = [os.path.join(run_dir(spark), "stages", n) for n in os.listdir(os.path.join(run_dir(spark), "stages"))][0]
        spark.range(2).withColumnRenamed("id", "x").write.mode("overwrite").parquet(path)
        os.remove(os.path.join(path, "_SUCCESS"))
        assert not is_complete(spark, path)
        again = staged(spark, "numbers", "some/input", build)
        assert len(calls) == 2 and sorted(r["x"] for r in again.collect()) == [0, 1, 2, 3, 4]
    finally:
        spark.conf.unset(OUTPUT_SETTING)
