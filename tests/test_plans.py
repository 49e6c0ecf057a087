"""Physical plans of the per-entity jobs: nothing funnels data-sized input into one task, scans are pruned."""

from __future__ import annotations

import re

import pytest
from fixtures import review, write_tables
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.plans import base, causal, customers, scoring, text
from churnscope.sources.storage import INPUT_PER_PARTITION, sized_shuffles
from churnscope.sources.tables import load_tables


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BOUNDED_INPUTS = (
    re.compile(r"HashAggregate\(keys=\[_part#\d+\]"),  # one row per partition (the ranking operator's offsets)
    re.compile(r"HashAggregate\(keys=\[\], functions=\[partial_"),  # one partial row per partition of a global total
)


def rounded(df) -> list[str]:
    """All rows as texts; means may differ in their last digits, as sums depend on the order of rows."""
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_reports_on_persons_join_purchases_to_them_once(spark, sf0001):
    with base.delivered_at_hand(load_tables(spark, sf0001)) as ready:
        frames = [base.customer_features(ready), customers.rfm_frame(ready), customers.payment_seller_frame(ready)]
        plans = [f._jdf.queryExecution().optimizedPlan().toString() for f in frames]
    assert all("InMemoryRelation" in p for p in plans)
    usual = [base.customer_features, customers.rfm_frame, customers.payment_seller_frame]
    for frame, build in zip(frames, usual, strict=True):
        expected = build(load_tables(spark, sf0001))
        assert rounded(frame) == rounded(expected)


def test_review_texts_stay_where_they_are_when_scores_are_averaged(spark, scratch):
    twice = review("r1", "o1", 1, message="made up for the test")
    folder = write_tables(spark, scratch, {"purchase_reviews": [twice, twice, review("r1", "o1", 4, message="another text"), review("r1", "o1", 4)]})
    scores = base.order_reviews(load_tables(spark, folder))
    assert [(r["score"], r["n_reviews"]) for r in scores.collect()] == [(3.0, 3)]
    assert "sha2" in scores._jdf.queryExecution().optimizedPlan().toString()


def test_split_takes_the_exact_share(spark):
    people = spark.range(5000).select(
        F.col("id").cast("string").alias(scoring.ID), (F.col("id") % 3 == 0).cast("int").alias(scoring.LABEL), F.rand(1).alias("feature")
    )
    split = scoring.assign_split(people)
    place = F.row_number().over(Window.partitionBy(scoring.LABEL).orderBy(F.xxhash64(scoring.ID, F.lit(scoring.SPLIT_SEED)), scoring.ID))
    share = F.round(F.count("*").over(Window.partitionBy(scoring.LABEL)) * 0.25)
    expected = people.select(scoring.ID, F.when(place <= share, "test").otherwise("train").alias("split"))
    assert sorted(split.select(scoring.ID, "split").collect()) == sorted(expected.collect())


def test_risk_list_takes_profiles_from_the_written_persons(spark, sf0001):
    files = scoring.top_risk_list(spark, sf0001).inputFiles()
    assert files and not any("purchase" in f.rsplit("/", 2)[-1] for f in files)


def test_causal_base_builds_customer_features_once(spark, sf0001):
    files = causal.causal_frame(load_tables(spark, sf0001))[0].inputFiles()
    assert files and not any("purchase" in f.rsplit("/", 2)[-1] for f in files)


def test_split_ranks_only_persons_near_its_border(spark, monkeypatch):
    people = spark.range(20000).select(F.col("id").cast("string").alias(scoring.ID), F.lit(1).alias(scoring.LABEL), F.lit(0.5).alias("feature"))
    ranked, rank = [], scoring.class_positions
    monkeypatch.setattr(scoring, "class_positions", lambda df, seed: ranked.append(df.count()) or rank(df, seed))
    assert scoring.assign_split(people).filter("split = 'test'").count() == 5000
    assert sum(ranked) < 100


def test_shuffle_partitions_grow_with_the_tables(spark, tmp_path):
    folder = tmp_path / "purchases.parquet"
    folder.mkdir()
    with open(folder / "part", "wb") as stored:
        stored.truncate(20 * INPUT_PER_PARTITION)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with sized_shuffles(spark, str(tmp_path), ["purchases", "purchase_lines"]):
        assert spark.conf.get(key) == "20"
    assert spark.conf.get(key) == before
    with sized_shuffles(spark, str(tmp_path), ["purchase_lines"]):
        assert spark.conf.get(key) == before


def test_reviews_that_share_their_joined_texts_stay_apart(spark, scratch):
    # Texts made up for the test.
    rows = [review("r1", "o1", 1, message="1:a"), review("r1", "o1", 1, message="a"), review("r11", "o1", 1, message=":a"), review("r1", "o1", 1, message=None)]
    folder = write_tables(spark, scratch, {"purchase_reviews": rows})
    assert base.order_reviews(load_tables(spark, folder)).first()["n_reviews"] == 4
