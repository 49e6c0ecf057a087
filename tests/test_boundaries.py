"""Rules at the edges of jobs: whole texts, ties, one-armed samples, changed inputs and restarts."""

from __future__ import annotations

import os

from fixtures import purchase, review, shopper, write_tables
from pyspark.sql import functions as F

from churnscope.plans import customers, scoring, text
from churnscope.sources import storage


def test_complaints_are_found_in_the_whole_text_but_prompts_are_cut(spark, scratch):
    long = "palavra " * 100 + "atraso"  # an invented review with its complaint after 800 characters
    d = write_tables(spark, scratch, {"purchase_reviews": [review("r1", "o1", 1, long), review("r2", "o2", 1, "xyz " * 30)]})
    found = {r["review_id"]: r for r in text.parse_annotation_answers(spark, d).collect()}
    assert found["r1"]["key_phrase"] == "atraso" and found["r1"]["pain_point"] != text.OTHER[0]
    assert found["r2"]["key_phrase"] is None
    prompt = text.review_prompt_batches(spark, d).first()["prompt"]
    assert "atraso" not in prompt and len(prompt.split("\n")[0]) == 3 + text.TEXT_CAP


def test_temporal_split_keeps_a_date_together(spark):
    rows = [(f"p{k:02d}", 0, f"2018-01-{1 + k // 10:02d} {k % 10:02d}:00:00") for k in range(40)]
    people = spark.createDataFrame(rows, [scoring.ID, scoring.LABEL, "t"]).withColumn("first_purchase", F.col("t").cast("timestamp_ntz"))
    split = scoring.assign_split(people, temporal=True).groupBy(F.to_date("first_purchase").alias("d")).agg(F.collect_set("split").alias("s"))
    assert all(len(r["s"]) == 1 for r in split.collect())


def test_two_windows_and_new_files_give_results_of_their_own(spark, scratch):
    d = write_tables(spark, scratch, {"purchases": [purchase("o1", "c1", bought="2018-08-01 10:00:00")], "shoppers": [shopper("c1", "u1")]})
    key = storage.input_key(spark, d)
    short, long = customers.customer_features(spark, d, window=30), customers.customer_features(spark, d, window=300)
    assert sorted(short.inputFiles()) != sorted(long.inputFiles()) and short.columns == long.columns
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(d, "more.parquet"))
    assert storage.input_key(spark, d) != key


def test_lasting_state_does_not_depend_on_the_application(spark, scratch):
    spark.conf.set(storage.OUTPUT_SETTING, scratch)
    try:
        assert storage.state_dir(spark) == f"{scratch}/state"
    finally:
        spark.conf.unset(storage.OUTPUT_SETTING)


def test_csv_stage_keeps_its_column_names(spark, scratch):
    path = storage.write_stage(spark.createDataFrame([(1, "x")], "a int, b string"), "t", scratch, "csv")
    assert [r["b"] for r in storage.read_stage(spark, path, ["b"], "csv").collect()] == ["x"]
