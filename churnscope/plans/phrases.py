"""Phrases of dissatisfied buyers, counted against those of satisfied ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import pct
from churnscope.plans import base
from churnscope.sources.tables import load_tables

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
PHRASE_WORDS = (2, 3, 4)


def phrases_of(words: Column, n: int) -> Column:
    """All runs of `n` neighbouring words, joined by single spaces."""
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    runs = F.transform(starts, lambda i: F.struct(F.array_join(F.slice(words, i, n), " ").alias("phrase"), F.lit(n).alias("n_words")))
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<struct<phrase:string,n_words:int>>"))


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phrase of two to four words in low-score reviews (score 1 or 2), with its share among low and high scores.

    A review counts once however often it says a phrase, and exact repeats of a
    review count once. Shares are of the reviews with at least one word.
    """
    score = F.col("review_score")
    spoken = (
        base.distinct_reviews(load_tables(spark, data_dir))
        .filter((score <= 2) | (score >= 4))
        .select((score <= 2).alias("_low"), F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)).alias("_words"))
        .filter(F.size("_words") > 0)
    )
    phrase = F.explode(F.array_distinct(F.concat(*[phrases_of(F.col("_words"), n) for n in PHRASE_WORDS])))
    low, high = F.count_if("_low"), F.count_if(~F.col("_low"))
    counted = spoken.select("_low", phrase.alias("_p")).groupBy("_p.phrase", "_p.n_words").agg(low.alias("low_reviews"), high.alias("high_reviews"))
    totals = spoken.agg(low.alias("_all_low"), high.alias("_all_high"))  # one row
    return counted.filter("low_reviews > 0").crossJoin(F.broadcast(totals)).select(
        "phrase", "n_words", "low_reviews", "high_reviews",
        pct("low_reviews", "_all_low").alias("low_pct"), pct("high_reviews", "_all_high").alias("high_pct"),
    )


COMPLAINT_PHRASES_SQL = r"""
WITH r AS (
  SELECT row_number() OVER () AS id, review_score <= 2 AS low,
         regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}\p{Nd}]+') AS w
  FROM (SELECT DISTINCT * FROM purchase_reviews) WHERE review_score <= 2 OR review_score >= 4
), v AS (SELECT * FROM r WHERE len(w) > 0),
g AS (
  SELECT DISTINCT id, low, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
  FROM v, (VALUES (2), (3), (4)) k(n), LATERAL (SELECT unnest(range(1, len(w) - n + 2)) AS i)
)
SELECT phrase, CAST(n AS INTEGER) AS n_words, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS high_reviews,
       100.0 * count(*) FILTER (WHERE low) / (SELECT count(*) FROM v WHERE low) AS low_pct,
       100.0 * count(*) FILTER (WHERE NOT low) / nullif((SELECT count(*) FROM v WHERE NOT low), 0) AS high_pct
FROM g GROUP BY 1, 2 HAVING count(*) FILTER (WHERE low) > 0
"""
