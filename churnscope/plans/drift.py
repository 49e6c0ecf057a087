"""Drift of the churn model between two scoring periods whose outcomes are both known.

With one reference date the newest buyers can't have churned yet. Here every
period has its own label date, half a year after its end, and features know
nothing later than the period itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import flag, ratio
from churnscope.operators.ranks import exact_auc
from churnscope.plans import base
from churnscope.plans.base import DORMANCY_WINDOW
from churnscope.plans.scoring import EPOCH, FEATURES, ID, LABEL, fit_model, impute, joined_features, probability, raw_feature_frame, with_weights
from churnscope.sources.storage import sized_shuffles, staged
from churnscope.sources.tables import TABLE_NAMES, MarketTables, load_tables

#: Name, first and last day; the model learns from the first period.
PERIODS = (("reference", "2017-07-01", "2017-09-30"), ("new", "2018-01-01", "2018-03-31"))
CHURN_THRESHOLD = 0.30
MIN_RECALL = 0.85
MAX_BASE_RATE_MOVE = 0.05
MODEL_FEATURES = [*FEATURES, "recency"]


def known_by(t: MarketTables, last_day: str) -> MarketTables:
    """The tables as they stood at the end of `last_day`: later purchases, reviews and delivery stamps are missing."""
    def known(c: str) -> F.Column:
        return F.to_date(c) <= F.to_date(F.lit(last_day))

    purchases = t.purchases.filter(known("order_purchase_timestamp"))
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        purchases = purchases.withColumn(c, F.when(known(c), F.col(c)))
    return t.replacing(purchases=purchases, purchase_reviews=t.reviews.filter(known("review_creation_date")))


def period_persons(t: MarketTables, period: tuple[str, str, str], horizon: int) -> DataFrame:
    """Everyone with a purchase in the period, with features of its last day and whether no purchase followed in `horizon` days."""
    name, start, end = period
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    day = F.to_date("order_purchase_timestamp")
    persons = (
        base.delivered_orders(t, with_lines=True)
        .groupBy(ID)
        .agg(F.max(day.between(first, last)).alias("_in"), F.max((day > last) & (day <= F.date_add(last, horizon))).alias("_back"))
        .filter("_in")
        .select(ID, (1 - flag(F.col("_back"))).alias(LABEL))
    )
    features = impute(raw_feature_frame(joined_features(known_by(t, end)))).drop(LABEL)
    recency = F.datediff(last, F.to_date(F.lit(EPOCH))) - F.col("last_purchase")
    held_out = F.pmod(F.xxhash64(ID, F.lit("held out")), F.lit(4)) == 0
    return persons.join(features, ID).select(
        F.lit(name).alias("period"), ID, LABEL, held_out.alias("held_out"), recency.alias("recency"), "state_group", *FEATURES
    )


def drift_scores(spark: SparkSession, data_dir: str, periods=PERIODS, horizon: int = DORMANCY_WINDOW) -> DataFrame:
    """Label and churn probability of every person of both periods, written once per run.

    The model learns from three quarters of the first period's persons; the
    others are `held_out`. Without anyone to learn from, probabilities are null.
    """
    def build() -> DataFrame:
        t = load_tables(spark, data_dir)
        with sized_shuffles(spark, data_dir, TABLE_NAMES):
            persons = staged(
                spark, f"drift_persons-{key}", data_dir, lambda: reduce(DataFrame.unionByName, [period_persons(t, p, horizon) for p in periods])
            )
        train = persons.filter((F.col("period") == periods[0][0]) & ~F.col("held_out"))
        if train.isEmpty():
            scored = persons.withColumn("churn_prob", F.lit(None).cast("double"))
        else:
            scored = probability(fit_model(train, MODEL_FEATURES), with_weights(persons, {}))
        return scored.select("period", ID, LABEL, "held_out", "churn_prob")

    key = "-".join([*(d for p in periods for d in p[1:]), f"{horizon}d"])
    return staged(spark, f"drift_scores-{key}", data_dir, build)


def churn_drift_matured(spark: SparkSession, data_dir: str, periods=PERIODS, horizon: int = DORMANCY_WINDOW) -> DataFrame:
    """Recall, AUC and base rate of the churn model in both periods, and whether it is time to train it again.

    In the first period recall and AUC cover the held-out persons only. The
    model is due if its recall in the new period is unknown or too low, or the
    share of churned persons has moved too far.
    """
    scores = drift_scores(spark, data_dir, periods, horizon)
    judged = (F.col("period") != periods[0][0]) | F.col("held_out")
    churned = judged & (F.col(LABEL) == 1)
    persons = scores.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum(LABEL).cast("bigint").alias("n_churned"),
        F.avg(LABEL).alias("base_rate"),
        ratio(F.count_if(churned & (F.col("churn_prob") >= CHURN_THRESHOLD)), F.count_if(churned & F.col("churn_prob").isNotNull())).alias("recall"),
    )
    auc = exact_auc(scores.filter(judged), "churn_prob", LABEL, by="period").select("period", "auc")

    t = load_tables(spark, data_dir)
    day = F.to_date("order_purchase_timestamp")
    period_of = F.coalesce(*[F.when(day.between(F.to_date(F.lit(a)), F.to_date(F.lit(b))), name) for name, a, b in periods])
    traded = base.delivered_orders(t).withColumn("period", period_of).filter(F.col("period").isNotNull())
    traded = traded.join(base.order_spend(t), "order_id").groupBy("period").agg(
        ratio(F.sum("freight"), F.sum("n_lines")).alias("mean_freight"), F.avg("delay_days").alias("mean_delay_days")
    )

    ends = [(name, dt.date.fromisoformat(end)) for name, _, end in periods]
    frame = spark.createDataFrame([(n, e, e + dt.timedelta(days=horizon)) for n, e in ends], "period string, period_end date, label_date date")
    report = frame.join(persons, "period", "left").join(auc, "period", "left").join(traded, "period", "left")
    before = persons.filter(F.col("period") == periods[0][0]).agg(F.max("base_rate").alias("_before"))  # one row
    moved = F.coalesce(F.abs(F.col("base_rate") - F.col("_before")) > MAX_BASE_RATE_MOVE, F.lit(False))
    due = F.col("recall").isNull() | (F.col("recall") < MIN_RECALL) | moved
    return report.crossJoin(F.broadcast(before)).select(
        "period", "period_end", "label_date",
        F.coalesce("n_persons", F.lit(0)).alias("n_persons"), F.coalesce("n_churned", F.lit(0)).alias("n_churned"),
        "base_rate", "recall", "auc", "mean_freight", "mean_delay_days",
        F.when(F.col("period") != periods[0][0], due).alias("retrain"),
    )
