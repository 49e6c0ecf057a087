"""Late-delivery causes and risk, and the churn model between two periods, on tables built here and on the sample tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnscope.operators.ranks import exact_auc
from churnscope.plans import drift, logistics
from churnscope.sources.tables import load_tables
from fixtures import line, purchase, shopper, ts, write_tables


def test_causes_of_late_deliveries(spark, scratch):
    late = dict(bought="2018-01-01 00:00:00", estimated="2018-01-10 00:00:00", delivered="2018-01-12 00:00:00")
    d = write_tables(spark, scratch, {
        "purchases": [
            purchase("in_time", "c1", carrier="2018-01-02 00:00:00", **late),
            purchase("one_day_over", "c2", carrier="2018-01-03 00:00:00", **late),
            purchase("two_days_over", "c3", carrier="2018-01-04 00:00:00", **late),
            purchase("no_stamp", "c4", carrier=None, **late),
            purchase("no_line", "c5", **late),
            purchase("on_time", "c6"),
        ],
        "purchase_lines": [line(o, i) for o in ("in_time", "one_day_over", "two_days_over", "no_stamp", "on_time") for i in (1, 2)],
    })
    got = {r["order_id"]: (r["cause"], r["overrun_days"]) for r in logistics.late_delivery_attribution(spark, d).collect()}
    assert got == {
        "in_time": ("carrier", 0.0), "one_day_over": ("both", 1.0), "two_days_over": ("merchant", 2.0),
        "no_stamp": ("unknown", None), "no_line": ("unknown", None),
    }


def test_distance_of_known_points(spark):
    at = [F.lit(x) for x in (0.0, 0.0, 0.0, 90.0)]
    row = spark.range(1).select(logistics.distance_km(*at).alias("quarter"), logistics.distance_km(*at[:3], F.lit(None).cast("double")).alias("none"))
    assert math.isclose(row.first()["quarter"], math.pi / 2 * 6371) and row.first()["none"] is None


def test_risk_without_history_is_even(spark, scratch):
    d = write_tables(spark, scratch, {
        "purchases": [
            purchase("under_way", "c1", status="shipped", bought="2018-10-01 00:00:00", delivered=None, estimated="2018-10-20 00:00:00"),
            purchase("given_up", "c2", status="canceled", delivered=None),
            purchase("arrived", "c3", bought="2018-08-01 00:00:00", estimated="2018-08-20 00:00:00"),
        ],
        "shoppers": [shopper("c1", "u1")],
    })
    got = {r["order_id"]: r.asDict() for r in logistics.late_delivery_risk(spark, d).collect()}
    assert set(got) == {"under_way", "arrived"} and {r["late_prob"] for r in got.values()} == {0.5}
    assert (got["under_way"]["part"], got["under_way"]["overdue"], got["under_way"]["late"]) == ("open", True, None)
    assert (got["arrived"]["part"], got["arrived"]["overdue"], got["arrived"]["late"]) == ("check", False, 0)


def test_risk_ranks_deliveries_about_as_well_as_the_promise(spark, sf001):
    check = logistics.late_delivery_risk(spark, sf001).filter("part = 'check'").withColumn("_short", -F.col("promised_days"))
    model, promise = [exact_auc(check, c, "late").first()["auc"] for c in ("late_prob", "_short")]
    assert check.filter("late_prob is null or late_prob not between 0 and 1").isEmpty()
    assert model > 0.6 and model >= promise - 0.05


def test_features_know_nothing_later_than_the_period(spark, scratch):
    d = write_tables(spark, scratch, {"purchases": [
        purchase("o1", "c1", bought="2017-09-29 10:00:00", estimated="2017-10-20 00:00:00"), purchase("o2", "c2", bought="2017-10-01 00:00:00"),
    ]})
    rows = drift.known_by(load_tables(spark, d), "2017-09-30").purchases.collect()
    assert [r["order_id"] for r in rows] == ["o1"] and rows[0]["order_delivered_customer_date"] is None
    assert rows[0]["order_delivered_carrier_date"] == ts("2017-09-30 10:00:00")


def test_drift_report_recounts_from_the_written_scores(spark, sf001):
    report = {r["period"]: r for r in drift.churn_drift_matured(spark, sf001).collect()}
    scores = drift.drift_scores(spark, sf001).toPandas()
    for name, row in report.items():
        of = scores[scores.period == name]
        assert (row["n_persons"], row["n_churned"]) == (len(of), of.churn_label.sum()) and of.customer_unique_id.is_unique
        judged = of[(of.churn_label == 1) & (of.held_out | (name == "new"))]
        assert math.isclose(row["recall"], (judged.churn_prob >= 0.30).mean())
    assert report["reference"]["retrain"] is None and report["new"]["retrain"] in (True, False)
    assert str(report["new"]["label_date"]) == "2018-09-27"


def test_drift_without_purchases_asks_for_training(spark, scratch):
    report = {r["period"]: r for r in drift.churn_drift_matured(spark, write_tables(spark, scratch, {})).collect()}
    assert report["new"]["n_persons"] == 0 and report["new"]["recall"] is None and report["new"]["retrain"] is True
