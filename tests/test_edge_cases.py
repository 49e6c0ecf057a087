"""Edge cases on tiny tables built in the test (all ids, names and texts are made up)."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from churnscope.plans import base, cohorts, customers, journey, text
from churnscope.sources import stage
from churnscope.sources.tables import load_tables
from fixtures import line, product, purchase, review, shopper, write_tables


def test_two_reviews_count_once_and_do_not_fake_a_repeat(spark, scratch):
    d = write_tables(spark, scratch, {
        "purchases": [purchase("o1", "c1")],
        "shoppers": [shopper("c1", "u1")],
        "purchase_reviews": [review("r1", "o1", 5), review("r2", "o1", 3)],
    })
    flags = journey.funnel_flags(spark, d).collect()
    assert len(flags) == 1 and flags[0]["n7"] == 0 and flags[0]["n6"] == 1
    fan = {r["node"]: r for r in journey.funnel_fanout_variant(spark, d).collect()}
    assert fan["N1"]["joined_rows"] == 2 and fan["N1"]["distinct_orders"] == 1
    assert fan["N7"]["joined_rows"] == 1 and fan["N7"]["distinct_orders"] == 0


def test_delay_hours_truncate_toward_zero(spark, scratch):
    est = "2018-01-20 00:00:00"
    rows = [
        purchase("o1", "c1", delivered="2018-01-19 23:30:00", estimated=est),
        purchase("o2", "c2", delivered="2018-01-20 00:00:00", estimated=est),
        purchase("o3", "c3", delivered="2018-01-20 00:59:00", estimated=est),
        purchase("o4", "c4", delivered="2018-01-20 01:00:00", estimated=est),
    ]
    d = write_tables(spark, scratch, {
        "purchases": rows,
        "shoppers": [shopper(f"c{i}", f"u{i}") for i in range(1, 5)],
        "purchase_lines": [line(f"o{i}") for i in range(1, 5)],
        "products": [product("p1")],
    })
    got = {r["order_id"]: (r["delay_hours"], r["delivery_status"]) for r in journey.order_wide_table(spark, d, out_dir=scratch + "/out").collect()}
    assert got == {"o1": (0, "OnTime"), "o2": (0, "OnTime"), "o3": (0, "OnTime"), "o4": (1, "Late")}


def test_calendar_days_decide_the_dormancy_label(spark, scratch):
    # 10:00 on 2018-05-03 is 181 calendar days before 2018-10-31 even though fewer than 181 x 24 h have passed.
    d = write_tables(spark, scratch, {
        "purchases": [purchase("o1", "c1", bought="2018-05-03 10:00:00"), purchase("o2", "c2", bought="2018-05-04 10:00:00")],
        "shoppers": [shopper("c1", "u1"), shopper("c2", "u2")],
        "purchase_lines": [line("o1"), line("o2")],
    })
    got = {r["customer_unique_id"]: (r["days_since_last"], r["churn_label"]) for r in customers.customer_features(spark, d, out_dir=scratch + "/out").collect()}
    assert got == {"u1": (181, 1), "u2": (180, 0)}


def test_one_feature_row_per_person_with_state_of_last_purchase(spark, scratch):
    d = write_tables(spark, scratch, {
        "purchases": [purchase("o1", "c1", bought="2018-01-01 10:00:00"),
                      purchase("o2", "c2", bought="2018-03-01 10:00:00", estimated="2018-03-20 00:00:00")],
        "shoppers": [shopper("c1", "u1", "AA"), shopper("c2", "u1", "BB")],
        "purchase_lines": [line("o1", price=10), line("o2", price=5)],
    })
    rows = customers.customer_features(spark, d, out_dir=scratch + "/out").collect()
    assert len(rows) == 1 and rows[0]["customer_state"] == "BB" and rows[0]["order_count"] == 2
    assert float(rows[0]["total_spent"]) == 15.0 and rows[0]["avg_review"] == 3.0 and rows[0]["late_rate"] == 0.0


def test_same_day_split_is_not_a_true_repeat_and_gap_stages_fill(spark, scratch):
    d = write_tables(spark, scratch, {
        "purchases": [
            purchase("a1", "c1", bought="2018-01-01 10:00:00"), purchase("a2", "c2", bought="2018-01-01 10:07:00"),
            purchase("b1", "c3", bought="2018-01-01 10:00:00"), purchase("b2", "c4", bought="2018-02-01 10:00:00"),
            purchase("b3", "c5", bought="2018-02-11 10:00:00"),
        ],
        "shoppers": [shopper("c1", "ua"), shopper("c2", "ua"), shopper("c3", "ub"), shopper("c4", "ub"), shopper("c5", "ub")],
        "purchase_lines": [line(o) for o in ("a1", "a2", "b1", "b2", "b3")],
    })
    split = {r["repeat_class"]: r["n_customers"] for r in cohorts.repeat_split(spark, d).collect()}
    assert split == {"same_day_only": 1, "true_repeat": 1}
    gaps = {(r["customer_unique_id"], r["stage"]): r["gap_days"] for r in cohorts.interorder_gaps(spark, d).collect()}
    assert gaps == {("ua", "1->2"): 0, ("ub", "1->2"): 31, ("ub", "2->3"): 10}
    stats = {r["stage"]: r for r in cohorts.stage_gap_stats(spark, d).collect()}
    assert stats["1->2"]["n_pairs"] == 2 and stats["1->2"]["n_same_day"] == 1 and stats["1->2"]["median_days"] == 31.0
    assert stats["3->4"]["n_pairs"] == 0 and stats["3->4"]["median_days"] is None


def test_zero_denominators_give_null_not_errors(spark, scratch):
    d = write_tables(spark, scratch, {"purchases": [purchase("o1", "c1", approved=None, carrier=None, delivered=None)],
                                      "shoppers": [shopper("c1", "u1")]})
    drop = {r["stage"]: r for r in journey.funnel_dropoff(spark, d).collect()}
    assert drop["N2->N3"]["n_start"] == 0 and drop["N2->N3"]["dropoff_pct"] is None
    leak = journey.funnel_leakage_row(spark, d).first()
    assert leak["step_3_pct"] is None and leak["worst_step"] == "N1->N2"


def test_short_and_broken_answers_become_error_rows(spark):
    numbered = spark.createDataFrame(
        [(f"r{i}", f"o{i}", 1, 0, i) for i in (1, 2, 3)] + [(f"s{i}", f"q{i}", 2, 1, i) for i in (1, 2)],
        "review_id string, order_id string, review_score int, batch_id int, position int",
    )
    # Model answers are made up for the test: batch 0 answers two of three reviews, batch 1 is not JSON.
    answers = spark.createDataFrame(
        [(0, '```json\n[{"pain_point": "carrier", "sentiment": 0.5}, {"pain_point": "unclear"}]\n```'), (1, "sorry, no idea")],
        "batch_id int, answer string",
    )
    got = {r["review_id"]: r["pain_point"] for r in text.parse_answers(numbered, answers).collect()}
    assert got == {"r1": "carrier", "r2": "unclear", "r3": "ERROR", "s1": "ERROR", "s2": "ERROR"}


@pytest.mark.parametrize(
    "answer,n",
    [
        ('[{"pain_point": "support"}]', 1),
        ('{"results": [{"pain_point": "support"}, {"pain_point": "unclear"}]}', 2),
        ('Here you go: [{"pain_point": "carrier"}] hope it helps', 1),
        ('{"pain_point": "warehouse", "subtype": "x"}', 1),
        ("[{broken", 0),
    ],
)
def test_tolerant_answer_parsing(spark, answer, n):
    # Answers are made up for the test.
    df = spark.createDataFrame([(answer,)], "answer string").select(text.parse_answer(F.col("answer")).alias("a"))
    a = df.first()["a"]
    assert (0 if a is None else len(a)) == n


def test_low_score_texts_squash_and_cap(spark, scratch):
    long_text = "atrasou  muito\r\n" + "x" * 500
    d = write_tables(spark, scratch, {"purchase_reviews": [
        review("r1", "o1", 1, message=long_text, title="  Ruim \t demais  "),
        review("r2", "o2", 2, message="   "),
        review("r3", "o3", 5, message="otimo"),
    ]})
    rows = text.low_score_review_texts(spark, d).collect()
    assert len(rows) == 1
    assert rows[0]["text"].startswith("atrasou muito x") and len(rows[0]["text"]) == 400
    assert rows[0]["title"] == "Ruim demais"


def test_review_score_mean_uses_distinct_rows(spark, scratch):
    d = write_tables(spark, scratch, {"purchase_reviews": [review("r1", "o1", 5), review("r1", "o1", 5), review("r2", "o1", 2)]})
    r = base.order_reviews(load_tables(spark, d)).first()
    assert r["score"] == 3.5 and r["best_score"] == 5 and r["n_reviews"] == 2


def test_review_script_classes(spark, scratch):
    # Made-up messages, one per script class.
    msgs = {"r1": "produto ótimo", "r2": "很好的产品", "r3": "хороший товар", "r4": "منتج جيد", "r5": "καλό προϊόν",
            "r6": "👍👍 123", "r7": "bom 😀", "r8": "   "}
    d = write_tables(spark, scratch, {
        "purchases": [purchase(f"o{k}", f"c{k}") for k in msgs],
        "shoppers": [shopper(f"c{k}", f"u{k}") for k in msgs],
        "purchase_reviews": [review(k, f"o{k}", 3, message=m) for k, m in msgs.items()],
    })
    got = {r["script"]: r for r in text.review_language_mix(spark, d).collect()}
    assert {k: r["n_texts"] for k, r in got.items()} == {"latin": 2, "cjk": 1, "cyrillic": 1, "arabic": 1, "other_script": 1, "no_letters": 1}
    assert got["latin"]["emoji_pct"] == 50.0 and got["no_letters"]["emoji_pct"] == 100.0
    assert abs(sum(r["pct_of_month"] for r in got.values()) - 100.0) < 1e-9


def test_null_keys_go_to_a_quarantine_table(spark, scratch):
    d = write_tables(spark, scratch + "/in", {
        "purchases": [purchase("o1", "c1"), purchase("o2", "c2")],
        "shoppers": [shopper("c1", "u1"), shopper(None, "u2"), shopper("c3", "u3")],
    })
    out = scratch + "/out"
    report = {r["table"]: r for r in stage.load_base_tables(spark, d, out_dir=out).collect()}
    assert (report["shoppers"]["rows_read"], report["shoppers"]["rows_written"], report["shoppers"]["rows_quarantined"]) == (3, 2, 1)
    assert report["purchases"]["rows_quarantined"] == 0
    assert sorted(r["customer_id"] for r in spark.read.parquet(out + "/typed/shoppers").collect()) == ["c1", "c3"]
    assert [r["customer_unique_id"] for r in spark.read.parquet(out + "/quarantine/shoppers").collect()] == ["u2"]
