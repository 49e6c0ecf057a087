"""Time to the next purchase and the history of active months. Hand-made rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope.plans import cohorts, returning
from churnscope.sources.tables import load_tables
from churnscope.streaming import months
from fixtures import purchase, shopper, write_tables
from oracle import assert_matches, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_next_purchase_timing_equals_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_matches(returning.next_purchase_timing(spark, folder), duck(folder, returning.NEXT_PURCHASE_TIMING_SQL), tol=1e-9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_months_do_not_depend_on_batches(spark, scratch, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    t = load_tables(spark, folder)
    part = F.pmod(F.xxhash64("order_id"), F.lit(3))
    for k in (1, 0, 2):
        assert months.add_purchases(spark, scratch, f"b{k}", t.purchases.filter(part == k), t.shoppers)
    assert not months.add_purchases(spark, scratch, "b1", t.purchases, t.shoppers)
    assert months.add_purchases(spark, scratch, "again", t.purchases.filter(part == 1), t.shoppers)
    found = {r[0]: ([str(m) for m in r[1]], r[2], r[3]) for r in months.person_months(spark, scratch).collect()}
    wanted = duck(folder, months.PERSON_MONTHS_SQL)
    rows = wanted.itertuples(index=False) if hasattr(wanted, "itertuples") else wanted
    assert found == {r[0]: ([str(m)[:10] for m in r[1]], r[2], r[3]) for r in rows}
    assert_matches(months.retention(spark, scratch), duck(folder, cohorts.COHORT_RETENTION_SQL), tol=1e-9)


def test_a_batch_rewrites_only_its_own_buckets(spark, scratch):
    made = write_tables(spark, os.path.join(scratch, "in"), {
        "purchases": [purchase(f"o{k}", f"c{k}") for k in range(40)], "shoppers": [shopper(f"c{k}", f"u{k}") for k in range(40)],
    })
    t = load_tables(spark, made)
    months.add_purchases(spark, scratch, "all", t.purchases, t.shoppers)
    months.add_purchases(spark, scratch, "one", t.purchases.filter("order_id = 'o3'"), t.shoppers)
    months.add_purchases(spark, scratch, "none", t.purchases.limit(0), t.shoppers)
    sizes = [len(e["buckets"]) for e in months.history(spark, scratch).entries()]
    assert sizes[0] > 20 and sizes[1:] == [1, 0] and months.person_months(spark, scratch).count() == 40
