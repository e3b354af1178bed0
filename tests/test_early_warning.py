"""Snapshots of customers against a plain count, and the warned customers."""

import random

from custlife.operators import early_warning
from custlife.plans import queries
from tests.conftest import data_dir


def test_snapshots_equal_a_plain_count(spark):
    pick = random.Random(4)
    # Made-up sales of five customers, one of them unknown, over 14 months; customer 9 buys in all of them.
    months = {c: sorted(pick.sample(range(1, 15), 4)) for c in (None, 1, 2, 3)} | {9: list(range(1, 15))}
    lines = [(c, (2020 + (m - 1) // 12) * 10000 + ((m - 1) % 12 + 1) * 100 + 3, float(m)) for c, active in months.items() for m in active]
    tx = spark.createDataFrame(lines, "custKey long, dtKey int, gross double").selectExpr("custKey", "dtKey", "cast(gross as decimal(18,2)) AS gross")
    expected = set()
    for c, active in months.items():
        for m in range(active[0], 15):
            past = [a for a in active if a <= m]
            if m - past[-1] <= 3:
                label = int(not any(m < a <= m + 3 for a in active)) if m + 3 <= 14 else None
                expected.add((c, m - past[-1], len(past), round(sum(past) / len(past), 9), label, m == 14))
    found = [(r.custKey, r.recency, r.frequency, round(r.money, 9), r.churned, r.latest) for r in early_warning.snapshots(tx, 3).collect()]
    assert set(found) == expected


def test_warned_customers_are_those_not_yet_silent(spark):
    warned = queries.churn_early_warning(spark, data_dir("sf0.001")).collect()
    kept = queries.customer_lifetimes(spark, data_dir("sf0.001")).filter("churned = 0").collect()
    assert {r.custKey for r in warned} == {r.custKey for r in kept} and len(warned) == len(kept)
    assert all(0 <= r.risk <= 1 for r in warned)
