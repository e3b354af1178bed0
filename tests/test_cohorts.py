"""Cohorts on a few made-up sales lines, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from custlife.operators.cohorts import cohort_retention
from custlife.operators.panel import resample_monthly

SCHEMA = "custKey long, dtKey int, SKU long, productDesc string, orderType string, tnsCount long, gross decimal(18,2)"


def test_cohorts_of_three_customers(spark):
    sales = [(1, 20170105, "10"), (1, 20170301, "6"), (2, 20170110, "4"), (None, 20170201, None), (2, 20170231, "99")]
    rows = [(c, d, 5, "Hat", "web", 1, g and Decimal(g)) for c, d, g in sales]
    found = cohort_retention(resample_monthly(spark.createDataFrame(rows, SCHEMA)))
    january, february = dt.date(2017, 1, 1), dt.date(2017, 2, 1)
    assert sorted(tuple(r) for r in found.collect()) == [
        (january, 1, 2, 2, 1.0, Decimal("14.00"), 7.0),
        (january, 2, 2, 0, 0.0, Decimal("0.00"), 7.0),
        (january, 3, 2, 1, 0.5, Decimal("6.00"), 10.0),
        (february, 1, 1, 1, 1.0, Decimal("0.00"), 0.0),
        (february, 2, 1, 0, 0.0, Decimal("0.00"), 0.0),
    ]
