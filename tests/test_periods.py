"""Customers of any run of months, from sketches, against exact sets."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from custlife.operators import periods
from custlife.plans import queries
from custlife.sources.tables import transactions
from tests.conftest import data_dir

SCHEMA = "custKey long, dtKey int, orderType string"


def _exact(lines):
    """The same table from sets of customers."""
    seen = {}
    for customer, key, kind in lines:
        try:
            month = dt.datetime.strptime(str(key), "%Y%m%d").date().replace(day=1)
        except ValueError:
            continue
        seen.setdefault((month, kind.strip(" ").lower() if kind is not None else None), set()).add(customer)
    months = sorted({m for m, _ in seen})
    found = {}
    for first, last in itertools.combinations_with_replacement(months, 2):
        inside = {k: v for k, v in seen.items() if first <= k[0] <= last}
        everyone = set().union(*inside.values())
        for kind in {k for _, k in inside}:
            found[first, last, kind] = (len(set().union(*(v for k, v in inside.items() if k[1] == kind))), len(everyone))
    return found


def _found(df):
    rows = df.collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_lines_and_months_without_a_type(spark):
    # Made-up sales: a type with a gap, spaces and capitals, missing values and keys that are no dates.
    lines = [
        (1, 20200105, "web"), (1, 20200420, " WEB "), (2, 20200420, "web"), (None, 20200201, "store"), (None, 20200202, "store"),
        (3, 20200301, None), (1, 20200301, None), (4, 20209901, "web"), (5, None, "web"), (6, 20200211, ""), (1, 20200105, "web"),
    ]
    monthly = periods.monthly_customers(spark.createDataFrame(lines, SCHEMA))
    assert _found(periods.customers_in_period(monthly)) == _exact(lines)
    later = [(9, 20200107, "web"), (1, 20200107, "web"), (9, 20200507, "app")]
    appended = monthly.unionByName(periods.monthly_customers(spark.createDataFrame(later, SCHEMA)))
    assert _found(periods.customers_in_period(appended)) == _exact(lines + later)
    assert periods.customers_in_period(periods.monthly_customers(spark.createDataFrame([], SCHEMA))).count() == 0


def test_query_equals_exact_sets(spark):
    lines = transactions(spark, data_dir("sf0.001")).select("custKey", "dtKey", "orderType").collect()
    assert _found(queries.customers_in_period(spark, data_dir("sf0.001"))) == _exact(lines)


def test_error_with_many_customers(spark):
    # Made-up sales: half of each month's 200,000 customers buy in the next month too.
    month = F.col("id") % 6
    lines = spark.range(1_200_000).select(
        (F.floor(F.col("id") / 6) + month * 100_000).alias("custKey"), (20200101 + month * 100).cast("int").alias("dtKey"), F.lit("web").alias("orderType")
    )
    for (first, last, _), counts in _found(periods.customers_in_period(periods.monthly_customers(lines))).items():
        exact = 200_000 + (last.month - first.month) * 100_000
        assert counts == (pytest.approx(exact, rel=0.03), pytest.approx(exact, rel=0.03))
