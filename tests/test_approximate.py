"""Approximate counts and percentiles against exact ones, within their stated errors."""

import pytest

from custlife.operators import explore
from custlife.sources.tables import transactions
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lines(spark):
    return transactions(spark, data_dir("sf0.01")).select("custKey", "orderType", "gross")


@pytest.fixture(scope="module")
def rows(lines):
    return lines.collect()


def test_customer_count(lines, rows):
    exact = len({r.custKey for r in rows})
    assert explore.approx_customer_count(lines).first()[0] == pytest.approx(exact, rel=0.02)


def test_customers_by_order_type(lines, rows):
    exact = {}
    for r in rows:
        exact.setdefault(r.orderType, set()).add(r.custKey)
    found = {r.orderType: r.ncust_approx for r in explore.approx_customers_by_order_type(lines).collect()}
    assert set(found) == set(exact)
    for kind, customers in exact.items():
        assert found[kind] == pytest.approx(len(customers), rel=0.02 if len(customers) >= 100 else 0)


def test_small_counts_are_exact(spark):
    rows = [(c, "web") for c in range(99)] + [(None, None), (1, None), (1, None)]
    lines = spark.createDataFrame(rows, "custKey long, orderType string")
    assert {tuple(r) for r in explore.approx_customers_by_order_type(lines).collect()} == {("web", 99), (None, 2)}


def test_gross_quantiles(lines, rows):
    gross = [r.gross for r in rows if r.gross is not None]
    n, found = len(gross), explore.approx_gross_quantiles(lines).orderBy("p").collect()
    assert [r.p for r in found] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in found:
        first, last = sum(g < r.gross_q for g in gross) + 1, sum(g <= r.gross_q for g in gross)
        assert first <= last and first - 0.001 * n <= r.p * n + 1 and r.p * n <= last + 0.001 * n
