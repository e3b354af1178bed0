"""Model evaluation, backtest, refresh with a saved model, first channels and overdue customers."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlife.config import run_dir
from custlife.operators import acquisition, evaluation, ranks
from custlife.plans import backtest, projection, queries, refresh
from custlife.sources.tables import transactions
from tests.conftest import data_dir

LINE = "custKey long, dtKey int, SKU long, productDesc string, orderType string, tnsCount long, gross decimal(18,2)"


@pytest.fixture(scope="module")
def tx(spark):
    return transactions(spark, data_dir("sf0.001"))


def _rows(df, *columns):
    rows = df.select(*columns or df.columns).collect()
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows), key=str)


def _close(found, wanted):
    assert len(found) == len(wanted)
    for a, b in zip(found, wanted):
        assert all(x == y or x == pytest.approx(y, rel=1e-9) for x, y in zip(a, b)), (a, b)


def test_auc_equals_all_pairs(spark):
    pick = random.Random(1)
    rows = [(pick.choice((0.0, 0.5, 0.02, 0.023, 1e-9 * pick.randrange(200))), pick.randrange(2)) for _ in range(900)] + [(None, 1)]
    found = evaluation.evaluate_scores(spark.createDataFrame(rows, "yhat double, churned int"), ("0.020", "0.023")).collect()
    churned, other = ([p for p, y in rows if p is not None and y == k] for k in (1, 0))
    pairs = sum((p > q) + 0.5 * (p == q) for p, q in itertools.product(churned, other))
    for r in found:
        limit = float(r.threshold)
        assert (r.tp, r.fp) == (sum(p > limit for p in churned), sum(p > limit for p in other))
        assert r.tp + r.fn == len(churned) and r.fp + r.tn == len(other)
        assert r.auc == pytest.approx(pairs / len(churned) / len(other), rel=1e-12)
        assert r.precision_value == r.tp / (r.tp + r.fp) and r.recall_value == r.tp / len(churned)


def test_auc_without_pairs(spark):
    for rows in ([], [(0.5, 1)], [(0.01, 0), (None, 1)]):
        found = evaluation.evaluate_scores(spark.createDataFrame(rows, "yhat double, churned int"), ("0.020",)).first()
        assert found.auc is None and found.tp == sum(y for p, y in rows if p)


def test_rank_groups_with_ties_and_nulls(spark):
    pick = random.Random(2)
    values = [pick.choice((0, 0, 0, pick.randrange(10**6))) for _ in range(3000)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    found = {(r.v, r.g) for r in ranks.with_rank_group(table, "v", 5, "g").collect()}
    below = {v: i for i, v in reversed(list(enumerate(sorted(values))))}
    assert found == {(v, 1 + 5 * below[v] // len(values)) for v in values} | {(None, None)}


def test_later_lines_change_only_the_actual_value(tx):
    cutoff = "2018-01-01"
    whole = backtest.backtest(tx, cutoff)
    before = backtest.backtest(tx.filter("dtKey < 20180101"), cutoff)
    columns = ("custKey", "mupurchase", "remain_life", "alive_pr_rescale", "expected_value")
    _close(_rows(whole, *columns), _rows(before, *columns))
    assert before.agg(F.sum("bought")).first()[0] == 0
    spent = tx.filter("dtKey BETWEEN 20180101 AND 20181231").groupBy("custKey").agg(F.sum("gross")).collect()
    spent = {r[0]: r[1] or 0 for r in spent}
    for r in whole.collect():
        assert (r.actual_value, r.bought) == (spent.get(r.custKey, 0), int(r.custKey in spent))
        q, n = 1.05 * (2 - (r.alive_pr_rescale or 0)), min(12, r.remain_life)
        if r.mupurchase is not None and r.alive_pr_rescale is not None:
            assert r.expected_value == pytest.approx(sum(r.mupurchase / q**t for t in range(1, n + 1)), rel=1e-9)
    deciles = backtest.decile_report(whole).orderBy("decile").collect()
    assert [r.mean_expected for r in deciles] == sorted(r.mean_expected for r in deciles)


def test_refresh_fits_nothing(spark, tx, monkeypatch):
    store = run_dir(spark, "churn_models")
    refresh.fit_and_publish(tx, store)
    wanted = _rows(projection.clv_table(projection.clv_projection(tx)))

    def fail(*args, **kwargs):
        raise AssertionError("a refresh must not fit")

    monkeypatch.setattr(refresh, "fit_churn_model", fail)
    monkeypatch.setattr(projection, "fit_churn_model", fail)
    _close(_rows(refresh.refresh_customer_value(tx, tx.limit(0), store)), wanted)
    new = spark.createDataFrame([(-5, 20181230, 1, "p", "web", 1, 7)] * 2, LINE.replace("gross decimal(18,2)", "gross long"))
    new = new.withColumn("gross", F.col("gross").cast("decimal(18,2)"))
    found = {r.custKey: r for r in refresh.refresh_customer_value(tx, new, store).collect()}
    assert found[-5].histvalue == 14 and len(found) == len(wanted) + 1


def test_first_order_types(spark):
    rows = [
        (1, 20170101, " Web"), (1, 20170101, "STORE "), (1, 20170101, "web"), (1, 20170102, "app"),
        (None, 20170105, None), (None, 20170230, "app"), (2, None, "web"), (3, 20170101, "phone"), (3, 20161231, "web"),
    ]
    lines = spark.createDataFrame(rows, "custKey long, dtKey int, orderType string")
    assert _rows(acquisition.first_order_types(lines)) == sorted([(1, "store"), (1, "web"), (None, None), (3, "web")], key=str)
    customers = spark.createDataFrame([(1, 1, 10, 5.0), (3, 0, 20, None), (None, 1, 1, None)], "custKey long, churned int, histvalue int, clv_hat double")
    found = _rows(acquisition.value_by_acquisition(lines, customers))
    assert found == sorted([("store", 1, 1.0, 10.0, 5.0), ("web", 2, 0.5, 15.0, 5.0), (None, 1, 1.0, 1.0, None)], key=str)


def test_overdue_customers(spark):
    stats = spark.createDataFrame([(1, 2, 30), (2, 2, 30), (3, 2, 5), (4, 9, 99), (None, 2, 99), (5, 2, 31)], "custKey long, npurchases long, currentperiod int")
    bands = spark.createDataFrame([(2, 20.0), (9, None)], "npurchases long, upr double")
    values = spark.createDataFrame([(1, 3.0), (5, None), (None, 1.0)], "custKey long, clv_hat double")
    listed = spark.createDataFrame([(2,), (2,), (None,)], "custKey long")
    found = [tuple(r) for r in acquisition.winback_targets(stats, bands, values, listed).collect()]
    assert found == [(1, 2, 30, 20.0, 3.0), (5, 2, 31, 20.0, None)]


def test_horizon_agrees_with_lifetimes(spark):
    folder = data_dir("sf0.001")
    at_eight = queries.churn_horizon_check(spark, folder).filter("horizon = 8").first()
    churned = queries.customer_lifetimes(spark, folder).agg(F.sum("churned")).first()[0]
    assert at_eight.lapsed - at_eight.returned == churned
    last = queries.customer_base_movement(spark, folder).orderBy(F.desc("j")).first()
    assert last.closing == queries.customer_lifetimes(spark, folder).filter("churned = 0").count()


@pytest.mark.parametrize("name", ["score_histograms", "churn_model_evaluation", "clv_backtest", "refresh_customer_value", "value_by_acquisition", "winback_targets"])
def test_queries_run(spark, name):
    assert getattr(queries, name)(spark, data_dir("sf0.001")).count() > 0
