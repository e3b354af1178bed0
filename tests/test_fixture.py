"""The nine-row fixture: a new year, a month without sales, two weeks in one
month, a SKU with two descriptions, late entrants and a one-time buyer."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlife.operators import churn, explore, lifetimes, panel, value
from custlife.sources.tables import TRANSACTION_SCHEMA

ROWS = [
    (1, 20161230, 10, "Shirt", "web", 1, "10.00"),
    (1, 20161231, 11, "Shirt", "web", 2, "20.00"),
    (1, 20170101, 10, "Shirt", "store", 1, "30.00"),
    (2, 20170105, 12, "Hat", "web", 1, "40.00"),
    (2, 20170120, 12, "Hat", "web", 3, "60.00"),
    (2, 20170210, 10, "Tee", "store", 1, "50.00"),
    (3, 20170415, 12, "Hat", "web", 1, "70.00"),
    (3, 20170620, 11, "Shirt", "web", 1, "90.00"),
    (4, 20170501, 12, "Hat", "store", 2, "25.00"),
]


@pytest.fixture(scope="module")
def tx(spark):
    rows = [r[:6] + (Decimal(r[6]),) for r in ROWS]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_panel_month_week(tx):
    sp = panel.sequenced_panel(tx)
    got = {
        (r.custKey, str(r.ymo), r.week): (float(r.gross), r.num_sku, r.j, r.purchase_seq, r.lifetime_seq)
        for r in sp.collect()
    }
    assert got == {
        (1, "2016-12-01", 53): (30, 2, 1, 1, 1),
        (1, "2017-01-01", 1): (30, 1, 2, 2, 2),
        (2, "2017-01-01", 1): (40, 1, 2, 1, 1),
        (2, "2017-01-01", 3): (60, 1, 2, 2, 1),
        (2, "2017-02-01", 6): (50, 1, 3, 3, 2),
        (3, "2017-04-01", 15): (70, 1, 4, 1, 1),
        (3, "2017-06-01", 25): (90, 1, 6, 2, 3),
        (4, "2017-05-01", 18): (25, 1, 5, 1, 1),
    }


@pytest.mark.parametrize("semantics", ["corrected", "as_written"])
def test_labels_and_timelag(tx, semantics):
    labelled = lifetimes.label_churn(panel.sequenced_panel(tx), semantics, horizon=2)
    rows = labelled.collect()
    got = {(r.custKey, r.week): r.churned for r in rows}
    if semantics == "corrected":
        # churned, corrected: 1 on the last active month of customers idle > 2 months
        assert got == {(1, 53): 0, (1, 1): 1, (2, 1): 0, (2, 3): 0, (2, 6): 1, (3, 15): 0, (3, 25): 0, (4, 18): 0}
    else:
        # as written: label lands where j equals the relative last month
        assert got == {(1, 53): 0, (1, 1): 1, (2, 1): 1, (2, 3): 1, (2, 6): 0, (3, 15): 0, (3, 25): 0, (4, 18): 0}
    lag = {(r.custKey, r.week): r.timelag for r in rows}
    assert lag == {(1, 53): 0, (1, 1): 1, (2, 1): 0, (2, 3): 0, (2, 6): 1, (3, 15): 0, (3, 25): 2, (4, 18): 0}


def test_lifetimes_both_modes(tx):
    sp = panel.sequenced_panel(tx)
    corr = {r.custKey: r for r in lifetimes.customer_lifetimes(sp, "corrected", horizon=2).collect()}
    asw = {r.custKey: r for r in lifetimes.customer_lifetimes(sp, "as_written", horizon=2).collect()}
    assert {k: (r.lifetime, r.npurchases, r.mupurchase, float(r.histvalue)) for k, r in corr.items()} == {
        1: (2, 2, 30.0, 60.0),
        2: (2, 3, 50.0, 150.0),
        3: (3, 2, 80.0, 160.0),
        4: (1, 1, 25.0, 25.0),
    }
    assert {k: (r.currentperiod, r.churned) for k, r in asw.items()} == {1: (4, 1), 2: (4, 1), 3: (3, 1), 4: (5, 1)}
    assert {k: (r.currentperiod, r.churned) for k, r in corr.items()} == {1: (4, 1), 2: (3, 1), 3: (0, 0), 4: (1, 0)}
    rl = {r.custKey: (r.est_lifetime, r.remain_life) for r in lifetimes.remaining_life(
        lifetimes.customer_lifetimes(sp, "corrected")).collect()}
    assert rl == {1: (2, 0), 2: (2, 0), 3: (2, 15), 4: (2, 1)}


def test_interpurchase_as_written(tx):
    st = {r.custKey: r for r in lifetimes.interpurchase_stats(panel.sequenced_panel(tx), "as_written").collect()}
    assert {k: r.muperiod for k, r in st.items()} == {1: -52, 2: 2, 3: 10, 4: 0}
    assert st[2].sdperiod == pytest.approx(0.707107, abs=1e-6)
    assert st[1].sdperiod == 116 and st[3].sdperiod == 116 and st[4].sdperiod == 116


def test_exploration(tx):
    skus = {(r.SKU, r.productDesc): r.tnsCount for r in explore.top_skus(tx).collect()}
    assert skus == {(12, "Hat"): 7, (10, "Shirt"): 3, (10, "Tee"): 3, (11, "Shirt"): 3}
    count = {r.productDesc: r.tnsCount for r in explore.top_products_by_count(tx).collect()}
    assert count == {"Hat": 7, "Shirt": 5, "Tee": 1}
    money = {r.productDesc: float(r.gross) for r in explore.top_products_by_revenue(tx).collect()}
    assert money == {"Hat": 195.0, "Shirt": 150.0, "Tee": 50.0}
    assert {r.orderType: r.ncust for r in explore.customers_by_order_type(tx).collect()} == {"store": 3, "web": 3}
    assert {r.orderType: r.nlines for r in explore.lines_by_order_type(tx).collect()} == {"store": 3, "web": 6}


def test_arithmetic_clv(tx):
    r = value.arithmetic_clv(panel.resample_month_week(tx)).first()
    assert r.cart_mu == pytest.approx(49.375)
    assert r.avg_periods == pytest.approx(2.0)
    assert r.arithmetic_clv == pytest.approx(98.75)


@pytest.mark.parametrize(
    "life,churn_p,disc,corrected,as_written",
    [
        (12, 0.112, 0.05, 503.7199349230, 503.7199349230),
        (1, 0.112, 0.05, 85.6457690990, 85.6457690990),
        (0, 0.112, 0.05, 0.0, 185.6457690990),
        (12, 0.0, 0.05, 886.3251636449, 886.3251636449),
        (12, 1.0, 0.05, 90.8967321241, 90.8967321241),
        (12, 0.0, 0.0, 1200.0, 1200.0),
    ],
)
def test_discounted_value(spark, life, churn_p, disc, corrected, as_written):
    df = spark.createDataFrame([(100.0, life, churn_p, disc)], "money double, remaining_life int, pr_churn double, pr_discount double")
    c = value.discounted_value(df).first().value
    w = value.discounted_value(df, semantics="as_written").first().value
    assert c == pytest.approx(corrected, rel=1e-10, abs=1e-9)
    assert w == pytest.approx(as_written, rel=1e-10)


def test_constant_scores_rescale_to_half(spark):
    df = spark.createDataFrame([(1, 0.3), (2, 0.3), (3, None)], "custKey long, yhat double")
    got = {r.custKey: r.alive_pr_rescale for r in churn.rescale_alive(df).collect()}
    assert got == {1: 0.5, 2: 0.5, 3: None}


def test_bands_single_customer_group_is_null(spark):
    stats = spark.createDataFrame([(1, 2, 5), (2, 3, 1), (3, 3, 9)], "custKey long, npurchases long, muperiod int")
    got = {r.npurchases: r for r in lifetimes.interpurchase_bands(stats).collect()}
    assert got[2].sd is None and got[2].lwr is None and got[2].upr is None
    # mu - 1.96 sd = 5 - 1.96 * 5.657 < 0, floored at 0
    assert got[3].mu == 5 and got[3].lwr == 0.0 and got[3].upr == pytest.approx(5 + 1.96 * 32**0.5)


def test_bad_date_keys_are_null(spark):
    df = spark.createDataFrame(
        [(20170230,), (2017,), (0,), (20181301,), (19000101,), (20160229,), (None,)], "dtKey int"
    )
    got = [r.date for r in panel.parse_date_key(df).collect()]
    assert [str(d) if d else None for d in got] == [None, None, None, None, "1900-01-01", "2016-02-29", None]


def test_churn_horizon_is_strict(spark):
    df = spark.createDataFrame([(1, 8), (2, 9)], "custKey long, currentperiod int")
    assert {r.custKey: r.churned for r in lifetimes.flag_churn(df).collect()} == {1: 0, 2: 1}


def test_one_class_training_set_is_an_error(spark):
    df = spark.createDataFrame([(0, 1, 1, 10.0), (0, 2, 1, 20.0)], "churned int, timelag int, lifetime_seq int, gross double")
    with pytest.raises(ValueError):
        churn.fit_churn_model(df)
    with pytest.raises(ValueError):
        churn.fit_churn_model(df.filter(F.lit(False)))
