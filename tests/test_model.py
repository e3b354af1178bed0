"""The churn model against a plain Newton (IRLS) fit in NumPy on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlife.operators import churn
from custlife.plans import projection
from custlife.sources.tables import transactions
from tests.conftest import data_dir


def numpy_logit(X, y, iters=50):
    X = np.column_stack([np.ones(len(X)), X])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        eta = X @ b
        p = 1 / (1 + np.exp(-eta))
        W = p * (1 - p)
        H = X.T @ (X * W[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - p))
    p = 1 / (1 + np.exp(-(X @ b)))
    H = X.T @ (X * (p * (1 - p))[:, None])
    se = np.sqrt(np.diag(np.linalg.inv(H)))
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    ybar = y.mean()
    null_dev = -2 * np.sum(y * np.log(ybar) + (1 - y) * np.log(1 - ybar))
    return b, se, dev, null_dev


@pytest.fixture(scope="module")
def run(spark):
    return projection.clv_projection(transactions(spark, data_dir("sf0.01")))


def test_split_is_exact(run):
    n = run.labelled.count()
    k = run.labelled.filter(F.col("is_train") == 1).count()
    assert k == math.ceil(0.7 * n)


def test_coefficients_and_summary_match_numpy(spark, run):
    train = run.labelled.filter(F.col("is_train") == 1)
    pdf = churn.model_input(train).dropna().toPandas()
    X = pdf[["timelag", "lifetime_seq", "gross"]].to_numpy()
    y = pdf["churned"].to_numpy()
    b, se, dev, null_dev = numpy_logit(X, y)
    est = {r.term: r.estimate for r in churn.coefficient_table(spark, run.model).collect()}
    for name, value in zip(["(Intercept)", "timelag", "lifetime_seq", "gross"], b):
        assert est[name] == pytest.approx(value, rel=1e-6, abs=1e-12)
    summ = {r.term: r for r in churn.churn_model_summary(spark, run.model).collect()}
    for name, value in zip(["(Intercept)", "timelag", "lifetime_seq", "gross"], se):
        assert summ[name].std_error == pytest.approx(value, rel=1e-5)
        z = summ[name].estimate / summ[name].std_error
        assert summ[name].z_value == pytest.approx(z, rel=1e-9)
        assert summ[name].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6, abs=1e-300)
    r = summ["(Intercept)"]
    assert r.residual_deviance == pytest.approx(dev, rel=1e-8)
    assert r.null_deviance == pytest.approx(null_dev, rel=1e-8)
    assert r.df_null == len(y) - 1 and r.df_residual == len(y) - 4
    assert r.aic == pytest.approx(dev + 8, rel=1e-8)


def test_scores_are_the_logistic_of_the_linear_predictor(spark, run):
    est = {r.term: r.estimate for r in churn.coefficient_table(spark, run.model).collect()}
    rows = run.test_scores.select("timelag", "lifetime_seq", "gross", "yhat", "churn_pred").limit(200).collect()
    for r in rows:
        eta = est["(Intercept)"] + est["timelag"] * r.timelag + est["lifetime_seq"] * r.lifetime_seq
        if r.gross is None:
            assert r.yhat is None and r.churn_pred is None
            continue
        eta += est["gross"] * float(r.gross)
        assert r.yhat == pytest.approx(1 / (1 + math.exp(-eta)), rel=1e-12)
        assert r.churn_pred == int(r.yhat > 0.02)


def test_rescaled_scores_span_zero_to_one(run):
    lo, hi = run.scored.agg(F.min("alive_pr_rescale"), F.max("alive_pr_rescale")).first()
    assert lo == pytest.approx(0.0) and hi == pytest.approx(1.0)


def test_final_rows_are_the_latest(run):
    latest = run.scored.groupBy("custKey").agg(F.max(F.struct("ymo", "week")).alias("m"))
    joined = run.finals.join(latest, "custKey")
    assert joined.filter((F.col("m.ymo") != F.col("ymo")) | (F.col("m.week") != F.col("week"))).count() == 0
    assert run.finals.count() == run.lifetimes.count()


def test_every_customer_gets_a_value(run):
    clv = run.clv
    assert clv.count() == run.lifetimes.count()
    assert clv.filter(F.col("clv_hat").isNull() & F.col("mupurchase").isNotNull()).count() == 0
    # a customer whose refunds outweigh purchases has a negative mean spend,
    # and its projected value keeps that sign
    assert clv.filter(F.col("clv_hat") * F.col("mupurchase") < 0).count() == 0


@pytest.mark.parametrize("semantics", ["corrected", "as_written"])
def test_fused_customer_scores_equal_the_join(spark, run, semantics):
    from custlife.operators import lifetimes

    cols = ["custKey", "lifetime", "mupurchase", "histvalue", "churned", "ymo", "week", "final_churned", "yhat",
            "alive_pr_rescale"]
    scored = run.scored
    joined = churn.attach_final_scores(
        lifetimes.customer_lifetimes(scored, semantics), churn.final_scores(scored, semantics), semantics
    ).select(*cols)
    fused = churn.customer_scores(scored, semantics).select(*cols)
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0


def test_saved_model_scores_without_a_fit(spark, run):
    cols = ["custKey", "ymo", "week", "yhat", "churn_pred", "alive_pr_rescale"]
    again = projection.score_with_saved_model(transactions(spark, data_dir("sf0.01")), run.model_path).select(*cols)
    expected = run.scored.select(*cols)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def plain_value(money, life, churn_score, semantics):
    """The sum over single periods; the literal form counts down from 1 when ``life`` is below 1."""
    if money is None or churn_score is None:
        return None
    periods = range(1, life + 1) if life >= 1 or semantics == "corrected" else range(1, life - 1, -1)
    return sum(money / (1.05 * (1 + churn_score)) ** t for t in periods)


@pytest.mark.parametrize("grain, semantics", [("month", "corrected"), ("month_week", "as_written")])
def test_values_of_other_forms_match_a_plain_sum(spark, grain, semantics):
    tx = transactions(spark, data_dir("sf0.001"))
    rows = projection.clv_table(projection.clv_projection(tx, grain, semantics)).collect()
    assert len(rows) == len({r.custKey for r in rows}) > 0
    mean = math.ceil(sum(r.lifetime for r in rows) / len(rows))
    for r in rows:
        assert r.est_lifetime == mean
        assert r.remain_life == (mean - r.lifetime if r.lifetime <= mean else r.lifetime + 12)
        score = None if r.alive_pr_rescale is None else 1 - r.alive_pr_rescale
        expected = plain_value(r.mupurchase, r.remain_life, score, semantics)
        assert r.clv_hat == (None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9))
