"""Exact quantiles and histograms against NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custlife.operators import distributions, quantiles


@pytest.mark.parametrize("seed", [0, 1])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(size=3000), np.round(rng.exponential(size=2000), 1), np.zeros(500)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.p: r.q for r in quantiles.exact_quantiles(df, "x", probs, buckets=32).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_numeric_summary_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = quantiles.numeric_summary(df, "x").first()
    assert r.min_value is None and r.median is None and r.n_missing == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=60))
def test_histogram_counts_add_up(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    h = distributions.histogram(df, "x").collect()
    assert sum(r["count"] for r in h) == len(xs)
    for r in h:
        assert r.lower < r.upper
    lo = min(r.lower for r in h)
    assert lo <= min(xs)


def test_histogram_edges_and_empty_bins(spark):
    # Eight values from 0 to 0.9 give about four bins; the nearest round width is 0.2.
    values = [0.0, 0.2, 0.2, 0.3, 0.4, 0.4, 0.8, 0.9]
    rows = distributions.histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x").orderBy("bin").collect()
    assert [r["count"] for r in rows] == [3, 3, 0, 1, 1]
    assert [round(r.upper, 6) for r in rows] == [0.2, 0.4, 0.6, 0.8, 1.0]
