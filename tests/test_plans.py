"""Plan checks: no Python evaluation, pruned scans, a top-n for the first customers."""

import contextlib
import io
import re

import pytest

from custlife.plans import queries as Q
from tests.conftest import data_dir

LINE_QUERIES = [
    Q.customer_count, Q.top_skus, Q.panel_month_week, Q.sequenced_panel, Q.customer_lifetimes,
    Q.interpurchase_stats, Q.label_churn, Q.remaining_life, Q.sequenced_lines, Q.restrict_to_customers,
    Q.approx_customers_by_order_type, Q.discounted_value, Q.first_customers,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", LINE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(Q.panel_month_week(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<custKey:bigint,dtKey:int,gross:decimal(18,2)>" in text


def test_first_customers_is_a_top_n(spark):
    text = plan_text(Q.first_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_month_table_is_broadcast(spark):
    text = plan_text(Q.sequenced_panel(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("query", [Q.sequenced_panel, Q.sequenced_panel_monthly, Q.sequenced_lines], ids=lambda q: q.__name__)
def test_months_are_numbered_from_distinct_days(spark, query):
    assert re.search(r"Keys \[1\]: \[dtKey#", plan_text(query(spark, data_dir("sf0.001"))))
