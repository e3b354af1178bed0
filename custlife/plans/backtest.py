"""Projected values held against what customers went on to spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.functions.columns import discounted_value_col, null_safe_join, parse_date_key_col
from custlife.operators.ranks import with_rank_group
from custlife.operators.value import PR_DISCOUNT
from custlife.plans.projection import clv_projection

MONTHS = 12


def backtest(tx: DataFrame, cutoff: str, months: int = MONTHS) -> DataFrame:
    """Each customer's value expected for the ``months`` after ``cutoff``, and the actual one.

    The projection sees only lines dated before ``cutoff``; later ones change
    nothing but ``actual_value`` and ``bought``.  Customers first seen later are
    left out.
    """
    date, start = parse_date_key_col("dtKey"), F.lit(cutoff).cast("date")
    known = clv_projection(tx.filter(date < start)).clv
    expected = discounted_value_col("mupurchase", F.least("remain_life", F.lit(months)), 1 - F.col("alive_pr_rescale"), PR_DISCOUNT)
    after = tx.filter((date >= start) & (date < F.add_months(start, months)))
    actual = after.groupBy("custKey").agg(F.sum("gross").alias("actual"), F.lit(1).alias("seen"))
    return null_safe_join(known.withColumn("expected_value", expected), actual, ["custKey"], "left").select(
        "custKey",
        "mupurchase",
        "remain_life",
        "alive_pr_rescale",
        "expected_value",
        F.coalesce("actual", F.lit(0)).cast("decimal(28,2)").alias("actual_value"),
        F.coalesce("seen", F.lit(0)).alias("bought"),
    )


def decile_report(customers: DataFrame) -> DataFrame:
    """Mean expected and mean actual value by decile of expected value, the lowest first."""
    ranked = with_rank_group(customers.filter(F.col("expected_value").isNotNull()), "expected_value", 10, "decile")
    return ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("ncust"),
        F.avg("expected_value").alias("mean_expected"),
        F.avg(F.col("actual_value").cast("double")).alias("mean_actual"),
        F.avg("bought").alias("bought_share"),
    )
