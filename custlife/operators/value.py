"""Customer value: the arithmetic baseline and the discounted projection.

The baseline multiplies the average cart, the purchases per period and the
average number of periods per customer.  The projection discounts a
customer's average spend over its estimated remaining life, with the churn
score acting as a second discount rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.functions.columns import check_semantics, discounted_value_col
from custlife.operators.panel import DATED_LINES_SQL
from custlife.operators.sampling import hash_tag, smallest

PR_DISCOUNT = 0.05


def _per_customer(panel: DataFrame) -> DataFrame:
    return panel.groupBy("custKey").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("gross").alias("__sum"), F.count("gross").alias("__cnt")
    )


def average_cart(panel: DataFrame) -> DataFrame:
    """``cart_mu``: mean of the non-NULL panel row gross, as a double."""
    return panel.agg(F.try_divide(F.sum("gross").cast("double"), F.count("gross")).alias("cart_mu"))


def average_periods(panel: DataFrame) -> DataFrame:
    """``avg_periods``: mean over customers of their number of panel rows.

    The highest purchase sequence number of a customer equals its row count,
    so no window is needed.
    """
    return _per_customer(panel).agg(F.avg("__rows").cast("double").alias("avg_periods"))


def arithmetic_clv(panel: DataFrame, avg_purch: float = 1.0) -> DataFrame:
    """``cart_mu * avg_purch * avg_periods`` in one two-level aggregate."""
    per = _per_customer(panel)
    g = per.agg(
        F.try_divide(F.sum("__sum").cast("double"), F.sum("__cnt")).alias("cart_mu"),
        F.avg("__rows").cast("double").alias("avg_periods"),
    )
    return g.select(
        "cart_mu",
        F.lit(float(avg_purch)).alias("avg_purch"),
        "avg_periods",
        (F.col("cart_mu") * F.lit(float(avg_purch)) * F.col("avg_periods")).alias("arithmetic_clv"),
    )


def discounted_value(
    df: DataFrame,
    money: str = "money",
    remaining_life: str = "remaining_life",
    pr_churn: str = "pr_churn",
    pr_discount: str | float = "pr_discount",
    semantics: str = "corrected",
    out: str = "value",
) -> DataFrame:
    """Adds ``out``: the discounted value of ``money`` per period over ``remaining_life``.

    See :func:`custlife.functions.columns.discounted_value_col`.
    """
    return df.withColumn(out, discounted_value_col(money, remaining_life, pr_churn, pr_discount, semantics))


def score_clv(clv: DataFrame, semantics: str = "corrected", pr_discount: float = PR_DISCOUNT) -> DataFrame:
    """Adds ``clv_hat`` from ``mupurchase``, ``remain_life`` and ``alive_pr_rescale``.

    ``pr_churn = 1 - alive_pr_rescale``.  Future value only: ``histvalue`` is
    not added.
    """
    check_semantics(semantics)
    return clv.withColumn(
        "clv_hat",
        discounted_value_col(
            "mupurchase", "remain_life", F.lit(1.0) - F.col("alive_pr_rescale"), pr_discount, semantics
        ),
    )


def score_clv_sample(scored: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """The scored rows of a uniform sample of ``n`` customers, each with its own key."""
    return smallest(scored, n, hash_tag(seed, "custKey"), tiebreak=("custKey",))


# DuckDB SQL of the same results.

def _arith_sql(keys: str) -> str:
    return (
        "WITH "
        + DATED_LINES_SQL
        + f""",
panel AS (SELECT {keys}, SUM(gross) AS gross FROM dl GROUP BY {keys}),
per AS (SELECT custKey, COUNT(*) AS rows FROM panel GROUP BY custKey),
a AS (SELECT CAST(SUM(gross) AS DOUBLE) / NULLIF(COUNT(gross), 0) AS cart_mu FROM panel),
b AS (SELECT CAST(avg(rows) AS DOUBLE) AS avg_periods FROM per)
SELECT cart_mu, 1.0 AS avg_purch, avg_periods, cart_mu * 1.0 * avg_periods AS arithmetic_clv FROM a, b"""
    )


ARITHMETIC_CLV_SQL = _arith_sql("custKey, ymo, week")
ARITHMETIC_CLV_MONTHLY_SQL = _arith_sql("custKey, ymo")
AVERAGE_CART_SQL = "SELECT cart_mu FROM (" + ARITHMETIC_CLV_SQL + ")"
AVERAGE_PERIODS_SQL = "SELECT avg_periods FROM (" + ARITHMETIC_CLV_SQL + ")"

# Brute-force sums over t, independent of the closed form used by the job.
DISCOUNTED_VALUE_SQL = """
SELECT scenario_id,
       CASE WHEN money IS NULL OR remaining_life IS NULL OR pr_churn IS NULL OR pr_discount IS NULL THEN NULL
            WHEN remaining_life <= 0 THEN 0.0
            ELSE list_sum(list_transform(range(1, remaining_life + 1),
                 lambda t: money / pow((1 + pr_discount) * (1 + pr_churn), t))) END AS value
FROM value_inputs"""

DISCOUNTED_VALUE_AS_WRITTEN_SQL = """
SELECT scenario_id,
       CASE WHEN money IS NULL OR remaining_life IS NULL OR pr_churn IS NULL OR pr_discount IS NULL THEN NULL
            WHEN remaining_life >= 1 THEN list_sum(list_transform(range(1, remaining_life + 1),
                 lambda t: money / pow((1 + pr_discount) * (1 + pr_churn), t)))
            ELSE list_sum(list_transform(range(remaining_life, 2),
                 lambda t: money / pow((1 + pr_discount) * (1 + pr_churn), t))) END AS value
FROM value_inputs"""
