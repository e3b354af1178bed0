"""Warning of customers about to go silent, learnt from every past month.

A snapshot is a customer at the end of a month, known only by the sales up to then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.operators import panel
from custlife.operators.churn import fit_churn_model, predict_churn
from custlife.operators.lifetimes import HORIZON

FEATURES = ("recency", "frequency", "money")


def snapshots(tx: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Customers by month, while at most ``horizon`` months have passed since they last bought.

    ``recency`` counts the months since then, ``frequency`` the active months and
    ``money`` is the spend for each of these.  ``churned`` tells whether the
    customer bought nothing in the next ``horizon`` months; it is NULL where
    these are not over yet.  ``latest`` marks the last month.
    """
    active = panel.with_period_index(panel.resample_monthly(tx), panel.month_table(panel.sale_periods(tx, "month")))
    order = Window.partitionBy("custKey").orderBy("j")
    spend = F.sum(F.coalesce(F.col("gross"), F.lit(0))).over(order)
    known = active.select("custKey", "j", "n_months", F.row_number().over(order).cast("bigint").alias("frequency"), spend.alias("spend"), F.lead("j").over(order).alias("next"))
    until = F.least(F.col("j") + horizon, F.col("n_months"), F.col("next") - 1)
    month = F.col("month")
    silent = F.col("next").isNull() | (F.col("next") > month + horizon)
    return known.withColumn("month", F.explode(F.sequence("j", until))).select(
        "custKey",
        (month - F.col("j")).cast("int").alias("recency"),
        "frequency",
        (F.col("spend").cast("double") / F.col("frequency")).alias("money"),
        F.when(month + horizon <= F.col("n_months"), silent.cast("int")).alias("churned"),
        (month == F.col("n_months")).alias("latest"),
    )


def early_warning(known: DataFrame) -> DataFrame:
    """``risk`` of going silent for the customers of the last month, by a model of all months that are judged.

    ``known`` is a table of :func:`snapshots`; it is read twice, so store it first.
    """
    model = fit_churn_model(known.filter(F.col("churned").isNotNull()), FEATURES)
    now = predict_churn(model, known.filter("latest"))
    return now.select("custKey", *FEATURES, F.col("yhat").alias("risk"))
