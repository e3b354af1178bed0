"""What customers are worth by the channel of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.functions.columns import null_safe_join, parse_date_key_col


def first_order_types(tx: DataFrame) -> DataFrame:
    """``custKey, orderType``: every order type on the lines of a customer's first day.

    Order types are compared in lowercase without outer spaces.  Lines are
    reduced to the first day of each customer and type before any shuffle, so a
    customer with very many lines is a few rows from then on.
    """
    kind = F.lower(F.trim("orderType")).alias("orderType")
    dated = tx.select("custKey", kind, parse_date_key_col("dtKey").alias("date")).filter(F.col("date").isNotNull())
    first = dated.groupBy("custKey", "orderType").agg(F.min("date").alias("date"))
    earliest = F.min("date").over(Window.partitionBy("custKey"))
    return first.withColumn("earliest", earliest).filter("date = earliest").select("custKey", "orderType")


def value_by_acquisition(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Churn, past spend and projected value of the customers that each order type brought in.

    ``customers`` has ``custKey, churned, histvalue, clv_hat``.  A customer
    whose first day had several order types counts once in each.
    """
    found = null_safe_join(first_order_types(tx), customers.select("custKey", "churned", "histvalue", "clv_hat"), ["custKey"])
    return found.groupBy("orderType").agg(
        F.count(F.lit(1)).alias("ncust"),
        F.avg("churned").alias("churned_share"),
        (F.sum("histvalue").cast("double") / F.count("histvalue")).alias("mean_histvalue"),
        F.avg("clv_hat").alias("mean_clv_hat"),
    )


def winback_targets(stats: DataFrame, bands: DataFrame, values: DataFrame, listed: DataFrame) -> DataFrame:
    """Customers overdue for their next purchase who are not on a list, most valuable first.

    A customer is overdue when more weeks have passed than the upper end of the
    band for its number of purchases.  ``listed`` has the ``custKey`` of those to
    leave out.  A NULL customer names nobody and is never returned.
    """
    upper = bands.select("npurchases", "upr")
    overdue = stats.filter(F.col("custKey").isNotNull()).join(upper, "npurchases").filter("currentperiod > upr")
    wanted = overdue.join(listed.select("custKey"), "custKey", "left_anti").join(values.select("custKey", "clv_hat"), "custKey", "left")
    return wanted.select("custKey", "npurchases", "currentperiod", "upr", "clv_hat").orderBy(F.desc_nulls_last("clv_hat"))
