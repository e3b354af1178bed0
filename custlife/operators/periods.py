"""Distinct customers of any run of months, from one stored summary per month and order type.

A summary is a theta sketch of the customers.  Sketches merge without counting
a customer twice, so a period needs only those of its months, never the lines.
Sketches of later lines can be appended to the table, also for months it has.

Up to ``2 ** LOG_SIZE`` customers a sketch is exact; beyond that its standard
error is 0.8 %.  It never takes more than about 250 KB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlife.functions.columns import parse_date_key_col

LOG_SIZE = 14


def monthly_customers(tx: DataFrame) -> DataFrame:
    """``ymo``, ``orderType`` and ``customers``, a sketch, for the dated sales lines of ``tx``.

    Order types are compared in lower case without outer spaces; NULL is one
    type.  A NULL customer is one customer.
    """
    dated = tx.select(
        F.trunc(parse_date_key_col("dtKey"), "month").alias("ymo"),
        F.lower(F.trim("orderType")).alias("orderType"),
        F.coalesce(F.col("custKey").cast("string"), F.lit("none")).alias("customer"),
    ).filter(F.col("ymo").isNotNull())
    return dated.groupBy("ymo", "orderType").agg(F.theta_sketch_agg("customer", LOG_SIZE).alias("customers"))


def customers_in_period(monthly: DataFrame) -> DataFrame:
    """Estimated distinct customers by period and order type, for all periods.

    ``monthly`` is a stored table of :func:`monthly_customers`.  A period runs
    from one of its months to the same or a later one.  ``ncust_all_approx``
    counts the customers of all order types together.

    For each first month, sketches are merged month by month, so the work grows
    with the square of the number of months and not with the lines.
    """
    # At most 12 months a year.
    months = sorted(r["ymo"] for r in monthly.select("ymo").distinct().collect())
    known = F.array(*map(F.lit, months)).cast("array<date>")
    merged = F.theta_union_agg("customers", LOG_SIZE)
    by_type = monthly.groupBy("ymo", "orderType").agg(merged.alias("customers"))
    whole = monthly.groupBy("ymo").agg(merged.alias("customers"))
    return _running(by_type, known, "orderType").join(
        _running(whole, known).withColumnRenamed("ncust_approx", "ncust_all_approx"), ["from_month", "to_month"]
    ).select("from_month", "to_month", "orderType", "ncust_approx", "ncust_all_approx")


def _running(sketches: DataFrame, known, *group: str) -> DataFrame:
    """Customers from each first month up to each later one, within ``group``."""
    starts = sketches.withColumn("from_month", F.explode(F.filter(known, lambda m: m <= F.col("ymo"))))
    order = Window.partitionBy("from_month", *group).orderBy("ymo")
    counted = starts.select(
        "from_month",
        *group,
        "ymo",
        F.theta_sketch_estimate(F.theta_union_agg("customers", LOG_SIZE).over(order)).alias("ncust_approx"),
        F.lead("ymo").over(order).alias("next"),
    )
    # A count holds until the next month in which the group has sales.
    until = F.filter(known, lambda m: (m >= F.col("ymo")) & (F.col("next").isNull() | (m < F.col("next"))))
    return counted.select("from_month", F.explode(until).alias("to_month"), *group, F.col("ncust_approx").cast("bigint").alias("ncust_approx"))
